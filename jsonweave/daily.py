"""The answers to the crawl's questions at the end of every day, kept up as fetches land.

A run decodes only fetches that no earlier run has loaded. It then notes, as signed amounts per
day, what they change in the history of their urls: an entity of height 17 more, two lessons of a
move fewer. Amounts add up in any order, so a late fetch corrects its own day and all later ones,
and several runs give what one run over everything gives.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jsonweave.functions.json import usable
from jsonweave.operators.joins import bounded_broadcast
from jsonweave.operators.nested import learned_by
from jsonweave.plans.crawl import utc_day
from jsonweave.plans.documents import decode_chains, decode_entities
from jsonweave.session import materialize
from jsonweave.sources.steps import finished

FACT = "struct<measure: string, key: string, amount: bigint>"
ROW = ["kind", "url", "fetched_at", "row_hash"]
MOST_NEW_ROWS = 1_000_000


def fact(measure: str, key: Column | None = None) -> Column:
    key = F.lit("") if key is None else key.cast("string")
    return F.struct(F.lit(measure).alias("measure"), key.alias("key"), F.lit(1).cast("bigint").alias("amount")).cast(FACT)


def identified(kind: str, fetches: DataFrame) -> DataFrame:
    """Fetch rows with ``row_hash``, which tells different rows of one url and time apart."""
    body = F.struct(F.coalesce("status", F.lit(-1)), F.col("body").isNull(), F.coalesce("body", F.lit("")))
    return fetches.select(F.lit(kind).alias("kind"), "url", "fetched_at", F.xxhash64(body).alias("row_hash"), "status", "body")


def decoded(kind: str, rows: DataFrame) -> DataFrame:
    """Fetch rows with their day and the facts that a usable body adds to the answers.

    An unusable row has no body; it only makes its day appear.
    """
    rows = rows.withColumn("body", F.when(usable("status", "body"), F.col("body"))).withColumns(
        {"day": utc_day("fetched_at"), "version": F.xxhash64("body")})
    carry = [*ROW, "day", "version", "body"]
    carry.remove("url")
    if kind == "chain":
        rows = decode_chains(rows, carry)
        facts = F.when(F.col("branching"), F.array(fact("branching")))
    else:
        rows = decode_entities(rows, ["is_default", "height", "moves"], carry)
        moves = F.filter(learned_by(F.col("moves"), "level-up"), lambda m: m.isNotNull())
        facts = F.concat(F.when(F.col("height").isNotNull(), F.array(fact("height", F.col("height")))).otherwise(F.array().cast(f"array<{FACT}>")),
                         F.when(F.col("is_default"), F.transform(moves, lambda m: fact("move", m))).otherwise(F.array().cast(f"array<{FACT}>")))
    return rows.select("url", *carry, F.coalesce(facts, F.array().cast(f"array<{FACT}>")).alias("facts"))


def day_ends(rows: DataFrame) -> DataFrame:
    """The latest usable body of each url and day: kind, url, day, version, facts.

    Bodies are compared as text only where a url has several at its latest time of a day.
    """
    key = ["kind", "url", "day"]
    good = rows.where("body is not null")
    best = materialize(good.groupBy(*key).agg(
        F.max_by(F.struct("version", "facts"), F.struct("fetched_at", "version")).alias("row"),
        F.max_by("version", F.struct("fetched_at", F.bitwise_not("version"))).alias("other")))
    out, tied = best.where("row.version = other"), best.where("row.version <> other").select(*key)
    if not tied.isEmpty():
        out = out.unionByName(good.join(tied, key, "left_semi").groupBy(*key).agg(
            F.max_by(F.struct("version", "facts"), F.struct("fetched_at", "body")).alias("row")), allowMissingColumns=True)
    return out.select(*key, "row.*")


def changes(rows: DataFrame) -> DataFrame:
    """What each day changes in the answers, as signed amounts: day, measure, key, amount."""
    by_day = Window.partitionBy("kind", "url").orderBy("day")
    ends = day_ends(rows).withColumn("before", F.lag(F.struct("version", "facts")).over(by_day))
    undone = F.transform("before.facts", lambda f: F.struct(f["measure"].alias("measure"), f["key"].alias("key"), (-f["amount"]).alias("amount")))
    steps = (F.when(F.col("before").isNull(), F.concat(F.array(fact("new")), "facts"))
             .when(F.col("before.version") != F.col("version"), F.concat(F.array(fact("changed")), F.col("facts"), undone)))
    return ends.select("day", F.explode(steps).alias("step")).select("day", "step.*")


def load(spark: SparkSession, fetches: dict[str, DataFrame], out: str) -> None:
    """Load the fetch rows of each kind that no earlier run with the same ``out`` has loaded.

    A run's rows and changes lie in a folder of its own, which counts once both are written
    completely; what a stopped run has left is ignored, and its rows are loaded again.
    """
    loads = [f.rsplit("/", 1)[0] for f in finished(spark, f"{out}/loads/*/changes")]
    earlier = spark.read.parquet(*(f"{f}/fetches" for f in loads)) if loads else None
    new = None
    for kind, rows in fetches.items():
        rows = identified(kind, rows)
        if earlier is not None:
            missing = rows.select(*ROW).distinct().join(earlier.select(*ROW), ROW, "left_anti")
            rows = rows.join(bounded_broadcast(missing, MOST_NEW_ROWS), ROW, "left_semi")
        rows = decoded(kind, rows)
        new = rows if new is None else new.unionByName(rows)
    folder = f"{out}/loads/{uuid.uuid4().hex}"
    new.write.parquet(f"{folder}/fetches")
    new = spark.read.schema(new.schema).parquet(f"{folder}/fetches")
    if new.isEmpty():
        return
    found = changes(new)
    if earlier is not None:
        urls = materialize(new.where("body is not null").select("kind", "url").distinct())
        known = earlier.join(urls, ["kind", "url"], "left_semi")
        found = changes(known.unionByName(new)).unionByName(changes(known).withColumn("amount", -F.col("amount")))
    days = new.select("day", F.lit("rows").alias("measure"), F.lit("").alias("key"), F.lit(1).cast("bigint").alias("amount"))
    found.unionByName(days).groupBy("day", "measure", "key").agg(F.sum("amount").alias("amount")).where(
        "amount <> 0").write.parquet(f"{folder}/changes")


def answers(changes: DataFrame) -> DataFrame:
    """One row per day with fetches: urls that are new or changed, and the answers at its end."""
    totals = materialize(changes.groupBy("day", "measure", "key").agg(F.sum("amount").alias("amount")).where("amount <> 0"))
    days = totals.where("measure = 'rows'").select("day")
    events = totals.groupBy("day").agg(*(
        F.coalesce(F.sum(F.when(F.col("measure") == name, F.col("amount"))), F.lit(0)).alias(f"{name}_urls") for name in ("new", "changed")))
    by_day = Window.partitionBy("measure", "key").orderBy("day")
    last = F.date_add(days.select(F.max("day")).scalar(), 1)
    standing = totals.where("measure in ('height', 'branching', 'move')").select(
        "measure", "key", "day", F.sum("amount").over(by_day).alias("amount"), F.coalesce(F.lead("day").over(by_day), last).alias("until"))
    standing = standing.where("amount > 0").withColumn("day", F.explode(F.sequence("day", F.date_sub("until", 1))))

    def of(measure: str, value: Column) -> Column:
        return F.when(F.col("measure") == measure, value)

    state = standing.groupBy("day").agg(
        F.max(of("height", F.col("key").try_cast("int"))).alias("tallest"),
        F.sum(of("branching", F.col("amount"))).alias("branching_chains"),
        F.min(of("move", F.struct(-F.col("amount"), F.col("key").alias("name")))).getField("name").alias("top_move"))
    return days.join(events, "day").join(state, "day", "left").select(
        "day", "new_urls", "changed_urls", "tallest", F.coalesce("branching_chains", F.lit(0)).alias("branching_chains"), "top_move")


def answers_by_day(spark: SparkSession, fetches: dict[str, DataFrame], out: str) -> DataFrame:
    """Load what is new in the ``entity`` and ``chain`` fetches, and give the answers of all days so far."""
    load(spark, fetches, out)
    folders = finished(spark, f"{out}/loads/*/changes")
    empty = spark.createDataFrame([], "day date, measure string, key string, amount bigint")
    return answers(spark.read.parquet(*folders) if folders else empty)
