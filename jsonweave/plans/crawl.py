"""The crawl itself: listing pages, fetch health, resume queues, history and schema drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jsonweave import schemas
from jsonweave.functions.json import is_json_object, json_kind, usable_filter
from jsonweave.operators.latest import best_per_key, smallest_first
from jsonweave.operators.runs import HOUR_MICROS, number_runs
from jsonweave.plans.snapshot import current_documents, with_usable
from jsonweave.session import materialize

# Listing kinds and the fetch table kind their entries land in.
LISTED_KIND = {"creature": "entity", "evolution-chain": "chain", "type": "type"}

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def current_pages(pages: DataFrame) -> DataFrame:
    """The current fetch of each listing page: page_url, kind, fetched_at, body."""
    return best_per_key(
        pages.where(usable_filter("status", "body")), ["page_url"], ["fetched_at", "body"],
        payload=["kind"],
    )


def _elements(pages: DataFrame) -> DataFrame:
    return current_pages(pages).select(
        "page_url", "kind",
        F.posexplode(F.from_json("body", schemas.LISTING)["results"]).alias("position", "e"),
    )


def listing_entries(pages: DataFrame) -> DataFrame:
    """Every listed (kind, url) once, with the smallest non-null name seen for it."""
    return (
        _elements(pages).where(F.col("e.url").isNotNull())
        .groupBy("kind", F.col("e.url").alias("url"))
        .agg(F.min("e.name").alias("name"))
    )


def listing_entry_maps(pages: DataFrame) -> DataFrame:
    """Every element of every current page as a string map, with its position."""
    return current_pages(pages).select(
        "page_url", "kind",
        F.posexplode(F.from_json("body", schemas.LISTING_MAPS)["results"]).alias("position", "entry"),
    ).select("page_url", "kind", F.col("position").cast("int"), "entry")


def listing_duplicates(pages: DataFrame) -> DataFrame:
    """Listed (kind, url) pairs occurring twice or more over the current pages."""
    return (
        _elements(pages).where(F.col("e.url").isNotNull())
        .groupBy("kind", F.col("e.url").alias("url"), "page_url")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("kind", "url")
        .agg(F.sum("n").cast("bigint").alias("times"),
             F.count(F.lit(1)).cast("bigint").alias("pages"))
        .where(F.col("times") >= 2)
    )


def fetch_state(fetch_log: DataFrame) -> DataFrame:
    """Per (kind, url) of the fetch logs: attempts, whether any fetch is usable, and the
    status of the latest row (ties to the smallest status, null lowest)."""
    return best_per_key(
        with_usable(fetch_log),
        ["kind", "url"],
        ["fetched_at", *smallest_first(F.col("status"))],
        payload=["status"],
        aggs=[F.count(F.lit(1)).cast("bigint").alias("attempts"),
              F.max("usable").alias("any_usable")],
    ).select("kind", "url", F.col("status").alias("last_status"), "attempts", "any_usable")


def fetch_resume_queue(entries: DataFrame, fetch_log: DataFrame,
                       kinds: tuple[str, ...] = ("creature", "evolution-chain")) -> DataFrame:
    """Listed urls of ``kinds`` that still lack a usable fetch: the work list of a restart."""
    mapping = F.create_map(*[x for k, v in LISTED_KIND.items() for x in (F.lit(k), F.lit(v))])
    listed = entries.where(F.col("kind").isin(*kinds)).withColumn("_fk", mapping[F.col("kind")])
    state = fetch_state(fetch_log).withColumnRenamed("kind", "_fk")
    return (
        listed.join(state, ["_fk", "url"], "left")
        .where(~F.coalesce("any_usable", F.lit(False)))
        .select("kind", "url", "name",
                F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
                "last_status")
    )


def unlisted_documents(entries: DataFrame, fetch_log: DataFrame,
                       kinds: tuple[str, ...] = ("creature", "evolution-chain")) -> DataFrame:
    """Documents of the listed ``kinds`` with a usable fetch whose url no current index page lists."""
    listed_as = F.create_map(*[F.lit(x) for k, v in LISTED_KIND.items() for x in (v, k)])
    docs = fetch_log.where(usable_filter("status", "body")).select(listed_as[F.col("kind")].alias("kind"), "url")
    docs = docs.where(F.col("kind").isin(*kinds)).distinct()
    return docs.join(entries.select("kind", "url"), ["kind", "url"], "left_anti").select("kind", "url")


def requests_per_url(fetch_log: DataFrame) -> DataFrame:
    """Per kind: requests, distinct urls, failed requests, their ratio and the most
    requested url (ties to the smallest)."""
    per_url = with_usable(fetch_log).groupBy("kind", "url").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(~F.col("usable"), 1)).alias("bad")
    )
    top = best_per_key(
        per_url, ["kind"], [-F.col("n"), "url"], payload=["n"],
        aggs=[F.sum("n").cast("bigint").alias("requests"),
              F.count(F.lit(1)).cast("bigint").alias("urls"),
              F.sum("bad").cast("bigint").alias("failed")],
        smallest=True,
    )
    return top.select(
        "kind", "requests", "urls", "failed",
        (F.col("requests") / F.col("urls")).alias("ratio"),
        F.col("url").alias("top_url"), F.col("n").cast("bigint").alias("top_requests"),
    )


def fetch_status_summary(fetch_log: DataFrame) -> DataFrame:
    """Fetch attempts per kind, UTC day and status, with the status-200 bad bodies."""
    bad = (F.col("status") == 200) & ~F.coalesce(is_json_object("body"), F.lit(False))
    return fetch_log.groupBy("kind", utc_day("fetched_at").alias("day"), "status").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count(F.when(bad, 1)).cast("bigint").alias("bad_body"),
    )


def dangling_type_members(members: DataFrame, entity_fetches: DataFrame) -> DataFrame:
    """Type members whose entity url has no usable fetch."""
    good = entity_fetches.where(usable_filter("status", "body")).select("url").distinct()
    return members.join(good, members["member_url"] == good["url"], "left_anti").select(
        "type_name", "member_url", "member_name"
    )


def versioned(rows: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """What tells versions of a document apart, in place of its body: url, a hash of the
    body as ``version``, and base_experience."""
    return rows.select("url", *carry, F.xxhash64("body").alias("version"),
                       F.from_json("body", "base_experience int")["base_experience"].alias("base_experience"))


def entity_history(entity_fetches: DataFrame, bucket_micros: int = HOUR_MICROS) -> DataFrame:
    """Versions of each entity document: one row per run of identical bodies in time order.

    Exact repeated rows count once. Runs are numbered per (url, time bucket) and carried
    across buckets (``operators.runs``); the end of a version is the start of the next one,
    found by an equi-join on (url, version + 1), so no step sorts a whole url. Hashes stand
    for the bodies; only where a url has several bodies at one time are these read again,
    to put them in the order of their text.
    """
    good = entity_fetches.where(usable_filter("status", "body"))
    rows = materialize(versioned(good, ["fetched_at", "status", "error"]).distinct())
    moment = ["url", "fetched_at"]
    tied = materialize(rows.groupBy(*moment).agg(F.min("version").alias("a"), F.max("version").alias("b"))
                       .where("a <> b").select(*moment))
    rows = rows.withColumn("place", F.lit(0))
    if not tied.isEmpty():
        bodies = good.join(tied, moment, "left_semi").select(*moment, "body").distinct()
        order = F.row_number().over(Window.partitionBy(*moment).orderBy("body"))
        places = bodies.select(*moment, F.xxhash64("body").alias("version"), order.alias("_place"))
        rows = rows.join(places, [*moment, "version"], "left").withColumn("place", F.coalesce("_place", "place"))
    runs = number_runs(rows, "url", "fetched_at", "version", bucket_micros, tie="place")
    versions = runs.groupBy("url", "run").agg(
        F.min(F.struct("fetched_at", "place", "base_experience")).alias("_first"),
        F.count(F.lit(1)).cast("bigint").alias("fetches"),
    ).select("url", F.col("run").alias("version"), F.col("_first.fetched_at").alias("valid_from"),
             F.col("_first.base_experience").alias("base_experience"), "fetches")
    nxt = versions.select("url", (F.col("version") - 1).alias("version"),
                          F.col("valid_from").alias("valid_to"))
    return versions.join(nxt, ["url", "version"], "left").select(
        "url", F.col("version").cast("int"), "valid_from", "valid_to", "fetches", "base_experience")


def entity_changes_between(entity_fetches: DataFrame, t1, t2) -> DataFrame:
    """Urls whose latest usable body at ``t2`` is new since ``t1`` or differs from it."""
    def at(t, side):
        rows = current_documents(entity_fetches.where(F.col("fetched_at") <= F.lit(t).cast("timestamp")), versioned)
        return rows.withColumnsRenamed({"version": f"_{side}", "base_experience": f"{side}_base_experience"})
    return (
        at(t2, "new").join(at(t1, "old"), "url", "left")
        .where(F.col("_old").isNull() | (F.col("_old") != F.col("_new")))
        .select("url", F.when(F.col("_old").isNull(), "new").otherwise("changed").alias("change"),
                "old_base_experience", "new_base_experience")
    )


def entity_field_type_report(current: DataFrame) -> DataFrame:
    """Per top-level field and JSON kind: documents having it, and their share of the
    documents that have the field at all."""
    fields = current.select(F.explode(F.from_json("body", "map<string,variant>")).alias("field", "v"))
    counts = fields.groupBy("field", json_kind("v").alias("json_type")).agg(
        F.count(F.lit(1)).cast("bigint").alias("documents")
    )
    return counts.withColumn(
        "share", F.col("documents") / F.sum("documents").over(Window.partitionBy("field"))
    )


def crawl_coverage(entries: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Per listed kind: listed urls, those with a usable fetch, those fetched but never
    usable, those never fetched, and the usable share.

    A type is listed by its plain url but fetched in member pages, so a type's fetches
    count for the url without its query string.
    """
    mapping = F.create_map(*[x for k, v in LISTED_KIND.items() for x in (F.lit(k), F.lit(v))])
    listed = entries.withColumn("_fk", mapping[F.col("kind")])
    plain = F.when(F.col("kind") == "type", F.substring_index("url", "?", 1)).otherwise(F.col("url"))
    state = fetch_state(fetch_log.withColumn("url", plain)).withColumnRenamed("kind", "_fk")
    joined = listed.join(state, ["_fk", "url"], "left")
    return joined.groupBy("kind").agg(
        F.count(F.lit(1)).cast("bigint").alias("listed"),
        F.count(F.when(F.col("any_usable"), 1)).cast("bigint").alias("usable"),
        F.count(F.when(~F.col("any_usable"), 1)).cast("bigint").alias("failed_only"),
        F.count(F.when(F.col("attempts").isNull(), 1)).cast("bigint").alias("never_fetched"),
    ).withColumn("usable_share", F.col("usable") / F.col("listed"))
