"""An archive of fetched bodies: each distinct body once, and fetch logs that name bodies by their hash."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Parts into which bodies are dealt by their hash. Spark writes rows for up to 200 parts straight to
# files (spark.shuffle.sort.bypassMergeThreshold), so no task holds all the bodies that it reads.
BODY_PARTS = 200


def slim(rows: DataFrame) -> DataFrame:
    """Landing rows with the SHA-256 of the body in its place."""
    return rows.withColumn("body", F.sha2("body", 256)).withColumnRenamed("body", "body_sha256")


def fingerprint(log: DataFrame) -> tuple:
    """Number of rows and sum of their hashes: equal for the same rows in any order, repeats included."""
    parts: list[Column] = [part for c in log.columns for part in (F.col(c).isNull(), F.col(c))]
    return tuple(log.agg(F.count("*"), F.sum(F.xxhash64(*parts).cast("decimal(38,0)"))).first())


def distinct_bodies(tables: Iterable[DataFrame]) -> DataFrame:
    """Each distinct body of the tables once: sha256, body. Only the bodies of one part are sorted together."""
    held = None
    for rows in tables:
        part = rows.where("body is not null").select(F.sha2("body", 256).alias("sha256"), "body")
        held = part if held is None else held.unionByName(part)
    return held.repartition(BODY_PARTS, "sha256").dropDuplicates(["sha256"])


def store(tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Write the distinct bodies to ``out/bodies`` and each table's log to ``out/log/<table>``, and check them.

    Bodies compare as exact text. Returns a row per body: sha256, bytes, fetches (rows that hold
    it), urls (distinct in each table), first_fetched_at and last_fetched_at. The check reads the landing
    tables again and raises an error if a row could not be restored. It compares hashes, so bodies
    are shuffled only once, to store them.
    """
    spark = next(iter(tables.values())).sparkSession
    distinct_bodies(tables.values()).write.parquet(f"{out}/bodies")
    uses = None
    for name, rows in tables.items():
        slim(rows).write.parquet(f"{out}/log/{name}")
        log = spark.read.parquet(f"{out}/log/{name}")
        if fingerprint(log) != fingerprint(slim(rows)):
            raise RuntimeError(f"the log of {name} differs from its table")
        url = "page_url" if "page_url" in log.columns else "url"
        part = log.where("body_sha256 is not null").select(
            F.col("body_sha256").alias("sha256"), F.lit(name).alias("table"), F.col(url).alias("url"), "fetched_at")
        uses = part if uses is None else uses.unionByName(part)
    bodies = spark.read.parquet(f"{out}/bodies")
    if not bodies.where(F.sha2("body", 256) != F.col("sha256")).isEmpty() or not uses.join(bodies, "sha256", "left_anti").isEmpty():
        raise RuntimeError("a body is missing from the archive")
    by_url = uses.groupBy("sha256", "table", "url").agg(F.count("*").alias("n"), F.min("fetched_at").alias("a"), F.max("fetched_at").alias("b"))
    found = by_url.groupBy("sha256").agg(F.sum("n").alias("fetches"), F.count("*").alias("urls"), F.min("a").alias("first_fetched_at"),
                                         F.max("b").alias("last_fetched_at"))
    size = bodies.select("sha256", F.octet_length("body").cast("bigint").alias("bytes"))
    return size.join(found, "sha256").select("sha256", "bytes", "fetches", "urls", "first_fetched_at", "last_fetched_at")


def restored(spark: SparkSession, out: str, name: str) -> DataFrame:
    """The landing rows of a table, as they were archived."""
    log = spark.read.parquet(f"{out}/log/{name}")
    bodies = spark.read.parquet(f"{out}/bodies").withColumnRenamed("sha256", "body_sha256")
    return log.join(bodies, "body_sha256", "left").select(*("body" if c == "body_sha256" else c for c in log.columns))
