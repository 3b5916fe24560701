"""Streaming jobs: the entity snapshot, hourly fetch health and first sightings.

Each reads fetch rows as a file stream, keeps its per-key state in Spark's state store and
appends the keys that change (``jsonweave.streaming.upserts``). Progress lives
in the checkpoint folder, so a restart resumes after the last completed batch. No watermark
is set: every row counts however late it arrives, and the state holds one row per key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jsonweave import schemas
from jsonweave.functions.json import strict_string, usable, usable_filter
from jsonweave.operators.latest import best_per_key, smallest_first
from jsonweave.plans.crawl import utc_hour
from jsonweave.streaming.upserts import batch_writer, read_upserts, run_to_end

SNAPSHOT_OUT = ["url", "fetched_at", "status", "body", "error", "usable", "attempts"]
HOURLY_KEYS = ["kind", "hour", "status"]
HOURLY_OUT = ["kind", "hour", "status", "requests", "failures"]
FIRST_SEEN_OUT = ["url", "fetched_at", "body", "usable_fetches"]


def fetch_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Fetch rows of the Parquet files under ``source``, read as a stream.

    ``source`` is a folder of Parquet files or one Parquet file; new files dropped into a
    folder are picked up by later batches.
    """
    reader = spark.readStream.schema(schemas.FETCH)
    source = source.rstrip("/")
    if source.endswith(".parquet"):
        # A one-file glob: the file source then lists the parent folder for just that file.
        parent, name = source.rsplit("/", 1)
        source = f"{parent}/{{{name}}}"
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _start(df: DataFrame, out_dir: str, checkpoint: str, available_now: bool, columns):
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(batch_writer(out_dir, columns))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def entity_snapshot_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                           available_now: bool = True, max_files: int | None = None) -> DataFrame:
    """Upserts one snapshot row per url as fetch rows arrive; returns the table so far.

    The chosen row follows the batch snapshot rule (usable, then latest fetched_at, then
    greatest body, then smallest status), so a late row older than the chosen one never
    replaces it.
    """
    rows = fetch_stream(spark, source, max_files).withColumn("usable", usable("status", "body"))
    agg = best_per_key(
        rows, ["url"], ["usable", "fetched_at", "body", *smallest_first(F.col("status"))],
        payload=["status", "error"],
        aggs=[F.count(F.lit(1)).cast("bigint").alias("attempts")],
    )
    query = _start(agg, out_dir, checkpoint, available_now, SNAPSHOT_OUT)
    if available_now:
        run_to_end(query)
    return read_upserts(spark, out_dir, ["url"], SNAPSHOT_OUT)


def fetch_status_hourly_stream(spark: SparkSession, sources: Mapping[str, str], out_dir: str,
                               checkpoint: str, available_now: bool = True,
                               max_files: int | None = None) -> DataFrame:
    """Requests and failures per (kind, UTC hour, status) over several fetch streams."""
    streams = None
    for kind, source in sources.items():
        s = fetch_stream(spark, source, max_files).withColumn("kind", F.lit(kind))
        streams = s if streams is None else streams.unionByName(s)
    agg = streams.groupBy("kind", utc_hour("fetched_at").alias("hour"), "status").agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.count(F.when(~usable("status", "body"), 1)).cast("bigint").alias("failures"),
    )
    query = _start(agg, out_dir, checkpoint, available_now, HOURLY_OUT)
    if available_now:
        run_to_end(query)
    return read_upserts(spark, out_dir, HOURLY_KEYS, HOURLY_OUT)


def first_seen_entities_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                               available_now: bool = True, max_files: int | None = None) -> DataFrame:
    """Announces each url once, when its first usable fetch arrives, and keeps per url the
    earliest usable fetch (a late earlier row still wins) and the usable fetch count.

    Announcements are appended to ``out_dir/announced`` for urls not announced before; the returned table is the state so far.
    """
    rows = fetch_stream(spark, source, max_files).where(usable_filter("status", "body"))
    agg = best_per_key(
        rows, ["url"], ["fetched_at", "body"], smallest=True,
        aggs=[F.count(F.lit(1)).cast("bigint").alias("usable_fetches")],
    )
    state_dir = f"{out_dir}/state"
    announced_dir = f"{out_dir}/announced"
    write_state = batch_writer(state_dir, FIRST_SEEN_OUT)

    def announce(batch: DataFrame, batch_id: int) -> None:
        write_state(batch, batch_id)
        fresh = batch.select("url", F.col("fetched_at").alias("announced_for"))
        try:
            fresh = fresh.join(spark.read.parquet(announced_dir).select("url"), "url", "left_anti")
        except AnalysisException:
            pass
        fresh.write.mode("append").parquet(announced_dir)

    query = (
        agg.writeStream.outputMode("update").foreachBatch(announce)
        .option("checkpointLocation", checkpoint)
    )
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="10 seconds")
    started = query.start()
    if available_now:
        run_to_end(started)
    state = read_upserts(spark, state_dir, ["url"], FIRST_SEEN_OUT)
    if state is None:
        return None
    return state.select(
        "url",
        F.col("fetched_at").alias("first_fetched_at"),
        strict_string(F.from_json("body", "name variant")["name"]).alias("name"),
        "usable_fetches",
    )
