"""Runs of equal values in time order per key, without sorting a whole key in one task.

Rows are split by (key, time bucket). Windows run inside each bucket; a small summary per
(key, bucket), one row each, carries the run numbers from bucket to bucket. A key fetched
very often is therefore spread over as many tasks as it has buckets. The summary window per
key has one row per non-empty bucket, bounded by the time span over the bucket width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


def number_runs(df: DataFrame, key: str, ts: str, value: str,
                bucket_micros: int = HOUR_MICROS, tie: str | None = None) -> DataFrame:
    """Adds ``run``: 1, 2, ... per ``key`` in (ts, tie) order, a new run starting at the
    first row and wherever ``value`` differs from the previous row's. Rows of one time are
    ordered by ``tie``, by default the value itself."""
    place = F.struct(ts, F.col(tie or value).alias("_tie"), F.col(value).alias("_value"))
    rows = df.withColumn("_b", F.floor(F.unix_micros(ts) / bucket_micros))
    w = Window.partitionBy(key, "_b").orderBy(ts, tie or value)
    prev = F.lag(value).over(w)
    marked = rows.withColumn("_chg", F.when(prev.isNotNull() & (prev != F.col(value)), 1).otherwise(0))
    marked = marked.withColumn(
        "_inner", F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    summary = marked.groupBy(key, "_b").agg(
        F.min(place)["_value"].alias("_first"),
        F.max(place)["_value"].alias("_last"),
        F.sum("_chg").alias("_changes"),
    )
    ws = Window.partitionBy(key).orderBy("_b")
    prev_last = F.lag("_last").over(ws)
    summary = summary.withColumn(
        "_starts", F.when(prev_last.isNull() | (prev_last != F.col("_first")), 1).otherwise(0)
    ).withColumn(
        "_base",
        F.sum(F.col("_starts") + F.col("_changes")).over(
            ws.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        - F.col("_changes"),
    ).select(key, "_b", "_base")
    return marked.join(summary, [key, "_b"]).withColumn(
        "run", (F.col("_base") + F.col("_inner")).cast("int")
    ).drop("_b", "_chg", "_inner", "_base")
