"""Keyed results of streaming aggregations.

A stateful aggregation in update mode emits, per micro-batch, the keys whose value changed.
These rows are appended with the number of their batch, and readers take the last row of each
key. A batch that is replayed after a restart appends the same rows again, which changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jsonweave.operators.latest import best_per_key


def read_upserts(spark: SparkSession, out_dir: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame | None:
    """The latest row per key; None before the first batch."""
    try:
        rows = spark.read.parquet(out_dir)
    except AnalysisException:
        return None
    return best_per_key(rows, keys, ["batch"], payload=[c for c in columns if c not in keys]).select(*columns)


def batch_writer(out_dir: str, columns: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that appends each batch's changed rows."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(*columns, F.lit(batch_id).cast("bigint").alias("batch")).write.mode("append").parquet(out_dir)
    return write


def run_to_end(query) -> None:
    """Waits for an available-now query and re-raises its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
