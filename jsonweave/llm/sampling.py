"""Samples whose size does not grow with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASHES = 1 << 30


def about_per_value(rows: DataFrame, column: str, most: int, id_column: str = "doc_id") -> DataFrame:
    """About ``most`` rows of each value of ``column``, or all if there are fewer.

    A row is taken if a hash of its id is small enough for its value's number of rows, so
    the same rows are taken on every run. Values that are null are left out. ``column``
    must have few distinct values.
    """
    share = rows.groupBy(column).count().select(
        column, F.least(F.lit(float(most)) / F.col("count"), F.lit(1.0)).alias("sampled_share"))
    place = F.pmod(F.xxhash64(F.col(id_column), F.lit("sample")), F.lit(HASHES)) / HASHES
    return rows.join(share, column).where(place < F.col("sampled_share")).drop("sampled_share")
