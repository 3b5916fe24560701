"""Joins against small sides whose size is checked before they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonweave.session import shared_dir


def bounded_broadcast(small: DataFrame, max_rows: int) -> DataFrame:
    """Materialise ``small`` once in the shared folder and broadcast it if it is small enough.

    The side is written with ``checkpoint`` so its rows are counted without running its plan
    a second time. Above ``max_rows`` it is returned as is and the join shuffles.
    """
    shared_dir(small.sparkSession)
    small = small.checkpoint(eager=True)
    if small.count() <= max_rows:
        return F.broadcast(small)
    return small
