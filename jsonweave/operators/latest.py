"""Pick one row per key by an ordering, with a struct maximum.

A ``groupBy(...).agg(max(struct(...)))`` keeps one partial winner per key in every map task,
so a key that holds a large share of all rows costs one row per task at the shuffle, where a
window over the key would sort the whole group in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def best_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    payload: Sequence[str] = (),
    aggs: Sequence[Column] = (),
    smallest: bool = False,
) -> DataFrame:
    """One row per ``keys``: the row with the greatest (or smallest) ``order`` tuple.

    ``order`` is compared left to right with nulls lowest, as Spark orders structs. Named
    order columns and the ``payload`` columns of the winning row are returned; Column order
    parts only decide. ``aggs`` are further aggregates over the whole group.
    """
    parts = []
    for i, c in enumerate(order):
        parts.append(F.col(c).alias(c) if isinstance(c, str) else c.alias(f"_k{i}"))
    parts.extend(F.col(p).alias(p) for p in payload)
    pick = F.min if smallest else F.max
    out = df.groupBy(*keys).agg(pick(F.struct(*parts)).alias("_best"), *aggs)
    named = [c for c in order if isinstance(c, str)] + list(payload)
    rest = [c for c in out.columns if c not in set(keys) | {"_best"}]
    return out.select(*keys, *[F.col(f"_best.{p}").alias(p) for p in named], *rest)


def smallest_first(value: Column) -> list[Column]:
    """Order parts that make a maximum prefer the smallest value, with null smallest of all."""
    return [value.isNull(), -value]
