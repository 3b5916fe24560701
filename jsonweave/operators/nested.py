"""Reshaping nested arrays with higher-order functions, without Python."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_if_null(arr: Column) -> Column:
    """A null array becomes an empty one."""
    return F.coalesce(arr, F.array())


def learned_by(moves: Column, method: str) -> Column:
    """For each move in document order, its name once per learn detail of ``method``.

    A null ``moves`` or details array gives nothing for it; the result is never null.
    """
    per_move = F.transform(
        empty_if_null(moves),
        lambda m: F.transform(
            F.filter(
                empty_if_null(m["version_group_details"]),
                lambda d: d["move_learn_method"]["name"] == F.lit(method),
            ),
            lambda d: m["move"]["name"],
        ),
    )
    return F.flatten(per_move)


def greatest_and_name(cols: Sequence[str]) -> tuple[Column, Column]:
    """The greatest of ``cols`` (nulls skipped) and the first column name holding it."""
    value = F.greatest(*[F.col(c) for c in cols])
    name = None
    for c in cols:
        name = (F.when(F.col(c) == value, F.lit(c)) if name is None
                else name.when(F.col(c) == value, F.lit(c)))
    return value, name


def pairs_within(arr: Column) -> Column:
    """All unordered pairs (a, b) of a sorted array's elements, as an array of structs."""
    n = F.size(arr)
    return F.when(n < 2, F.array()).otherwise(
        F.flatten(
            F.transform(
                F.sequence(F.lit(1), n - 1),
                lambda i: F.transform(
                    F.slice(arr, i + 1, n - i),
                    lambda b: F.struct(F.element_at(arr, i).alias("a"), b.alias("b")),
                ),
            )
        )
    )
