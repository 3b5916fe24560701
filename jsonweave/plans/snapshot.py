"""The snapshot: one row per URL, the latest usable fetch winning.

Every later job reads current bodies chosen by the same rule, so the rule lives here once:
a usable fetch (HTTP 200 and a JSON-object body) beats an unusable one; then the latest
``fetched_at``; then the greatest body text (null lowest); then the smallest status (null
lowest). All choices are struct maxima per key, which Spark combines map-side.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jsonweave.functions.json import usable, usable_filter
from jsonweave.operators.latest import best_per_key, smallest_first
from jsonweave.session import materialize

SNAPSHOT_COLUMNS = ["fetched_at", "status", "body", "error", "usable", "attempts"]


def with_usable(fetches: DataFrame) -> DataFrame:
    """Adds ``usable``: status 200 and a body that parses as a JSON object."""
    return fetches.withColumn("usable", usable("status", "body"))


def _order() -> list[str | Column]:
    return ["usable", "fetched_at", "body", *smallest_first(F.col("status"))]


def _reduce(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return best_per_key(
        rows,
        keys,
        _order(),
        payload=["status", "error"],
        aggs=[F.sum("attempts").cast("bigint").alias("attempts")],
    ).select(*keys, *SNAPSHOT_COLUMNS)


def snapshot(fetches: DataFrame, keys: Sequence[str] = ("kind", "url")) -> DataFrame:
    """One row per key with the chosen fetch, ``usable`` and ``attempts`` (all rows of it)."""
    rows = with_usable(fetches).withColumn("attempts", F.lit(1).cast("bigint"))
    return _reduce(rows, keys)


def merge_snapshot(
    previous: DataFrame, batch: DataFrame, keys: Sequence[str] = ("kind", "url")
) -> DataFrame:
    """Upserts a batch of fetch rows into an earlier snapshot.

    The rule is associative, so merging batch by batch gives the rows of one run over all.
    """
    rows = with_usable(batch).withColumn("attempts", F.lit(1).cast("bigint"))
    cols = [*keys, *SNAPSHOT_COLUMNS]
    return _reduce(previous.select(*cols).unionByName(rows.select(*cols)), keys)


def snapshot_as_of(fetches: DataFrame, as_of, keys: Sequence[str] = ("url",)) -> DataFrame:
    """The snapshot as it stood at ``as_of``: only fetches at or before that moment count."""
    return snapshot(fetches.where(F.col("fetched_at") <= F.lit(as_of).cast("timestamp")), keys)


Decode = Callable[[DataFrame, Sequence[str]], DataFrame]


def latest_decoded(fetches: DataFrame, decode: Decode) -> DataFrame:
    """Per url, the ``row`` decoded from its latest usable body with the greatest hash, and
    the smallest hash at that time as ``other``: they differ if several bodies are latest.

    Bodies are decoded where they are read; only fields and hashes are shuffled.
    """
    good = fetches.where(usable_filter("status", "body"))
    rows = decode(good.withColumn("_hash", F.xxhash64("body")), ["fetched_at", "_hash"])
    names = [c for c in rows.columns if c not in ("url", "fetched_at")]
    return rows.groupBy("url").agg(
        F.max_by(F.struct(*names), F.struct("fetched_at", "_hash")).alias("row"),
        F.max_by("_hash", F.struct("fetched_at", F.bitwise_not("_hash"))).alias("other"))


def current_documents(fetches: DataFrame, decode: Decode) -> DataFrame:
    """What ``decode`` reads from the current body of each url, without moving bodies.

    ``decode(rows, carry)`` turns rows with url and body into decoded rows, keeping the
    columns in ``carry``. Where different bodies share a url's latest time, the greatest
    text decides, and just those urls are read again.
    """
    best = materialize(latest_decoded(fetches, decode))
    clear = F.col("row._hash") == F.col("other")
    out = best.where(clear).select("url", "row.*").drop("_hash")
    tied = best.where(~clear).select("url")
    if tied.isEmpty():
        return out
    return out.unionByName(decode(current_bodies(fetches.join(tied, "url", "left_semi")), []))


def current_bodies(fetches: DataFrame, keys: Sequence[str] = ("url",)) -> DataFrame:
    """The current body of each URL: its latest usable fetch, ties to the greatest body.

    URLs without a usable fetch give no row. Output: keys, fetched_at, body.
    """
    good = fetches.where(usable_filter("status", "body"))
    return best_per_key(good, keys, ["fetched_at", "body"])
