"""Exact top-k search by inner product over a pivot-distance index."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jsonweave.llm.storage import written

SCALE = 1024
PIVOTS = 64
#: Vectors that give each query a first lower bound of its k-th best score.
SAMPLE = 4096
RING_ROWS = 256
SHARD_ROWS = 16384
SHARDS = 48
QUERIES_PER_TASK = 4096
ROUNDING = 1.0


def whole_numbers(column: pa.ListArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """floor(SCALE * x) of every component, zeros up to ``width``, and which vectors are usable."""
    column = column.cast(pa.large_list(pa.float64()))
    offsets = column.offsets.to_numpy()
    values = column.values.to_numpy(zero_copy_only=False)
    size = np.diff(offsets)
    row = np.repeat(np.arange(len(column)), size)
    inside = np.arange(offsets[0], offsets[-1])
    out = np.zeros((len(column), width))
    with np.errstate(invalid="ignore", over="ignore"):
        out[row, inside - offsets[row]] = np.floor(values[inside] * SCALE)
    usable = np.isfinite(out).all(axis=1) & column.is_valid().to_numpy(zero_copy_only=False)
    return out, usable


def scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point where sums stay below 2^53, else as integers."""
    if np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1] < 1 << 53:
        return queries @ vectors.T
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(-1, width)


def top(query: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Rows of each query's k greatest scores, ties to the smaller id, grouped by query."""
    order = np.lexsort((vec_id, -score, query))
    first = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - first < k]


def search(index: pa.Table, asked: pa.Table, width: int, longest: float, k: int) -> pa.Table:
    """The k best vectors of one shard for each query, ring by ring from the nearest on.

    With all vectors lifted onto a sphere of radius ``longest``, the greatest inner product
    is the smallest distance. A ring holds vectors of one pivot at similar distances r from
    it; a query at distance d from the pivot is at least |d - r| away from all of them. A
    ring is opened only for queries whose k-th best score is below what this allows.
    """
    index = index.sort_by([("pivot", "ascending"), ("distance", "ascending")])
    pivot, distance = (index.column(c).to_numpy() for c in ("pivot", "distance"))
    ids, vectors = index.column("vec_id").to_numpy(), matrix(index.column("vector"), width)
    own, queries = asked.column("vec_id").to_numpy(), matrix(asked.column("vector"), width)
    least, away = asked.column("least").to_numpy().copy(), asked.column("away").to_pylist()
    away = np.frombuffer(b"".join(away), "<f8").reshape(len(away), -1)
    change = np.flatnonzero(np.concatenate(([True], pivot[1:] != pivot[:-1])))
    edges = np.unique(np.concatenate([np.arange(a, b, RING_ROWS) for a, b in zip(change, np.append(change[1:], len(pivot)), strict=True)]))
    ends = np.append(edges[1:], len(pivot))
    to_pivot = away[:, pivot[edges]]
    gap = np.maximum(0, np.maximum(to_pivot - distance[ends - 1], distance[edges] - to_pivot))
    most = ((queries ** 2).sum(1)[:, None] + longest ** 2 - gap ** 2) / 2 + ROUNDING + 1e-9 * longest ** 2
    best = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    for ring in np.argsort(-most.max(axis=0), kind="stable"):
        active = np.flatnonzero(most[:, ring] >= least)
        if not len(active):
            continue
        a, b = edges[ring], ends[ring]
        score = scores(queries[active], vectors[a:b])
        q, v = np.nonzero((score >= least[active][:, None]) & (own[active][:, None] != ids[a:b]))
        best = [np.concatenate(x) for x in zip(best, (active[q], ids[a + v], score[q, v]), strict=True)]
        kept = top(*best, k)
        best = [x[kept] for x in best]
        full = np.bincount(best[0], minlength=len(own)) >= k
        last = np.cumsum(np.bincount(best[0], minlength=len(own))) - 1
        least[full] = np.maximum(least[full], best[2][last[full]])
    return pa.table({"query_id": own[best[0]], "vec_id": best[1], "score": best[2].astype(np.int64)})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k vectors with the greatest inner product for each query, exactly.

    Both tables have vec_id and embedding. Components x count as floor(1024 x). Returns
    query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id. A row with
    the query's own id is no candidate. Vectors that are null or hold a null, infinite or
    undefined component take no part, nor do rows without an id. Shorter vectors count as
    filled up with zeros. Repeated rows are candidates like any other. Other columns are
    ignored.

    Every vector is keyed by its nearest pivot and its distance to it; ranges of that key
    are the shards. Queries visit all shards in blocks, and open only those rings of a
    shard that the triangle inequality cannot rule out.
    """
    clean = "vec_id is not null and embedding is not null and not exists(embedding, x -> x is null)"
    vectors, queries = (t.where(clean).select(F.col("vec_id").cast("long"), "embedding") for t in (vectors, queries))
    width = vectors.union(queries).agg(F.max(F.size("embedding"))).first()[0] or 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, usable = whole_numbers(batch.column("embedding"), width)
            values = values[usable]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").filter(pa.array(usable)), pa.array((values ** 2).sum(axis=1)),
                 pa.array([v.tobytes() for v in values], pa.binary())], ["vec_id", "square", "vector"])

    schema = "vec_id long, square double, vector binary"
    points = written(vectors.mapInArrow(read, schema), "vectors")
    count, square = points.agg(F.count("*"), F.max("square")).first()
    longest = math.sqrt(square or 0)
    sample = points.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toArrow()
    sampled, sampled_ids = matrix(sample.column("vector"), width), sample.column("vec_id").to_numpy()
    pivots = np.unique(sampled, axis=0)
    pivots = pivots[np.random.default_rng(0).permutation(len(pivots))[:PIVOTS]]
    if not len(pivots):
        pivots = np.zeros((1, width))

    def lifted(rows: np.ndarray, height: np.ndarray) -> np.ndarray:
        """Distances of lifted vectors to the lifted pivots."""
        top_of = np.sqrt(np.maximum(longest ** 2 - (pivots ** 2).sum(1), 0))
        square = ((rows ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * rows @ pivots.T) + (height[:, None] - top_of) ** 2
        return np.sqrt(np.maximum(square, 0))

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("vector"), width)
            away = lifted(rows, np.sqrt(np.maximum(longest ** 2 - (rows ** 2).sum(1), 0)))
            pivot = away.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(pivot), pa.array(away.min(axis=1)), batch.column("vector")],
                ["vec_id", "pivot", "distance", "vector"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ids = matrix(batch.column("vector"), width), batch.column("vec_id").to_numpy()
            score = np.where(ids[:, None] == sampled_ids, -np.inf, scores(rows, sampled))
            least = np.partition(score, -k, axis=1)[:, -k] if len(sampled) >= k else np.full(len(rows), -np.inf)
            away = lifted(rows, np.zeros(len(rows)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(least), pa.array([a.tobytes() for a in away], pa.binary()), batch.column("vector")],
                ["vec_id", "least", "away", "vector"])

    shards = max(SHARDS, math.ceil(count / SHARD_ROWS))
    asked = written(queries.mapInArrow(read, schema).select("vec_id", "vector").mapInArrow(
        ask, "vec_id long, least double, away binary, vector binary"), "queries")
    blocks = max(1, math.ceil(asked.count() / QUERIES_PER_TASK))
    index = points.select("vec_id", "vector").mapInArrow(key, "vec_id long, pivot long, distance double, vector binary")
    index = written(index.repartitionByRange(shards, "pivot", "distance", "vec_id")
                    .withColumn("shard", F.spark_partition_id()), "pivot-distance-index")
    shards = index.agg(F.max("shard")).first()[0] or 0
    index = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards))))

    def answer(rows: pa.Table, questions: pa.Table) -> pa.Table:
        if not rows.num_rows or not questions.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        return search(rows, questions, width, longest, k)

    found = index.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(
        answer, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
