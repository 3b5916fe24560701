"""Hard negatives for contrastive training: other-label vectors that score almost as high as a positive.

Scores are exact integer inner products from a residue number system: single-precision matrix
products of the components modulo several small primes, joined by the Chinese remainder theorem.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jsonweave.llm.storage import written

SCALE = 256
#: Single precision holds every whole number up to this.
EXACT = 1 << 24
#: Components that are multiplied before the sums are reduced modulo the prime.
COLUMNS = 1024
#: Vectors and anchors that meet in one task, at most about, and tasks for small tables.
SHARD_ROWS, SHARDS = 1 << 18, 48
ANCHORS = 1 << 15
#: Anchors and vectors whose scores are held at once.
TILE_ANCHORS, TILE_ROWS = 1024, 4096
#: Beyond all scores.
EVERYTHING = 1 << 62
BEST = "anchor_id long, asked long, vec_id long, score long"


def scaled(column: pa.ListArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """floor(SCALE * x) of every component, zeros up to ``width``, and which vectors are finite and not null."""
    column = column.cast(pa.large_list(pa.float64()))
    offsets, values = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
    size, inside = np.diff(offsets), np.arange(offsets[0], offsets[-1])
    row = np.repeat(np.arange(len(column)), size)
    out = np.zeros((len(column), width))
    with np.errstate(invalid="ignore", over="ignore"):
        out[row, inside - offsets[row]] = np.floor(values[inside] * SCALE)
    return out, np.isfinite(out).all(axis=1) & column.is_valid().to_numpy(zero_copy_only=False)


def primes_for(width: int, greatest_score: float) -> list[int]:
    """Odd primes, largest first, whose residues multiply exactly and together tell all scores apart.

    A sum of products of residues of at most p / 2 stays below ``EXACT``. Scores beyond 64 bits
    cannot be returned, so no more than these are told apart.
    """
    largest = 2 * math.isqrt(EXACT // max(1, min(width, COLUMNS))) - 1
    out, product = [], 1
    for p in range(min(largest, 1021), 2, -2):
        if product > 4 * min(greatest_score + 1, float(1 << 63)):
            break
        if all(p % d for d in range(3, math.isqrt(p) + 1, 2)):
            out.append(p)
            product *= p
    return out


def balanced(values: np.ndarray, p: int) -> np.ndarray:
    """Residues modulo ``p`` around zero, in single precision."""
    return values - np.rint(values / np.float32(p)) * np.float32(p)


def residues(vectors: np.ndarray, primes: Sequence[int]) -> np.ndarray:
    """Whole-number vectors modulo each prime: vectors x primes x width."""
    return np.stack([balanced(np.fmod(vectors, p).astype(np.float32), p) for p in primes], axis=1).astype(np.int16)


def scores(anchors: np.ndarray, vectors: np.ndarray, primes: Sequence[int]) -> np.ndarray:
    """Exact inner products from the residues (primes x rows x width, single precision).

    The digits of a score in mixed radix follow from its residues one by one. As they lie around
    zero, so do the numbers that they stand for, and signs need no care.
    """
    digits: list[np.ndarray] = []
    for k, p in enumerate(primes):
        rest = np.zeros((anchors.shape[1], vectors.shape[1]), dtype=np.float32)
        for start in range(0, anchors.shape[2], COLUMNS):
            part = slice(start, start + COLUMNS)
            rest = balanced(rest + balanced(anchors[k][:, part] @ vectors[k][:, part].T, p), p)
        for digit, earlier in zip(digits, primes, strict=False):
            rest = balanced((rest - digit) * np.float32(pow(earlier, -1, p)), p)
        digits.append(rest)
    number = np.float64 if math.prod(primes) < 1 << 52 else np.int64
    out, weight = digits[0].astype(number), 1
    for digit, earlier in zip(digits[1:], primes, strict=False):
        weight = weight * earlier
        # Beyond 64 bits the sum wraps around, back to the score.
        factor = weight if number is np.float64 else np.uint64(weight % (1 << 64)).astype(np.int64)
        out += digit.astype(number) * factor
    return out


def windows(scores: list[list[int]], least_percent: int, most_percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Ends of the window below each score of each anchor: over the first, up to the second.

    Anchors with fewer scores than others get windows that nothing falls into.
    """
    size = np.array([len(s) for s in scores])
    used = np.arange(size.max()) < size[:, None]
    over, upto = np.full(used.shape, EVERYTHING), np.full(used.shape, -EVERYTHING)
    known = np.concatenate([np.array(s, dtype=np.int64) for s in scores])
    over[used], upto[used] = -(-known * least_percent // 100) - 1, known * most_percent // 100
    return over, upto


def first_in_windows(index: pa.Table, asked: pa.Table, over: np.ndarray, upto: np.ndarray, primes: Sequence[int], k: int,
                     same_label: bool) -> pa.Table:
    """The ``k`` best vectors of one shard in each window of scores of each anchor.

    A window goes from above ``over`` up to ``upto`` (anchors x windows). Only vectors of the
    anchor's label count, or only others. Vectors come in order of their ids, so that a later
    one with an equal score is never better; once a window has ``k`` vectors, the last one's
    score is its lower end.
    """
    index = index.sort_by("vec_id")
    ids, labels = index.column("vec_id").to_numpy(), index.column("label").to_numpy()

    def matrices(column: pa.ChunkedArray) -> np.ndarray:
        packed = np.frombuffer(b"".join(column.to_pylist()), "<i2").reshape(len(column), len(primes), -1)
        return np.ascontiguousarray(packed.transpose(1, 0, 2), dtype=np.float32)

    found, count = [], over.shape[1]
    for a in range(0, asked.num_rows, TILE_ANCHORS):
        part, low, high = asked.slice(a, TILE_ANCHORS), over[a:a + TILE_ANCHORS].copy(), upto[a:a + TILE_ANCHORS]
        own, label = part.column("vec_id").to_numpy(), part.column("label").to_numpy()
        anchors = matrices(part.column("vector"))
        best = [np.zeros(0, np.int64)] * 3  # number of the window, vector, score
        start, rows = 0, 256
        while start < len(ids):
            end = min(start + rows, len(ids))
            score = scores(anchors, matrices(index.column("vector").slice(start, end - start)), primes)
            wanted = (score > low.min(axis=1)[:, None]) & (score <= high.max(axis=1)[:, None])
            wanted &= (label[:, None] == labels[start:end]) == same_label
            who, what = np.nonzero(wanted & (own[:, None] != ids[start:end]))
            score = score[who, what].astype(np.int64)
            row, window = np.nonzero((score[:, None] > low[who]) & (score[:, None] <= high[who]))
            best = [np.concatenate(x) for x in zip(best, (who[row] * count + window, start + what[row], score[row]), strict=True)]
            order = np.lexsort((best[1], -best[2], best[0]))
            place = np.arange(len(order)) - np.searchsorted(best[0][order], best[0][order])
            best = [x[order[place < k]] for x in best]
            last = place[place < k] == k - 1
            low.ravel()[best[0][last]] = np.maximum(low.ravel()[best[0][last]], best[2][last])
            start, rows = end, min(rows * 2, TILE_ROWS)
        found.append(pa.table({"anchor_id": own[best[0] // count], "asked": best[0] % count, "vec_id": ids[best[1]], "score": best[2]}))
    return pa.concat_tables(found)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, most_percent: int = 100) -> DataFrame:
    """For each anchor and each of its positives, the best vectors of other labels in a window below the positive.

    Both tables have vec_id, embedding and an integer label. A score is the inner product of
    two vectors whose components x count as floor(256 x). An anchor's positives are the
    ``positives`` other vectors of its label with the highest scores. The negatives of a positive
    are the ``negatives`` vectors of other labels with the highest scores among those from
    ``least_percent`` to ``most_percent`` percent of the positive's score. Ties go to the smaller
    vec_id. Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score; nothing for a positive without such vectors.

    Rows with a null id, label or vector, or with a null or non-finite component, take no part.
    Shorter vectors count as filled up with zeros. Rows that repeat a vec_id are candidates like
    any other; of such anchors, the greatest label and vector count. Other columns are ignored.

    Vectors lie in shards by label. Anchors meet the shards in blocks: for the positives only
    those of their label, for the negatives all.
    """
    clean = "vec_id is not null and label is not null and embedding is not null and not exists(embedding, x -> x is null)"
    vectors, anchors = (t.where(clean).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
                        for t in (vectors, anchors))
    anchors = anchors.groupBy("vec_id").agg(F.max(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("embedding").value_lengths().to_numpy(zero_copy_only=False)
            values, usable = scaled(batch.column("embedding"), int(size.max(initial=0)))
            square = (values[usable] ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(usable.sum())]), pa.array([int(size.max(initial=0))]), pa.array([float(square.max(initial=0))])],
                ["rows", "width", "square"])

    rows, width, square = vectors.union(anchors).mapInArrow(measure, "rows long, width long, square double").agg(
        F.sum("rows"), F.max("width"), F.max("square")).first()
    width = max(width or 0, 1)
    primes = primes_for(width, square or 0)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, usable = scaled(batch.column("embedding"), width)
            packed = [r.tobytes() for r in residues(values[usable], primes).astype("<i2")]
            kept = pa.array(usable)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").filter(kept), batch.column("label").filter(kept), pa.array(packed, pa.binary())],
                ["vec_id", "label", "vector"])

    schema = "vec_id long, label long, vector binary"
    shards = max(SHARDS, math.ceil((rows or 0) / SHARD_ROWS))
    index = written(written(vectors.mapInArrow(reduce, schema), "residues").repartitionByRange(shards, "label", "vec_id")
                    .withColumn("shard", F.spark_partition_id()), "residues-by-label")
    asked = written(anchors.mapInArrow(reduce, schema), "anchors")
    blocks = max(1, math.ceil(asked.count() / ANCHORS))
    last = index.agg(F.max("shard")).first()[0] or 0
    index = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))

    def best(questions: DataFrame, k: int, same_label: bool) -> DataFrame:
        def answer(rows: pa.Table, questions: pa.Table) -> pa.Table:
            if not rows.num_rows or not questions.num_rows:
                return pa.table({c: pa.array([], pa.int64()) for c in ("anchor_id", "asked", "vec_id", "score")})
            if same_label:
                upto = np.full((questions.num_rows, 1), EVERYTHING)
                over = -upto
            else:
                over, upto = windows(questions.column("scores").to_pylist(), least_percent, most_percent)
            return first_in_windows(rows, questions, over, upto, primes, k, same_label)

        found = index.groupBy("shard", "block").cogroup(questions.groupBy("shard", "block")).applyInArrow(answer, BEST)
        place = F.row_number().over(Window.partitionBy("anchor_id", "asked").orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", place).where(F.col("rank") <= k)

    span = index.groupBy("label").agg(F.min("shard").alias("from"), F.max("shard").alias("to"))
    near = asked.join(span, "label").withColumn("shard", F.explode(F.sequence("from", "to"))).drop("from", "to")
    chosen = written(best(near, positives, True).select(
        "anchor_id", (F.col("rank") - 1).cast("long").alias("asked"), F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score")), "positives")
    known = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.transform(
        F.sort_array(F.collect_list(F.struct("asked", "positive_score"))), lambda p: p["positive_score"]).alias("scores"))
    everywhere = asked.join(known, "vec_id").withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(last))))
    return best(everywhere, negatives, False).join(chosen, ["anchor_id", "asked"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
