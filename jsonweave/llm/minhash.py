"""Near duplicates from banded MinHash signatures, with sequential Bayesian verification."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonweave.llm.components import components
from jsonweave.llm.near_duplicates import shingle_sets
from jsonweave.llm.storage import written
from jsonweave.llm.texts import STEP, mix, slices

SHINGLE = 4
PERCENT = 80
#: Two sets at the threshold agree in no band of ROWS hashes with a chance of 0.67 ** 40, about 1 in 10^7.
BANDS, ROWS = 40, 5
HASHES = BANDS * ROWS
#: Hashes that are compared at a time, and the chance at which a similar pair may be given up after each time.
BATCH = 40
MISS = 1e-7
#: Documents that are compared with each other in one task, on either side.
PART = 512
#: Bytes of text whose shingles are hashed at once, so that they stay in the processor's cache.
SLICE = 1 << 18
FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64) * STEP) | np.uint64(1)
SHIFTS = mix(np.arange(1, HASHES + 1, dtype=np.uint64) * STEP + np.uint64(7))


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest value of each of HASHES hash functions over each set; sets must not be empty."""
    elements = np.concatenate(sets)
    first = np.cumsum([0] + [len(s) for s in sets])[:-1]
    out = np.empty((len(sets), HASHES), dtype=np.uint64)
    for k in range(HASHES):
        out[:, k] = np.minimum.reduceat((elements ^ SHIFTS[k]) * FACTORS[k], first)
    return out


def least_agreement(percent: int) -> dict[int, int]:
    """How many of the first 40, 80, ... hashes must agree for a pair to stay a candidate.

    With a uniform prior, the similarity of a pair of which c of m hashes agree is at least t
    with the chance of at most c successes in m + 1 trials of chance t. The pair is given up
    when that falls below MISS.
    """
    t, out = percent / 100, {}
    for m in range(BATCH, HASHES + 1, BATCH):
        likely, c = 0.0, -1
        while likely < MISS:
            c += 1
            likely += math.comb(m + 1, c) * t ** c * (1 - t) ** (m + 1 - c)
        out[m] = c
    return out


def outlines(documents: DataFrame, shingle: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit digest of the shingle set, its bands, and 16 bits of each minimum."""
    weights = np.array([pow(int(STEP), j, 1 << 64) for j in range(ROWS)], dtype=np.uint64)
    names = mix(np.arange(1, BANDS + 1, dtype=np.uint64))

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                sets = shingle_sets(part, shingle)
                used = np.flatnonzero([len(s) > 0 for s in sets])
                least = minima([sets[i] for i in used]) if len(used) else np.zeros((0, HASHES), np.uint64)
                bands = mix((least.reshape(-1, BANDS, ROWS) * weights).sum(axis=2, dtype=np.uint64) + names)
                short = ((least * STEP) >> np.uint64(48)).astype("<u2")
                signature = [b""] * len(sets)
                for row, i in enumerate(used):
                    signature[i] = short[row].tobytes()
                edges = np.cumsum([0] + [BANDS * (len(s) > 0) for s in sets])
                digest = [int(s.sum(dtype=np.uint64)).to_bytes(8) + int(mix(s).sum(dtype=np.uint64)).to_bytes(8) for s in sets]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(digest, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(bands.ravel().view(np.int64))),
                    pa.array(signature, pa.binary())], ["doc_id", "n_shingles", "digest", "bands", "signature"])

    return documents.mapInArrow(
        outline, "doc_id long, n_shingles long, digest binary, bands array<long>, signature binary")


def packed(documents: DataFrame, shingle: int) -> DataFrame:
    """doc_id, signature and the sorted shingle hashes as bytes."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = pa.array([s.tobytes() for s in shingle_sets(part, shingle)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("signature"), sets], ["doc_id", "signature", "shingles"])

    return documents.mapInArrow(pack, "doc_id long, signature binary, shingles binary")


class Side:
    """Some documents of a group with their components, signatures and sets."""

    def __init__(self, rows: list[dict]) -> None:
        self.ids = np.array([r["doc_id"] for r in rows])
        self.component = np.array([r["component"] for r in rows])
        self.later = np.array([r["side"] == 2 for r in rows])
        self.signatures = np.frombuffer(b"".join(r["signature"] for r in rows), "<u2").reshape(len(rows), HASHES)
        self.sets = [np.frombuffer(r["shingles"], "<u8") for r in rows]
        self.size = np.array([len(s) for s in self.sets])


def links_between(left: Side, right: Side, percent: int, needed: dict[int, int]) -> list[tuple[int, int]]:
    """Links that join all components which a similar pair of a left and a right document joins.

    Signatures are compared batch by batch, and a pair is given up as soon as its agreement makes
    the threshold unlikely. What remains is compared in full. Documents that are in one component
    already, by earlier links too, need no comparison.
    """
    out = []
    for x, (name, size) in enumerate(zip(left.ids, left.size, strict=True)):
        open_ = (right.component != left.component[x]) & ~(right.later & (right.ids < name))
        open_ &= 100 * np.minimum(right.size, size) >= percent * np.maximum(right.size, size)
        rest = np.flatnonzero(open_)
        agree = np.zeros(len(rest), dtype=np.int64)
        for seen in range(0, HASHES, BATCH):
            if not len(rest):
                break
            batch = slice(seen, seen + BATCH)
            agree += (right.signatures[rest, batch] == left.signatures[x, batch]).sum(axis=1)
            likely = agree >= needed[seen + BATCH]
            rest, agree = rest[likely], agree[likely]
        for y in rest[np.argsort(-agree, kind="stable")].tolist():
            old, new = right.component[y], left.component[x]
            if old != new:
                common = len(np.intersect1d(left.sets[x], right.sets[y], assume_unique=True))
                if 100 * common >= percent * (size + right.size[y] - common):
                    out.append((int(name), int(right.ids[y])))
                    right.component[right.component == old] = new
                    left.component[left.component == old] = new
    return out


def verified(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the left (side 0) and the right documents of each (leader, one, two)."""
    needed, key = least_agreement(percent), ["leader", "one", "two"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, group = None, []

        def links() -> list[tuple[int, int]]:
            sides = [r for r in group if r["side"] == 0], [r for r in group if r["side"] > 0]
            return links_between(Side(sides[0]), Side(sides[1]), percent, needed) if all(sides) else []

        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if now != [row[c] for c in key]:
                    out += links()
                    now, group = [row[c] for c in key], []
                group.append(row)
            yield links_table(out)
        yield links_table(links())

    return rows.join(sets, "doc_id").select(*key, "side", "doc_id", "component", "signature", "shingles").repartition(
        *key).sortWithinPartitions(*key, "side", "doc_id").mapInArrow(compare, "a long, b long")


def links_table(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])


def part_of(count: str) -> F.Column:
    """A document's part, if ``count`` documents are dealt into parts of about PART."""
    return F.pmod(F.xxhash64("doc_id"), F.greatest(F.ceil(F.col(count) / PART), F.lit(1))).cast("int")


def parts_of(count: str) -> F.Column:
    """The numbers of all parts."""
    return F.explode(F.sequence(F.lit(0), (F.greatest(F.ceil(F.col(count) / PART), F.lit(1)) - 1).cast("int")))


def minhash_duplicates(documents: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE) -> DataFrame:
    """Groups of documents that are linked by similar sets of ``shingle``-word shingles, and which one stays.

    Two documents are linked when their sets' intersection is at least ``percent`` percent of
    their union. Returns one row per document: doc_id, n_shingles, component_id (the smallest
    doc_id that links reach) and kept, true for that document.

    1. Documents with equal sets are one node from here on.
    2. Nodes that agree in a band of their MinHash signatures are candidates. Each band value is
       led by the node that shares most of them with others, the likely original of many
       copies; all nodes of the values with one leader form a group.
    3. Every node of a group is compared with the leader. As a rule that joins all that belongs
       together.
    4. Nodes that are still in another component than their leader are compared with all others
       of the group that are in another component than theirs.

    Groups are dealt into parts of about PART nodes, so no task holds more than two of these. A
    group of nodes that are similar enough to share bands, but not to be linked, costs time that
    grows with its square.

    Documents without words, null texts included, are linked with nothing. Rows that repeat a
    doc_id are versions of one document, which has all their links; its n_shingles is the
    greatest. Rows without a doc_id are left out; other columns are ignored.
    """
    documents = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    outline = written(outlines(documents, shingle), "signatures")
    filled = outline.where("n_shingles > 0")
    classes = filled.groupBy("digest").agg(F.min("doc_id").alias("node"))
    nodes = classes.select(F.col("node").alias("doc_id"))
    banded = filled.join(nodes, "doc_id", "left_semi").select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").count().where("count > 1")
    banded = written(banded.join(shared, "band"), "shared-bands")
    weight = banded.groupBy("doc_id").agg(F.sum("count").alias("weight"))
    leaders = banded.join(weight, "doc_id").groupBy("band").agg(
        F.max(F.struct("weight", "doc_id")).getField("doc_id").alias("leader"))
    groups = written(banded.join(leaders, "band").where("doc_id <> leader").select("leader", "doc_id").distinct(), "candidates")
    signed = filled.select("doc_id", "signature").join(weight, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = written(packed(documents.join(signed, "doc_id"), shingle), "candidate-sets")

    size = groups.groupBy("leader").agg(F.count("*").alias("size"))
    led = groups.join(size, "leader").select("leader", part_of("size").alias("one"), F.lit(0).alias("two"), F.lit(1).alias("side"), "doc_id")
    lead = size.select("leader", parts_of("size").alias("one"), F.lit(0).alias("two"), F.lit(0).alias("side"), F.col("leader").alias("doc_id"))
    first = written(verified(led.union(lead).withColumn("component", F.col("doc_id")), sets, percent), "links-to-leaders")

    joined = components(first)
    known = groups.join(joined.withColumnsRenamed({"id": "doc_id"}), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    known = known.join(joined.select(F.col("id").alias("leader"), F.col("component").alias("main")), "leader", "left")
    known = written(known.withColumn("other", F.col("component") != F.coalesce("main", "leader")), "known-components")
    size = known.groupBy("leader").agg(F.count("*").alias("size"), F.count_if("other").alias("others")).where("others > 0 and size > 1")
    known = known.join(size, "leader")
    left = known.where("other").select("leader", part_of("others").alias("one"), parts_of("size").alias("two"), F.lit(0).alias("side"), "doc_id", "component")
    right = known.select("leader", parts_of("others").alias("one"), part_of("size").alias("two"),
                         F.when(F.col("other"), 2).otherwise(1).alias("side"), "doc_id", "component")
    second = verified(left.union(right), sets, percent)

    same = filled.join(classes, "digest").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    groups = components(first.union(second).union(same))
    sizes = outline.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    found = sizes.join(groups, sizes.doc_id == groups.id, "left").withColumn("component_id", F.coalesce("component", "doc_id"))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
