"""Near-duplicate documents: an exact Jaccard join of word shingles through PartEnum signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonweave.llm.components import components
from jsonweave.llm.storage import written
from jsonweave.llm.texts import expand, mix, slices, text_bytes, window_codes, word_codes, word_spans

SHINGLE = 5
PERCENT = 80
#: Parts of the feature domain from which signatures are made. Of two sets at the threshold,
#: each part is untouched by their differences with a chance over a third, so all 48 are
#: touched with a chance under 1 in 10^8. Sets that need fewer parts use all of them.
PARTS = 48
REPEATS = 8
#: Documents of a candidate group that are compared within one task, twice over.
GROUP = 512
#: Bytes of text whose shingles a worker holds at once.
SLICE = 1 << 20


def shingle_sets(batch: pa.RecordBatch, shingle: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's word shingles, A-Z in lower case.

    A text with fewer words than ``shingle`` has its whole word sequence as its only one.
    """
    data, offsets = text_bytes(batch.column("text"))
    starts, ends, first = word_spans(data, offsets)
    words = word_codes(data, starts, ends, lower=True)
    codes = window_codes(words, shingle)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= shingle:
            out.append(np.unique(codes[a:b - shingle + 1]))
        else:
            out.append(window_codes(words[a:b], b - a) if b > a else codes[:0])
    return out


def size_bands(percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Greatest set size of each band, and into how many parts it divides the domain.

    Two sets of at most u elements that reach the threshold differ in at most
    2u(100 - percent) / (100 + percent) elements. One part more than that leaves at least
    one part in which they are the same.
    """
    greatest = [4]
    while greatest[-1] < 1 << 40:
        greatest.append(max(greatest[-1] * 3 // 2, greatest[-1] + 1))
    greatest = np.array(greatest)
    return greatest, 2 * greatest * (100 - percent) // (100 + percent) + 1


def signatures(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """PartEnum signatures of sets: number of the set, signature.

    The larger of two similar sets decides their common band, so each set signs in the bands
    of all sizes that it could be the smaller partner of: one or two. A signature is a hash
    of all the set's elements in one part.
    """
    greatest, parts = size_bands(percent)
    size = np.array([len(s) for s in sets])
    elements = np.concatenate([*sets, np.zeros(0, np.uint64)])
    owner = np.repeat(np.arange(len(sets)), size)
    own, last = np.searchsorted(greatest, size), np.searchsorted(greatest, size * 100 // percent)
    out = []
    for step in range(int((last - own).max(initial=0)) + 1):
        band = own + step
        count = np.where(band <= last, parts[band], 0)
        for repeat in range(REPEATS):
            # Small sets have few parts: dividing the domain anew makes up for empty ones.
            signs = (count > 0) & (repeat < np.maximum(PARTS // np.maximum(count, 1), 1))
            used = signs[owner]
            if not used.any():
                break
            who, n = owner[used], count[owner[used]].astype(np.uint64)
            code = mix(elements[used] + np.uint64(repeat + 1))
            part = code % n
            kept = part < PARTS
            who, code, part = who[kept], code[kept], part[kept].astype(np.int64)
            place = who * PARTS + part
            order = np.argsort(place, kind="stable")
            place, code = place[order], mix(code[order])
            first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
            total = np.add.reduceat(code, first)
            number = np.diff(np.append(first, len(place)))
            who, part = place[first] // PARTS, place[first] % PARTS
            # One shingle alone says little where parts hold several.
            telling = (number > 1) | (count[who] < PARTS)
            label = ((band[who] * REPEATS + repeat) * PARTS + part).astype(np.uint64)
            out.append((who[telling], mix(total + mix(label))[telling]))
    if not out:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(c) for c in zip(*out, strict=True))


def outlines(documents: DataFrame, shingle: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit digest of the shingle set and its signatures."""
    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                sets = shingle_sets(part, shingle)
                who, signature = signatures(sets, percent)
                order = np.argsort(who, kind="stable")
                edges = np.searchsorted(who[order], np.arange(len(sets) + 1)).astype(np.int32)
                digest = [int(s.sum(dtype=np.uint64)).to_bytes(8) + int(mix(s).sum(dtype=np.uint64)).to_bytes(8)
                          for s in sets]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(digest, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(edges), pa.array(signature[order].view(np.int64)))],
                    ["doc_id", "n_shingles", "digest", "signatures"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        outline, "doc_id long, n_shingles long, digest binary, signatures array<long>")


def packed_sets(documents: DataFrame, shingle: int) -> DataFrame:
    """doc_id and its sorted shingle hashes as bytes."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([s.tobytes() for s in shingle_sets(part, shingle)], pa.binary())],
                    ["doc_id", "shingles"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, "doc_id long, shingles binary")


def links_within(names: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all documents of one group that similar sets connect.

    Every pair is compared, but as two small sets: what each document differs in from the
    elements that most of the group has. Copies of one original then cost little more than
    their edits, and documents that share one passage little more than the passage.
    """
    size = np.array([len(s) for s in sets])
    if len(sets) == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        return [tuple(names)] if 100 * common >= percent * (size.sum() - common) else []
    values, element = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), size)
    usual = np.bincount(element) * 2 > len(sets)
    place = np.cumsum(usual) - 1
    lacks = np.ones((len(sets), int(usual.sum())), dtype=bool)
    has = usual[element]
    lacks[owner[has], place[element[has]]] = False
    lacking, missing = np.nonzero(lacks)
    who = np.concatenate((owner[~has], lacking))
    what = np.concatenate((element[~has], np.flatnonzero(usual)[missing]))
    differs = np.bincount(who, minlength=len(sets))
    order = np.argsort(what, kind="stable")
    holders, starts = who[order], np.searchsorted(what[order], np.arange(len(values) + 1))
    shared = np.diff(starts)[what] > 1
    who, what = who[shared], what[shared]
    order = np.argsort(who, kind="stable")
    what, edges = what[order], np.searchsorted(who[order], np.arange(len(sets) + 1))
    label, out = np.arange(len(sets)), []
    for x in range(len(sets) - 1):
        mine = what[edges[x]:edges[x + 1]]
        both = np.bincount(holders[expand(starts[mine], starts[mine + 1] - starts[mine])], minlength=len(sets))
        common = (size[x] + size - differs[x] - differs + 2 * both) // 2
        similar = 100 * common >= percent * (size[x] + size - common)
        for y in np.flatnonzero(similar & (label != label[x])).tolist():
            if label[y] != label[x]:
                out.append((names[x], names[y]))
                label[label == label[y]] = label[x]
    return out


def linked(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect the documents of each group, given rows (leader, doc_id).

    A group of more than GROUP documents is dealt into parts, and each pair of parts is
    compared in a task of its own, so no task needs more than two parts in memory.
    """
    parts = groups.groupBy("leader").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    rows = groups.join(parts, "leader").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.greatest("parts", F.lit(1)) - 1)))
    rows = rows.select("leader", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "doc_id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, names, members, out = None, [], [], []
        for batch in batches:
            for *now, name, shingles in zip(*(batch.column(c).to_pylist() for c in ("leader", "one", "two", "doc_id", "shingles")), strict=True):
                if now != key:
                    out += links_within(names, members, percent) if len(names) > 1 else []
                    key, names, members = now, [], []
                names.append(name)
                members.append(np.frombuffer(shingles, np.uint64))
            yield links_table(out)
            out = []
        yield links_table(links_within(names, members, percent) if len(names) > 1 else [])

    place = ["leader", "one", "two"]
    return rows.join(sets, "doc_id").select(*place, "doc_id", "shingles").repartition(*place).sortWithinPartitions(
        *place, "doc_id").mapInArrow(compare, "a long, b long")


def links_table(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])


def near_duplicates(documents: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE) -> DataFrame:
    """Groups of documents that are linked by similar sets of ``shingle``-word shingles.

    Two documents are linked when their sets' intersection is at least ``percent`` percent
    of their union; a group is what links reach. Returns one row per document: doc_id,
    n_shingles and component_id, the smallest ``doc_id`` of its group.

    1. Documents with equal sets are one node from here on.
    2. Nodes that share a PartEnum signature are candidates. Each signature is led by its
       node that shares most signatures with others, the likely original of many copies,
       and the nodes of all signatures with one leader form a group.
    3. Each group is searched for links in full, so none is missed, but returns no more links
       than connect it. Pairs never leave a task.

    Documents without words, null texts included, are linked with nothing. Rows that repeat
    a ``doc_id`` are versions of one document, which has all their links; its n_shingles is
    the greatest. Rows without a ``doc_id`` are left out; other columns are ignored.
    """
    documents = documents.where("doc_id is not null").select("doc_id", "text")
    outline = written(outlines(documents, shingle, percent), "shingle-outlines")
    classes = outline.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("node"))
    nodes = classes.select(F.col("node").alias("doc_id"))
    signed = outline.join(nodes, "doc_id", "left_semi").select("doc_id", F.explode("signatures").alias("signature"))
    shared = signed.groupBy("signature").count().where("count > 1")
    signed = written(signed.join(shared, "signature"), "shared-signatures")
    sizes = outline.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))

    weight = signed.groupBy("doc_id").agg(F.sum("count").alias("weight"))
    leaders = signed.join(weight, "doc_id").groupBy("signature").agg(
        F.max(F.struct("weight", "doc_id")).getField("doc_id").alias("leader"))
    groups = signed.join(leaders, "signature").select("leader", "doc_id").distinct()
    sets = packed_sets(documents.join(weight, "doc_id", "left_semi"), shingle)
    links = linked(written(groups, "candidate-groups"), written(sets, "shingle-sets"), percent)
    same = outline.where("n_shingles > 0").join(classes, "digest").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    groups = components(links.union(same))
    return sizes.join(groups, sizes.doc_id == groups.id, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
