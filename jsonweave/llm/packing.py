"""Packing tokenized documents into sequences of one length by the sum-of-squares rule."""

from __future__ import annotations

import math
import sys
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jsonweave.llm.storage import written
from jsonweave.llm.tokens import encoder

END_OF_DOCUMENT = 0
#: Pieces that are packed together in one task: enough to waste under one percent.
PIECES_PER_GROUP = 8192
#: Share of a group's sequences, the emptiest, that are packed a second time.
REPACKED = 0.2
MOST_COPIES = 64
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACES = PIECES + ", sequence_id long, offset long"


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int) -> DataFrame:
    """Tokenize whole texts, end each with token 0, and cut those longer than ``capacity``.

    All pieces of a cut document but the first are ``capacity`` tokens long. Returns doc_id,
    piece, start, length and the CRC-32 of the piece's little-endian 32-bit ids. A null text counts
    as empty. A text that follows itself, as copies of a document do, is tokenized once.
    """
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file)
        last, pieces = None, []
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                rows = []
                for doc_id, value in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                    text = value.as_py() or ""
                    if text != last:
                        ids = encode(text)
                        ids.append(END_OF_DOCUMENT)
                        edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                        pieces = [(k, a, b - a, checksum(ids[a:b])) for k, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True))]
                        last = text
                    rows += [(doc_id, *piece) for piece in pieces]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(cut, PIECES)


def checksum(ids: array) -> int:
    """CRC-32 of the ids as little-endian unsigned 32-bit numbers."""
    if sys.byteorder == "big":
        ids = array("I", ids)
        ids.byteswap()
    return zlib.crc32(ids)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each piece, placed in the given order.

    A bin with room for ``g`` more tokens has gap ``g``. Each piece goes where the sum over
    all gaps of the squared number of open bins with that gap becomes smallest: into a bin
    of some gap, or into a new one. That keeps a varied stock of gaps for later pieces.
    """
    count = np.zeros(capacity + 1, dtype=np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    never = np.iinfo(np.int64).max
    for i, size in enumerate(lengths.tolist()):
        # Moving one bin from gap g to g - size changes the sum by 2 * (count[g - size] - count[g] + 1).
        cost = np.where(count[size:] > 0, 2 * (count[:capacity + 1 - size] - count[size:] + 1), never)
        if count[size]:
            cost[0] = 1 - 2 * count[size]  # the bin is full and leaves the sum
        left = int(cost.argmin())  # the smallest remaining gap among equal costs
        if cost[left] <= (2 * count[capacity - size] + 1 if size < capacity else 0):
            gap = left + size
            number = open_bins[gap].pop()
            count[gap] -= 1
        else:
            gap, left, number = capacity, capacity - size, used
            used += 1
        bins[i], offsets[i] = number, capacity - gap
        if left:
            open_bins[left].append(number)
            count[left] += 1
    return bins, offsets


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each piece, each placed in the fullest bin with room for it."""
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    some = np.zeros(capacity + 1, dtype=bool)
    bins, offsets, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, size in enumerate(lengths.tolist()):
        gap = size + int(some[size:].argmax())
        if some[gap]:
            number = open_bins[gap].pop()
            some[gap] = bool(open_bins[gap])
        else:
            gap, number, used = capacity, used, used + 1
        bins[i], offsets[i] = number, capacity - gap
        open_bins[gap - size].append(number)
        some[gap - size] = True
    return bins, offsets


def tightened(lengths: np.ndarray, bins: np.ndarray, offsets: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The same packing with its emptiest bins packed anew by best fit, if that saves any.

    The stock of gaps that the sum-of-squares rule keeps for later pieces is left over at the end.
    """
    filled = np.bincount(bins, weights=lengths)
    worst = np.argsort(filled, kind="stable")[:math.ceil(len(filled) * REPACKED)]
    again = np.flatnonzero(np.isin(bins, worst))
    new, places = best_fit(lengths[again], capacity)
    if new.max(initial=-1) + 1 >= len(worst):
        return bins, offsets
    bins, offsets = bins.copy(), offsets.copy()
    bins[again], offsets[again] = np.sort(worst)[new], places
    return bins, offsets


def pack(pieces: DataFrame, capacity: int, per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """Add sequence_id and offset to pieces of at most ``capacity`` tokens.

    Pieces are dealt by a hash of their document and number into groups of about
    ``per_group``; each group is packed on its own, longest piece first. Copies of a document go to
    different groups, so no sequence repeats one (with more than MOST_COPIES, some may). The
    placement does not depend on partitions or on the order of rows. Needs doc_id, piece, length and
    ids_crc32; other columns travel along.
    """
    copies = pieces.where("piece = 0 and doc_id is not null").groupBy("doc_id").count().agg(F.max("count")).first()[0] or 1
    groups = max(1, math.ceil(pieces.count() / per_group), min(copies, MOST_COPIES))
    out = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop(columns="group").sort_values(
            ["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        lengths = rows["length"].to_numpy()
        bins, offsets = tightened(lengths, *sum_of_squares(lengths, capacity), capacity)
        return rows.assign(sequence_id=bins + (int(key[0]) << 32), offset=offsets)

    group = F.xxhash64("doc_id", "piece", F.when(F.col("doc_id").isNull(), F.col("ids_crc32")))
    if copies > 1:
        copy = F.row_number().over(Window.partitionBy("doc_id", "piece").orderBy("length", "ids_crc32"))
        group = F.shiftright(group, 1) + F.when(F.col("doc_id").isNull(), 0).otherwise(copy)
    return pieces.withColumn("group", F.pmod(group, F.lit(groups))).groupBy("group").applyInPandas(
        place, f"{out}, sequence_id long, offset long")


def packed_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """Tokenize, cut and pack whole documents into as few sequences as the rule finds.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and
    offset. Offsets of a sequence are gapless from 0. Null and empty texts are one token,
    the end of document. Rows that repeat a ``doc_id``, or have none, are packed like any
    other. No rows give no sequences; other columns are ignored.
    """
    return pack(written(token_pieces(documents, tokenizer_file, capacity), "token-pieces"), capacity)
