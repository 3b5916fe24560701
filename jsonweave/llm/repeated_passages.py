"""Word passages that occurred before, found through super-k-mers and cut out."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonweave.llm.storage import written
from jsonweave.llm.texts import expand, mix, runs, slices, text_bytes, window_codes, word_codes, word_spans

WINDOW = 20
#: Words of the shingles among which each window's minimiser is chosen.
MINIMISER = 3
#: Bytes of text whose windows meet in one bucket: some two million windows.
BUCKET_BYTES = 8 << 20
#: Bytes of a window's code that travel to find candidates, next to four of its minimiser, and to settle them.
SIFTING_BYTES, CODE_BYTES = 4, 8
RUNS = "bucket long, docs binary, starts binary, counts binary, marks binary, codes binary"
SPANS = "doc_id long, start int, count int"


def later_repeats(keys: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which windows have a twin that starts earlier; needs rows ordered by document and start."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.concatenate(([True], keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, bool)
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))] if len(keys) else order
    out = np.empty(len(keys), dtype=bool)
    out[order] = (docs[order] != docs[first]) | (starts[order] != starts[first])
    return out


def shared(keys: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which windows have a twin at another place; needs rows ordered by document and start."""
    order = np.argsort(keys, kind="stable")
    begin, count = runs(keys[order])
    first, last = order[begin], order[begin + count - 1]
    out = np.empty(len(keys), dtype=bool)
    out[order] = np.repeat((docs[first] != docs[last]) | (starts[first] != starts[last]), count)
    return out


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])


def repeated_spans(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Stretches of windows whose words also start earlier in the corpus.

    Returns doc_id, start (number of a word, from 0) and count: the windows of ``window``
    words that start at words start to start + count - 1 are repeats. Consecutive windows
    with the same minimiser, the smallest hash among their three-word shingles, travel
    together to the minimiser's bucket as one packed string of window codes. They do so
    twice: first all windows with short codes, which name the candidates, then only these
    with whole codes, of which a bucket keeps the earliest window each. Windows repeated
    within one slice of the input are settled there, so a passage that is everywhere is sent
    once a slice.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, math.ceil(size / BUCKET_BYTES))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield packed(part.take(pc.sort_indices(part.column("doc_id"))), window, buckets, SIFTING_BYTES)

    def cut_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.filter(batch.column("spans").is_valid()), "text"):
                yield packed(part.take(pc.sort_indices(part.column("doc_id"))), window, buckets, CODE_BYTES)

    def sift(rows: pa.Table) -> pa.Table:
        known, windows = unpacked(rows, SIFTING_BYTES)
        found = spans_of(windows, shared(*windows))
        return pa.table(columns_of(known, found) | {"settled": np.repeat([True, False], [len(known[0]), len(found[0])])})

    def settle(rows: pa.Table) -> pa.Table:
        known, windows = unpacked(rows, CODE_BYTES)
        return pa.table(columns_of(known, spans_of(windows, later_repeats(*windows))))

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    sifted = written(rows.where("doc_id is not null").mapInArrow(cut, RUNS).groupBy("bucket").applyInArrow(
        sift, SPANS + ", settled boolean"), "passages")
    candidates = rows.join(spans_by_document(sifted.where("not settled")), "doc_id", "left").select("doc_id", "text", "spans")
    return sifted.where("settled").select("doc_id", "start", "count").union(
        candidates.mapInArrow(cut_candidates, RUNS).groupBy("bucket").applyInArrow(settle, SPANS))


def spans_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("spans"))


def unpacked(rows: pa.Table, code_bytes: int) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
    """What ``packed`` sent to a bucket: known repeats (document, start, count), and all other
    windows (key, document, start), ordered by document and start."""
    read = {c: np.frombuffer(b"".join(rows.column(c).to_pylist()), t)
            for c, t in (("docs", "<i8"), ("starts", "<i4"), ("counts", "<i4"), ("marks", "<u4"))}
    settled = read["marks"] == 0
    known = tuple(read[c][settled] for c in ("docs", "starts", "counts"))
    docs, starts, counts, marks = (read[c][~settled] for c in ("docs", "starts", "counts", "marks"))
    wide = np.zeros((counts.sum(), 8), dtype=np.uint8)
    wide[:, :code_bytes] = np.frombuffer(b"".join(rows.column("codes").to_pylist()), np.uint8).reshape(-1, code_bytes)
    order = np.lexsort((starts, docs))
    at = expand((np.cumsum(counts) - counts)[order], counts[order])
    docs, starts, counts, marks = docs[order], starts[order], counts[order], marks[order]
    keys = wide.view("<u8")[:, 0][at]
    if code_bytes < CODE_BYTES:
        keys = keys << np.uint64(32) | np.repeat(marks.astype(np.uint64), counts)
    return known, (keys, np.repeat(docs, counts), expand(starts, counts))


def spans_of(windows: tuple[np.ndarray, ...], chosen: np.ndarray) -> tuple[np.ndarray, ...]:
    """Document, start and count of each stretch of chosen windows."""
    docs, starts = windows[1][chosen], windows[2][chosen]
    first, counts = runs(docs, starts - np.arange(len(starts)))
    return docs[first], starts[first], counts


def columns_of(*parts: tuple[np.ndarray, ...]) -> dict[str, np.ndarray]:
    docs, starts, counts = (np.concatenate(c) for c in zip(*parts, strict=True))
    return {"doc_id": docs, "start": starts.astype(np.int32), "count": counts.astype(np.int32)}


def inside(spans: pa.ListArray, per_doc: np.ndarray) -> np.ndarray:
    """Which of all windows, ``per_doc`` of them in each document, lie in the document's spans."""
    row = pc.list_parent_indices(spans).to_numpy()
    span = pc.list_flatten(spans)
    start, count = (pc.struct_field(span, c).to_numpy().astype(np.int64) for c in ("start", "count"))
    before, edge = (np.cumsum(per_doc) - per_doc)[row], np.zeros(per_doc.sum() + 1, np.int64)
    np.add.at(edge, before + np.minimum(start, per_doc[row]), 1)
    np.add.at(edge, before + np.minimum(start + count, per_doc[row]), -1)
    return np.cumsum(edge[:-1]) > 0


def packed(part: pa.RecordBatch, window: int, buckets: int, code_bytes: int) -> pa.RecordBatch:
    """The runs of windows of some documents, a row for each bucket; mark 0 means known repeats.

    If there is a column ``spans``, only the windows in them.
    """
    data, offsets = text_bytes(part.column("text"))
    starts, ends, first_word = word_spans(data, offsets)
    words = word_codes(data, starts, ends)
    per_doc = np.maximum(np.diff(first_word) - window + 1, 0)
    at = expand(first_word[:-1], per_doc)
    docs = np.repeat(part.column("doc_id").to_numpy(), per_doc)
    start = expand(np.zeros(len(per_doc), np.int64), per_doc)
    if "spans" in part.schema.names:
        candidate = inside(part.column("spans"), per_doc)
        at, docs, start = at[candidate], docs[candidate], start[candidate]
    shingle = min(MINIMISER, window)
    codes = window_codes(words, window)[at]
    marks = sliding_minimum(window_codes(words, shingle), window - shingle + 1)[at] if len(at) else codes
    again = later_repeats(codes, docs, start)
    first, counts = runs(docs, start - np.arange(len(start)), marks, again)
    mark = np.where(again[first], 0, np.maximum(marks[first] >> np.uint64(32), 1)).astype("<u4")
    bucket = (mix(np.where(again[first], docs[first].astype(np.uint64), marks[first])) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    first, counts, mark, bucket = first[order], counts[order], mark[order], bucket[order]
    sent = np.where(mark == 0, 0, counts)
    code = codes[expand(first, sent)].astype("<u8").view(np.uint8).reshape(-1, 8)[:, 8 - code_bytes:]
    begin, length = runs(bucket)
    cut = np.append(begin, len(bucket))
    code_cut = np.append(0, np.cumsum(sent))[cut]

    def column(values: np.ndarray, edges: np.ndarray) -> pa.Array:
        return pa.array([values[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary())

    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[begin]), column(docs[first].astype("<i8"), cut), column(start[first].astype("<i4"), cut),
         column(counts.astype("<i4"), cut), column(mark, cut), column(code, code_cut)],
        ["bucket", "docs", "starts", "counts", "marks", "codes"])


def without_repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word covered by a window of words that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or before it in the same one.
    Words are stretches without white space (space and U+0009 to U+000D), compared exactly.
    Windows are judged on the input, not on what is left of it.

    Returns doc_id, n_words, n_removed and text, the words that stay joined by one space;
    one row per input row. Null texts have no words. Rows that repeat a ``doc_id`` are
    versions of one document: they are no repeats of each other, and what is repeated in
    one goes from all. Rows without a ``doc_id`` stay whole. Other columns are ignored.
    """
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                out = []
                for text, spans in zip(part.column("text").to_pylist(), part.column("spans").to_pylist(), strict=True):
                    words = (text or "").encode().split()
                    total = len(words)
                    if spans:
                        edge = np.zeros(total + 1, dtype=np.int64)
                        for s in spans:
                            if s["start"] < total:
                                edge[s["start"]] += 1
                                edge[min(s["start"] + s["count"] + window - 1, total)] -= 1
                        words = [w for w, covered in zip(words, np.cumsum(edge[:-1]).tolist(), strict=True) if not covered]
                    out.append((total, total - len(words), b" ".join(words).decode()))
                columns = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True))],
                    ["doc_id", "n_words", "n_removed", "text"])

    spans = spans_by_document(repeated_spans(documents, window))
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        keep, "doc_id long, n_words long, n_removed long, text string")
