"""Long lines and runs of lines that occurred before, found by winnowing line hashes, and removed."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jsonweave.llm.storage import written
from jsonweave.llm.texts import expand, runs, slices, text_bytes, word_codes, word_spans

RUN = 2
#: Words from which on a line is a passage of its own, not a heading or a phrase that texts share by chance.
LONG_LINE = 20


def line_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of every line that is not blank, without its outer white space; its words; first line of each text."""
    starts, ends, first_word = word_spans(data, offsets)
    line = np.searchsorted(np.flatnonzero(data == ord("\n")), starts)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first_word))
    first, count = runs(text, line)
    starts, ends = starts[first], ends[first + count - 1]
    return word_codes(data, starts, ends), count, np.searchsorted(starts, offsets)


def selected_lines(documents: DataFrame, run: int) -> DataFrame:
    """The fingerprints of each document: the line with the smallest hash of every ``run`` lines, and long lines.

    Equal runs select the same line of theirs, and neighbouring runs mostly share it. Returns
    doc_id, position, fingerprint (the line's hash), long, and the hashes of up to ``run`` - 1
    lines on either side with the line itself among them, ``before`` of them ahead of it.
    """
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                lines, words, first = line_codes(*text_bytes(part.column("text")))
                long = words >= LONG_LINE
                chosen = long.copy()
                starts = expand(first[:-1], np.maximum(np.diff(first) - run + 1, 0))
                if len(starts):
                    chosen[starts + np.lib.stride_tricks.sliding_window_view(lines, run).argmin(axis=1)[starts]] = True
                at = np.flatnonzero(chosen)
                row = np.searchsorted(first, at, side="right") - 1
                begin, end = np.maximum(at - run + 1, first[row]), np.minimum(at + run, first[row + 1])
                around = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(end - begin)), pa.int32()),
                                                  pa.array(lines[expand(begin, end - begin)].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), pa.array(at - first[row], pa.int32()),
                     pa.array(lines[at].view(np.int64)), pa.array(long[at]), around, pa.array(at - begin, pa.int32())],
                    ["doc_id", "position", "fingerprint", "long", "around", "before"])

    return documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(
        select, "doc_id long, position int, fingerprint long, long boolean, around array<long>, before int")


def repeated_lines(documents: DataFrame, run: int = RUN) -> DataFrame:
    """Lines of runs that also start earlier in the corpus: doc_id, line (from 0, blank ones not counted).

    Only fingerprints selected at more than one place can belong to repeats. Each of their
    places is extended over the lines before and after it, in every way that gives ``run``
    lines, and what agrees with an earlier place line by line is a match. Matches that overlap
    make up the whole repeated run. A long line is a match without its neighbours.
    """
    selected = written(selected_lines(documents, run), "line-fingerprints")
    places = selected.groupBy("fingerprint").agg(
        F.min(F.struct("doc_id", "position")).alias("least"), F.max(F.struct("doc_id", "position")).alias("most"))
    anchors = selected.join(places.where("least < most").select("fingerprint"), "fingerprint", "left_semi")

    def extended(back: int) -> Column:
        """The ``run`` lines that begin ``back`` lines before the selected one; null if the text has fewer."""
        begin = F.col("before") - back
        fits = (begin >= 0) & (begin + run <= F.size("around"))
        return F.when(fits, F.struct((F.col("position") - back).alias("start"), F.slice("around", begin + 1, run).alias("lines")))

    alone = F.when(F.col("long"), F.struct(F.col("position").alias("start"), F.array("fingerprint").alias("lines")))
    matches = anchors.select("doc_id", F.explode(F.array_compact(F.array(alone, *map(extended, range(run))))).alias("match")).select(
        "doc_id", "match.start", "match.lines")
    first = matches.groupBy("lines").agg(
        F.min(F.struct("doc_id", "start")).alias("first"), F.max(F.struct("doc_id", "start")).alias("last"))
    later = matches.join(first.where("first < last"), "lines").where(F.struct("doc_id", "start") > F.col("first"))
    return later.select("doc_id", F.explode(F.sequence("start", F.col("start") + F.size("lines") - 1)).alias("line")).distinct()


def without_repeated_lines(documents: DataFrame, run: int = RUN) -> DataFrame:
    """The documents without runs of at least ``run`` lines that stood earlier in the corpus.

    A line of ``LONG_LINE`` words or more is a run by itself; shorter ones go only with a neighbour.
    Earlier means in a document with a smaller ``doc_id``, or before it in the same one.
    Lines are compared without their outer white space; blank lines neither count nor
    interrupt a run, and stay. Returns all rows and columns with ``text`` cut, and
    ``lines_removed`` (which replaces a column of that name). Null texts stay null. Rows
    that repeat a ``doc_id`` are versions of one document: they are no repeats of each
    other, and what is repeated in one goes from all. Rows without a ``doc_id`` stay whole.
    """
    spot, key = f"lines_{uuid.uuid4().hex}", f"id_{uuid.uuid4().hex}"
    repeated = repeated_lines(documents, run).groupBy("doc_id").agg(F.collect_list("line").alias(spot)).withColumnRenamed("doc_id", key)

    def covered(lines: list[str], repeats: np.ndarray) -> set[int]:
        """Numbers, among all lines, of the repeated ones."""
        full = [i for i, line in enumerate(lines) if line.encode().strip()]
        return {full[k] for k in repeats if k < len(full)}

    @F.pandas_udf("text string, removed int")
    def cut(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, repeats, strict=True):
            gone = set()
            if text is not None and found is not None and len(found):
                lines = text.split("\n")
                gone = covered(lines, found)
                text = "\n".join(line for i, line in enumerate(lines) if i not in gone)
            out.append((text, len(gone)))
        return pd.DataFrame(out, columns=["text", "removed"])

    names = [c for c in documents.columns if c != "lines_removed"]
    joined = documents.join(repeated, documents["doc_id"] == repeated[key], "left")
    result = f"cut_{uuid.uuid4().hex}"
    once = cut.asNondeterministic()  # else Spark cuts each text again for a filter on the result
    joined = joined.select(*(documents[c] for c in names), once(documents["text"], spot).alias(result))
    return joined.select(*(F.col(f"{result}.text").alias("text") if c == "text" else F.col(f"`{c}`") for c in names),
                         F.col(f"{result}.removed").alias("lines_removed"))
