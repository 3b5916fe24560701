"""Language of whole texts by prediction by partial matching."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonweave.llm.sampling import about_per_value
from jsonweave.llm.texts import slices, text_bytes

UNKNOWN = "und"
ORDER = 3
#: The byte that stands before a text.
EDGE = 10
BITS = 7
SYMBOLS = 1 << BITS
#: Bound of the model: code lengths kept for contexts, symbols and languages together.
TABLE_ENTRIES = 1 << 24
TEXTS_PER_LANGUAGE = 1000


def contexts(symbols: np.ndarray, starts: np.ndarray, edge: int) -> np.ndarray:
    """The ORDER symbols before each one, packed; texts are preceded by ``edge`` symbols."""
    out, before = np.zeros(len(symbols), dtype=np.int32), symbols
    for k in range(ORDER):
        before = np.concatenate((before[:1], before[:-1]))
        before[starts] = edge
        out |= before.astype(np.int32) << (BITS * k)
    return out


def gram_counts(texts: DataFrame) -> DataFrame:
    """How often each byte follows each context of ORDER bytes, per language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                codes, names = np.unique(part.column("lang").to_pylist(), return_inverse=True)[::-1]
                starts = offsets[:-1][np.diff(offsets) > 0]
                grams, before = data.astype(np.int64), data
                for k in range(ORDER):  # a text starts after line ends, whatever text came before it
                    before = np.concatenate((before[:1], before[:-1]))
                    before[starts] = EDGE
                    grams |= before.astype(np.int64) << (8 * (k + 1))
                values, n = np.unique(np.repeat(codes, np.diff(offsets)) << 32 | grams, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[values >> 32].tolist(), pa.string()), pa.array(values & 0xFFFFFFFF), pa.array(n)],
                    ["lang", "gram", "n"])

    return texts.select("lang", "text").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n"))


@dataclass
class ContextTrees:
    """Frozen statistics of all languages as one table of code lengths.

    ``bits[row, symbol, language]`` is the exact code length of a symbol after a context;
    ``row_of`` maps every context of full order to the longest one that has a row. Rare bytes
    share a symbol, after which ``shared_bits[byte, language]`` tells which one it is.
    """

    languages: list[str]
    symbol_of: np.ndarray
    row_of: np.ndarray
    bits: np.ndarray
    shared_bits: np.ndarray

    @classmethod
    def learn(cls, lang: np.ndarray, grams: np.ndarray, counts: np.ndarray) -> ContextTrees:
        """Build the trees from counts of (context, byte); the rarest contexts are left out.

        A symbol seen after a context has probability count / (total + distinct). Any other
        escapes with probability distinct / (total + distinct) to the next shorter context,
        at last to a uniform choice. The SYMBOLS - 1 most frequent bytes have a symbol of
        their own. All others share one, and are told apart by how often each occurs in the language.
        """
        languages, who = np.unique(lang, return_inverse=True)
        frequency = np.bincount(grams & 255, weights=counts, minlength=256)
        frequent = np.argsort(-frequency, kind="stable")[:SYMBOLS - 1]
        frequent = frequent[frequency[frequent] > 0]
        symbol_of = np.full(256, SYMBOLS - 1, dtype=np.uint8)
        symbol_of[frequent] = np.arange(len(frequent))
        symbol = symbol_of[grams & 255]
        rare = symbol_of == SYMBOLS - 1
        each = np.zeros((256, len(languages)))
        np.add.at(each, (grams & 255, who), counts)
        shared_bits = np.where(rare[:, None], np.log2((each[rare] + 1).sum(axis=0)) - np.log2(each + 1), 0) if rare.any() else 0 * each
        context = sum(symbol_of[grams >> (8 * (k + 1)) & 255].astype(np.int64) << (BITS * k) for k in range(ORDER))

        size = [np.bincount(context & ((1 << BITS * k) - 1), weights=counts, minlength=1 << BITS * k)
                for k in range(ORDER + 1)]
        rows = max(1, TABLE_ENTRIES // (SYMBOLS * len(languages)))
        least = np.append(np.sort(np.concatenate(size))[::-1], np.zeros(rows + 1))[rows]
        bits = np.full((1, SYMBOLS, len(languages)), 8.0)  # an unseen byte: one of 256
        bits[0, -1] -= np.log2(max(rare.sum(), 1))
        row_of, tables, used = np.zeros(1, dtype=np.int64), [], 0
        for k in range(ORDER + 1):
            mask = (1 << BITS * k) - 1
            kept = np.flatnonzero(size[k] > least) if k else np.zeros(1, dtype=np.int64)
            parent = row_of[kept & (mask >> BITS)]
            shorter = np.concatenate(tables)[parent] if tables else bits
            row_of = row_of[np.arange(mask + 1) & (mask >> BITS)]
            row_of[kept] = used + np.arange(len(kept))
            number = np.full(mask + 1, -1)
            number[kept] = np.arange(len(kept))
            at = number[context & mask]
            known = at >= 0
            seen = np.zeros((len(kept), SYMBOLS, len(languages)), dtype=np.float32)
            np.add.at(seen, (at[known], symbol[known], who[known]), counts[known])
            total, distinct = seen.sum(1, keepdims=True), (seen > 0).sum(1, keepdims=True)
            with np.errstate(divide="ignore", invalid="ignore"):
                found = np.log2(total + distinct) - np.log2(seen)
                escaped = np.log2(total + distinct) - np.log2(distinct) + shorter
            table = np.where(seen > 0, found, np.where(total > 0, escaped, shorter)).astype(np.float32)
            tables.append(table)
            used += len(kept)
        return cls(languages.tolist(), symbol_of, row_of.astype(np.int32), np.concatenate(tables), shared_bits.astype(np.float32))

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits that each language's tree needs for each text: texts x languages."""
        out = np.zeros((len(offsets) - 1, len(self.languages)))
        block = max(1, (1 << 22) // len(self.languages))
        symbols = self.symbol_of[data]
        context = contexts(symbols, offsets[:-1][np.diff(offsets) > 0], int(self.symbol_of[EDGE]))
        for begin in range(0, len(data), block):
            end = min(begin + block, len(data))
            bits = self.bits[self.row_of[context[begin:end]], symbols[begin:end]] + self.shared_bits[data[begin:end]]
            first, last = np.searchsorted(offsets, [begin, end - 1], side="right") - 1
            texts = np.arange(first, last + 1)
            texts = texts[offsets[texts + 1] > offsets[texts]]
            out[texts] += np.add.reduceat(bits, np.maximum(offsets[texts] - begin, 0), axis=0, dtype=np.float64)
        return out


def learn_languages(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> ContextTrees | None:
    """Learn from about ``texts_per_language`` whole texts of every lang; None without any."""
    rows = labelled.where("lang is not null and length(text) > 0").select("doc_id", "lang", "text")
    ids = about_per_value(rows.select("doc_id", "lang"), "lang", texts_per_language)
    sample = rows.join(F.broadcast(ids.select("doc_id")), "doc_id", "left_semi")
    counts = gram_counts(sample).orderBy("lang", "gram").toArrow()
    if not counts.num_rows:
        return None
    return ContextTrees.learn(*(counts.column(c).to_numpy() for c in ("lang", "gram", "n")))


def predict_languages(documents: DataFrame, model: ContextTrees | None) -> DataFrame:
    """The language whose context trees code each whole text in the fewest bits.

    Returns one row per input row: doc_id, lang_pred and score, the language's share of the
    likelihood (0 to 1). Texts that are null or hold no letter are ``und`` with score 0, as
    is everything without a model. Ties go to the first language in code-point order.
    Repeated rows are judged alike; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                names, score = [UNKNOWN] * part.num_rows, np.zeros(part.num_rows)
                if trees:
                    bits = trees.code_lengths(*text_bytes(part.column("text")))
                    best = bits.argmin(axis=1)
                    lead = np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
                    letters = part.column("letters").to_numpy(zero_copy_only=False)
                    names = [trees.languages[b] if k else UNKNOWN for b, k in zip(best, letters, strict=True)]
                    score = np.where(letters, 1 / lead, 0.0)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return documents.select(F.col("doc_id").cast("long"), "text", letters).mapInArrow(
        predict, "doc_id long, lang_pred string, score double")
