"""Toxicity of whole texts: a linear model of character n-grams scaled by naive Bayes ratios."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonweave.llm.sampling import about_per_value
from jsonweave.llm.storage import written
from jsonweave.llm.texts import STEP, slices

LENGTHS = (3, 4, 5, 6, 7, 8)
HASH_BITS = 20
HASHED = 1 << HASH_BITS
#: Each hashed n-gram is two features: it occurs, and it occurs more than once.
SPACE = 2 * HASHED
#: Labelled texts of each class that the model learns from, and n-grams that it keeps.
TEXTS_PER_CLASS = 4000
FEATURES = 8192
#: Bytes of text whose n-grams are held at once, and counters that are sent at once.
SLICE = 1 << 18
OUTPUT = 1 << 18
REGULARISATION = 0.0001
REJECTED = 0.7


@cache
def letters() -> np.ndarray:
    """Which code points of the basic plane are letters; the last entry stands for all others."""
    return np.array([chr(c).isalpha() for c in range(0xFFFF)] + [True])


def grams(batch: pa.RecordBatch, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and number of every wanted feature that each text has.

    Texts are in lower case, with a space for every character that is no letter.
    """
    texts = [" " + (t or "").lower() + " " for t in batch.column("text").to_pylist()]
    size = np.array([len(t) for t in texts])
    points = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), "<u4")
    points = np.where(letters()[np.minimum(points, 0xFFFF)], points, 32).astype(np.uint64)
    end, found = np.cumsum(size), []
    either = wanted[:HASHED] | wanted[HASHED:]
    total = np.zeros(len(points), dtype=np.uint64)
    for n in range(1, max(LENGTHS) + 1):  # a rolling hash of which the highest bits are used
        total = total[:len(points) - n + 1] * STEP + points[n - 1:]
        if n not in LENGTHS:
            continue
        code = (total * STEP >> np.uint64(64 - HASH_BITS)).astype(np.int64)
        at = np.flatnonzero(either[code])
        text = np.searchsorted(end, at, side="right")
        whole = at + n <= end[text]
        seen, times = np.unique(text[whole] * SPACE + code[at[whole]], return_counts=True)
        found += [seen, seen[times > 1] + HASHED]
    both = np.unique(np.concatenate(found))
    both = both[wanted[both % SPACE]]
    return both // SPACE, both % SPACE


def document_frequencies(texts: DataFrame) -> DataFrame:
    """In how many texts of class 0 and 1 each n-gram feature occurs: gram, n0, n1."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * SPACE, dtype=np.int32)
        every = np.ones(SPACE, dtype=bool)
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                row, gram = grams(part, every)
                np.add.at(total, part.column("toxic").to_numpy()[row] * SPACE + gram, 1)
        total = total.reshape(2, SPACE)
        for start in range(0, SPACE, OUTPUT):
            at = np.flatnonzero(total[:, start:start + OUTPUT].any(axis=0)) + start
            yield pa.RecordBatch.from_arrays([pa.array(at), *(pa.array(n[at], pa.int64()) for n in total)], ["gram", "n0", "n1"])

    return texts.select("toxic", "text").mapInArrow(count, "gram long, n0 long, n1 long").groupBy("gram").agg(
        F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))


def clearest(frequencies: DataFrame, size: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """The FEATURES n-grams whose frequencies differ most clearly between the classes, and their
    naive Bayes log-count ratios. Only these leave Spark."""
    share = [(F.col(f"n{k}") + 1) / (size[k] + 2) for k in (0, 1)]
    pooled = (F.col("n0") + F.col("n1")) / sum(size)
    spread = F.sqrt((pooled * (1 - pooled) + 1e-9) * (1 / size[0] + 1 / size[1]))
    ranked = frequencies.where("n0 + n1 >= 3").select("gram", F.log(share[1] / share[0]).alias("ratio"), (F.abs(share[1] - share[0]) / spread).alias("clarity"))
    found = ranked.where("clarity > 0").orderBy(F.desc("clarity"), "gram").limit(FEATURES).orderBy("gram").toArrow()
    return found.column("gram").to_numpy(), found.column("ratio").to_numpy()


class ToxicityModel:
    """Weights of n-gram features; the log-odds are their sum over the features of a text."""

    def __init__(self, weights: np.ndarray, intercept: float) -> None:
        self.weights, self.intercept, self.wanted = weights.astype(np.float32), intercept, weights != 0

    def scores(self, batch: pa.RecordBatch) -> np.ndarray:
        row, gram = grams(batch, self.wanted)
        odds = self.intercept + np.bincount(row, weights=self.weights[gram], minlength=batch.num_rows)
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def learn_toxicity(documents: DataFrame, labels: DataFrame, texts_per_class: int = TEXTS_PER_CLASS) -> ToxicityModel | None:
    """Learn from about ``texts_per_class`` whole labelled texts of each class.

    Each feature counts as the logarithm of how much more often toxic texts have it than
    others do. The FEATURES of them whose frequencies differ most clearly between the
    classes enter a logistic regression. None if a class has no text.
    """
    labels = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = documents.where("length(text) > 0").select("doc_id").join(labels, "doc_id")
    sampled = F.broadcast(about_per_value(known, "toxic", texts_per_class))
    sample = written(documents.where("length(text) > 0").select("doc_id", "text").join(sampled, "doc_id"), "labelled-texts")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    chosen, scale = clearest(document_frequencies(sample), (sizes[0], sizes[1]))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros(SPACE, dtype=bool)
        wanted[chosen] = True
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                row, gram = grams(part, wanted)
                number = np.searchsorted(chosen, gram)
                edges = pa.array(np.searchsorted(row, np.arange(part.num_rows + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("toxic"), pa.ListArray.from_arrays(edges, pa.array(number, pa.int32())),
                     pa.ListArray.from_arrays(edges, pa.array(scale[number]))], ["label", "at", "value"])

    width = max(len(chosen), 1)
    vector = F.udf(lambda at, value: SparseVector(width, at, value), VectorUDT())
    rows = written(sample.select("toxic", "text").mapInArrow(features, "label int, at array<int>, value array<double>"), "toxicity-features")
    fitted = LogisticRegression(regParam=REGULARISATION, standardization=False, maxIter=100).fit(
        rows.select("label", vector("at", "value").alias("features")))
    weights = np.zeros(SPACE)
    weights[chosen] = fitted.coefficients.toArray()[:len(chosen)] * scale
    return ToxicityModel(weights, float(fitted.intercept))


def score_toxicity(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """The documents with a column ``toxicity``: how likely each whole text is toxic (0 to 1).

    All columns and rows stay; a column of that name is replaced. Null texts score as empty
    ones. Without a model every score is 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rest = [c for c in documents.columns if c != "toxicity"]
    documents = documents.select([documents[c] for c in rest])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                values = shared.value.scores(part) if shared.value else np.zeros(part.num_rows)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(values)], [*rest, "toxicity"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(score, f"{fields}, toxicity double")
