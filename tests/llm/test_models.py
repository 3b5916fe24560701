"""Language identification and toxicity: exact code lengths, held-out accuracy, odd rows."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from jsonweave.llm.languages import ContextTrees, gram_counts, learn_languages, predict_languages
from jsonweave.llm.queries import language_of_documents, toxicity_of_documents
from jsonweave.llm.toxicity import learn_toxicity, score_toxicity
from tests.llm.tables import documents


def counted(texts: dict[str, bytes]) -> tuple:
    rows = {}
    for lang, text in texts.items():
        padded = b"\n\n\n" + text
        for k in range(len(text)):
            key = (lang, int.from_bytes(padded[k:k + 4]))
            rows[key] = rows.get(key, 0) + 1
    lang, gram = zip(*rows, strict=True)
    return np.array(lang), np.array(gram), np.array(list(rows.values()))


def plain_bits(text: bytes, learned: bytes) -> float:
    """Code length of a text by escaping from three bytes of context to none, step by step."""
    seen: dict[bytes, dict[int, int]] = {}
    padded, total = b"\n\n\n" + learned, 0.0
    for k in range(3, len(padded)):
        for order in range(4):
            after = seen.setdefault(padded[k - order:k], {})
            after[padded[k]] = after.get(padded[k], 0) + 1
    padded = b"\n\n\n" + text
    for k in range(3, len(padded)):
        for order in (3, 2, 1, 0):
            after = seen.get(padded[k - order:k])
            if after:
                whole = sum(after.values()) + len(after)
                if padded[k] in after:
                    total += math.log2(whole / after[padded[k]])
                    break
                total += math.log2(whole / len(after))
        else:
            total += 8
    return total


def test_code_lengths_are_those_of_the_context_trees():
    learned = {"x": b"the cat sat on the mat, the rat ran " * 3 + b"at last\nit sat down", "y": b"un chat dort, un rat passe " * 4 + b"la nuit est noire"}
    grams = counted(learned)
    trees = ContextTrees.learn(*grams)
    texts = [b"the rat sat", b"un chat noir", b"", b"zzz\xc3\xa9 the"]
    offsets = np.cumsum([0, *map(len, texts)])
    bits = trees.code_lengths(np.frombuffer(b"".join(texts), np.uint8), offsets)
    for row, text in zip(bits, texts, strict=True):
        for found, lang in zip(row, trees.languages, strict=True):
            assert found == pytest.approx(plain_bits(text, learned[lang]), abs=1e-3)


def test_rare_bytes_have_code_lengths_of_their_own():
    """Over all bytes that could follow, chances sum to one at most, and a frequent rare byte costs less."""
    draw = np.random.default_rng(0)
    learned = {"x": bytes(draw.integers(0, 256, 20000).tolist()) + b"\xfe" * 20, "y": bytes(range(256)) * 9 + b"\xfd" * 30}
    trees = ContextTrees.learn(*counted(learned))
    after = np.frombuffer(b"".join(b"zq" + bytes([b]) for b in range(256)), np.uint8)
    bits = trees.code_lengths(after, np.arange(0, 769, 3)) - trees.code_lengths(after.reshape(-1, 3)[:, :2].ravel(), np.arange(0, 513, 2))
    assert (np.exp2(-bits).sum(axis=0) <= 1 + 1e-4).all()
    assert len(np.unique(bits.round(4), axis=0)) > 5


@pytest.mark.parametrize("parts", [1, 7])
def test_counts_do_not_depend_on_partitions(spark, parts):
    texts = {"x": b"the cat sat", "y": "ein Bär, él".encode(), "z": b"a"}
    rows = spark.createDataFrame([(lang, t.decode()) for lang, t in texts.items()] + [("x", "")], "lang string, text string").repartition(parts)
    expected = {(lang, gram): n for lang, gram, n in zip(*counted(texts), strict=True)}
    assert {(r["lang"], r["gram"]): r["n"] for r in gram_counts(rows).collect()} == expected


def test_language_of_held_out_documents(spark, sf001):
    truth = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    found = language_of_documents(spark, sf001)
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score"]
    rows = found.join(truth, "doc_id").where("held_out and lang is not null").toPandas()
    assert len(rows) > 100
    assert (rows["lang"] == rows["lang_pred"]).mean() > 0.99
    assert rows["score"].between(0, 1).all()


def test_language_of_odd_texts(spark):
    table = documents(spark, {1: None, 2: "", 3: "12 34 !?", 4: "the cat", 5: "the cat", 6: "é" * 100000}).withColumn("letters", F.lit(1))
    model = learn_languages(documents(spark, {i: f"the cat and the dog {i}" for i in range(1, 30)}))
    found = {r[0]: (r[1], r[2]) for r in predict_languages(table, model).collect()}
    assert [found[i] for i in (1, 2, 3)] == [("und", 0.0)] * 3
    assert found[4] == found[5] == ("en", 1.0) and found[6][0] == "en"
    nothing = learn_languages(table.limit(0))
    assert nothing is None
    assert {r["lang_pred"] for r in predict_languages(table, nothing).collect()} == {"und"}
    assert predict_languages(table.limit(0), model).count() == 0


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).select("doc_id", "toxic")
    found = toxicity_of_documents(spark, folder)
    assert found.columns == ["doc_id", "held_out", "score", "predicted"]
    rows = found.join(labels, "doc_id").where("held_out and toxic is not null").toPandas()
    toxic, clean = rows[rows["toxic"] == 1]["score"], rows[rows["toxic"] == 0]["score"]
    above = np.mean([(clean < s).mean() for s in toxic])
    assert above > 0.95  # of pairs of a toxic and a clean document
    assert (clean >= 0.7).mean() < 0.03


def test_toxicity_of_odd_texts(spark):
    # Made-up insults and small talk, for the test only.
    texts = {i: f"what a rotten gnurk you are number {i}" if i % 2 else f"have a pleasant day number {i}" for i in range(60)}
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(3, 1), (None, 1), (70, None)], "doc_id long, toxic int")
    model = learn_toxicity(documents(spark, texts), labels)
    table = documents(spark, {1: None, 2: "", 3: "you gnurk, you rotten gnurk", 4: "a pleasant day", 5: "a pleasant day"}).withColumn("toxicity", F.lit("old"))
    rows = {r["doc_id"]: r for r in score_toxicity(table, model).collect()}
    assert rows[3]["toxicity"] > 0.5 > rows[4]["toxicity"] == rows[5]["toxicity"]
    assert rows[1]["toxicity"] == rows[2]["toxicity"] and rows[1]["text"] is None
    nothing = learn_toxicity(documents(spark, texts), labels.where("toxic = 0"))
    assert nothing is None and {r["toxicity"] for r in score_toxicity(table, nothing).collect()} == {0.0}
    assert score_toxicity(table.limit(0), model).count() == 0
