"""Tokens, packing, source mixing and the whole pipeline."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from jsonweave.llm.mixing import leaf_budgets, mix_sources
from jsonweave.llm.packing import pack, packed_documents, sum_of_squares, tightened
from jsonweave.llm.tokens import encoder
from tests.llm.tables import documents, varied_texts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_ids_equal_those_of_tokenizers():
    plain, encode = Tokenizer.from_file(FILE), encoder(FILE)
    odd = ["a  b", "a \n b\n", "\n\n x", " ", "  ", "\t\tx y", "x  y　z", "I'll we've 's", "²½ ١٢ 中文 🙂🙂", "a <|endoftext|> b", "x\r\ny \n", "\x1c a", " ​ b", "end "]
    for text in [*odd, *(t for t in varied_texts().values() if t is not None)]:
        assert encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids, text[:40]


def test_packed_documents_round_trip(spark):
    texts = varied_texts()
    table = documents(spark, texts).withColumn("group", F.lit("other")).withColumn("offset", F.lit("other"))
    pieces = packed_documents(table, FILE).toPandas()
    plain = Tokenizer.from_file(FILE)
    for doc_id, own in pieces.sort_values("piece").groupby("doc_id"):
        ids = np.array([*plain.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0], "<u4")
        assert own["piece"].tolist() == list(range(len(own)))
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() == len(ids)
        assert (own["length"].iloc[1:] == 2048).all()
        assert [zlib.crc32(ids[s:s + n].tobytes()) for s, n in zip(own["start"], own["length"], strict=True)] == own["ids_crc32"].tolist()
    assert set(pieces["doc_id"]) == set(texts)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 2048
    assert packed_documents(table.limit(0), FILE).count() == 0


def test_sum_of_squares_places_each_piece_where_the_sum_is_smallest():
    draw, capacity = np.random.default_rng(0), 20
    lengths = draw.integers(1, 21, 300)
    bins, offsets = sum_of_squares(lengths, capacity)
    filled: dict[int, int] = {}

    def squares(levels):
        gaps = np.bincount([capacity - f for f in levels if f < capacity], minlength=capacity + 1)
        return int((gaps ** 2).sum())

    for size, number, offset in zip(lengths.tolist(), bins.tolist(), offsets.tolist(), strict=True):
        choices = [squares([*filled.values(), size])]
        choices += [squares([f + size if b == other else f for other, f in filled.items()]) for b, f0 in filled.items() if f0 + size <= capacity]
        assert filled.get(number, 0) == offset
        filled[number] = offset + size
        assert squares(filled.values()) == min(choices)
    assert len(filled) <= 1.1 * lengths.sum() / capacity + 1


def test_shortages_go_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "x", 1000), ("b", "y", 1000), ("c", "x", 0)], "domain string, lang string, capacity long")
    found = {(r[0], r[1]): r[2] for r in leaf_budgets(leaves, ["domain", "lang"], {("b", "x"): 3.0}, 400).collect()}
    assert found == pytest.approx({("a", "x"): 10, ("a", "y"): 190, ("b", "x"): 150, ("b", "y"): 50})
    short = {(r[0], r[1]): r[2] for r in leaf_budgets(leaves.where("lang = 'x'"), ["domain", "lang"], {}, 400).collect()}
    assert short == pytest.approx({("a", "x"): 10, ("b", "x"): 390})


def test_mix_uses_whole_epochs_and_a_prefix(spark):
    rows = spark.createDataFrame([(i, "big" if i < 900 else None, 10, "x") for i in range(1000)] + [(None, "big", 10, "x")], "doc_id long, source string, n long, tokens string")
    chosen = mix_sources(rows, ["source"], F.col("n"), 0.6, max_epochs=2)
    used = {r["source"]: (r["used"], r["most"], r["n"]) for r in chosen.groupBy("source").agg(
        F.sum(F.col("tokens") * F.col("epochs")).alias("used"), F.max("epochs").alias("most"), F.count("*").alias("n")).collect()}
    assert used[""] == (2000, 2, 100)
    assert 3990 <= used["big"][0] <= 4000 and used["big"][1] == 1
    again = mix_sources(rows.repartition(7), ["source"], F.col("n"), 0.6, max_epochs=2)
    assert {tuple(r) for r in again.collect()} == {tuple(r) for r in chosen.collect()}
    other = mix_sources(rows, ["source"], F.col("n"), 0.6, max_epochs=2, seed=1)
    assert {tuple(r) for r in other.collect()} != {tuple(r) for r in chosen.collect()}
    assert mix_sources(rows.limit(0), ["source"], F.col("n"), 0.6).count() == 0


def test_pipeline_mix_uses_every_document_and_repeats_short_sources(spark):
    texts = dict.fromkeys(range(200), "texts of equal length")
    rows = documents(spark, texts).withColumn("lang", F.lit("en")).withColumn(
        "source", F.when(F.col("doc_id") < 150, "src0").when(F.col("doc_id") < 190, "src2").otherwise("src4"))
    times = {r["doc_id"]: r["count"] for r in corpus_pipeline.mixed(spark, rows, "").groupBy("doc_id").count().collect()}
    assert set(times) == set(texts)
    assert {times[i] for i in range(150)} == {1} and {times[i] for i in range(190, 200)} == {4}
    assert 145 <= sum(times[i] for i in range(150, 190)) <= 150


def test_mix_meets_its_weights_with_uneven_documents(spark):
    rows = spark.createDataFrame([(i, f"s{i % 7}", i % 3, 1 + (i * i) % 997) for i in range(700)], "doc_id long, source string, d long, n long")
    chosen = mix_sources(rows, ["d", "source"], F.col("n"), 0.4, {("0",): 3.0, ("1",): 2.0}, max_epochs=3)
    used = {r["d"]: r["used"] for r in chosen.groupBy("d").agg(F.sum("used_tokens").alias("used")).collect()}
    total = rows.agg(F.sum("n")).first()[0]
    assert used == pytest.approx({"0": total * 0.2, "1": total * 0.4 / 3, "2": total * 0.2 / 3}, abs=7)  # less than a token a source
    assert chosen.where("used_tokens > tokens * epochs or used_tokens <= tokens * (epochs - 1)").count() == 0
    assert chosen.where("used_tokens < tokens * epochs").count() <= 21  # one cut document a source at most


@pytest.mark.parametrize("per_group", [8192, 40])
def test_no_sequence_holds_two_copies(spark, per_group):
    rows = [(i if i % 10 else None, 0, 0, 1 + i * i % 300, i) for i in range(400) for _ in range(1 + i % 4)]
    packed = pack(spark.createDataFrame(rows, "doc_id long, piece int, start long, length long, ids_crc32 long"), 2048, per_group)
    assert packed.count() == len(rows)
    assert packed.where("doc_id is not null").groupBy("sequence_id", "doc_id").count().where("count > 1").count() == 0
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end")).where("n > 2048 or n <> end").count() == 0


def test_packing_the_emptiest_bins_again_saves_bins():
    draw, capacity = np.random.default_rng(2), 2048
    lengths = np.sort(np.minimum(draw.lognormal(5.5, 1.2, 6000).astype(int) + 1, capacity))[::-1]
    first = sum_of_squares(lengths, capacity)
    bins, offsets = tightened(lengths, *first, capacity)
    assert len(set(bins)) <= len(set(first[0])) and len(set(bins)) <= 1.005 * lengths.sum() / capacity + 1
    for b in range(bins.max() + 1):
        own = np.flatnonzero(bins == b)
        own = own[np.argsort(offsets[own])]
        assert offsets[own].tolist() == [0, *np.cumsum(lengths[own])[:-1]][:len(own)] and lengths[own].sum() <= capacity


@pytest.mark.parametrize("empty", [False, True])
def test_stages_keep_the_columns_of_documents(spark, data_root, empty):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    docs = docs.limit(0) if empty else docs.union(documents(spark, {10**9 + i: t for i, t in varied_texts().items()}))
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, corpus_pipeline.written(stage(spark, docs, folder), "test-stage")
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.schema.simpleString() == before.schema.simpleString()
            assert docs.join(before, "doc_id", "left_anti").count() == 0
    assert (docs.count() == 0) == empty
