"""The manifest, hard negatives and MinHash duplicates against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from jsonweave.llm import manifest as mf
from jsonweave.llm.hard_negatives import hard_negatives, primes_for, residues, scores
from jsonweave.llm.minhash import least_agreement, minhash_duplicates
from jsonweave.session import share_package
from tests.llm.tables import COLUMNS, documents, varied_texts


@pytest.fixture(autouse=True)
def package_for_workers(spark):
    share_package(spark)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def root_of(nodes, fanout):
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[i:i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0]


@pytest.mark.parametrize(("fanout", "block"), [(2, 4), (3, 9), (2, 4096)])
def test_manifest(spark, monkeypatch, fanout, block):
    monkeypatch.setattr(mf, "BLOCK", block)
    rows = [(i, [None, "", "de", "é"][i * i % 4 if i < 60 else 2], f"t{i}" if i % 9 else None) for i in range(101)]
    rows += [(7, "de", "again"), (7, "de", "again"), (None, "de", None)]  # repeated and missing ids
    table = spark.createDataFrame(rows, "id long, lang string, root string").repartition(3)
    table = table.select("*", mf.row_digest("id", "lang", F.col("root")).alias("leaf"))
    found = mf.manifest(table, "leaf", "lang", ["id"], fanout)
    assert found.columns == ["id", "lang", "leaf", "subroot", "root", "path"]
    found = found.withColumns({"folded": mf.folded("leaf", "path"), "other": mf.folded(F.sha2("leaf", 256), "path")}).collect()

    def leaf(row):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    trees = {}
    for row in rows:
        trees.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(row)))
    subroots = {lang: root_of([x[2] for x in sorted(t)], fanout) for lang, t in trees.items()}
    root = root_of([subroots[x] for x in sorted(subroots, key=lambda x: (x is not None, (x or "").encode()))], fanout)
    assert sorted(r["leaf"] for r in found) == sorted(leaf(r) for r in rows)
    assert all((r["subroot"], r["root"], r["folded"]) == (subroots[r["lang"]], root, root) and r["other"] != root for r in found)


def test_manifest_of_one_row_and_none(spark):
    one = spark.createDataFrame([(1, "a", "ff")], "id long, lang string, leaf string")
    assert mf.manifest(one, "leaf", "lang", ["id"]).collect()[0][2:] == ("ff", "ff", "ff", [])
    assert mf.manifest(one.where("id > 1"), "leaf", "lang", ["id"]).collect() == []


@pytest.mark.parametrize(("width", "most"), [(3, 10 ** 3), (64, 300), (1500, 10 ** 5), (5, 10 ** 9)])
def test_scores_from_residues(width, most):
    draw = np.random.default_rng(1)
    a, b = (draw.integers(-most, most + 1, (n, width)) for n in (7, 11))
    primes = primes_for(width, float(width * most ** 2))
    parts = [np.ascontiguousarray(residues(x.astype(float), primes).transpose(1, 0, 2), dtype=np.float32) for x in (a, b)]
    assert (scores(*parts, primes).astype(np.int64) == a @ b.T).all()


def plain_negatives(rows, anchors):
    vectors = {i: (np.floor(256 * np.array(v + [0.0] * (4 - len(v)))).astype(int), label) for i, v, label in rows}
    out = set()
    for a in anchors:
        ranked = sorted((-int(vectors[a][0] @ v), i) for i, (v, _) in vectors.items() if i != a)
        same, other = ([(-s, i) for s, i in ranked if (vectors[i][1] == vectors[a][1]) == k] for k in (True, False))
        for score, p in same[:5]:
            fitting = [(s, i) for s, i in other if 80 * score <= 100 * s <= 100 * score][:5]
            out |= {(a, p, k + 1, i, score, s) for k, (s, i) in enumerate(fitting)}
    return out


def test_hard_negatives(spark):
    draw = random.Random(3)
    rows = [(i, [round(draw.uniform(-1, 2), 1) for _ in range(3 + i % 2)], draw.randrange(3)) for i in range(300)]
    rows += [(i, [1.0, 1.0, 1.0, 0.5], i % 3) for i in range(300, 400)] + [(400, [1.0, 1.0], 9)]  # many ties; a label of its own
    odd = [(500, None, 1), (501, [1.0, None], 1), (502, [float("nan"), 1.0], 1), (503, [float("inf")], 1), (504, [1.0], None), (None, [1.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").withColumn("score", F.lit("x"))
    anchors = [*range(0, 400, 20), 400]
    found = hard_negatives(table, table.where(F.col("vec_id").isin(anchors + [500, 502])))
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert {tuple(r) for r in found.collect()} == plain_negatives(rows, anchors)
    assert hard_negatives(table.limit(0), table.limit(0)).collect() == []


def plain_groups(texts):
    sets = {}
    for i, t in texts.items():
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(found[k:k + 4]) for k in range(max(1, len(found) - 3))} if found else set()
    group = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and group[i] != group[j] and 100 * len(a & b) >= 80 * len(a | b) > 0:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return {(i, len(sets[i]), g, g == i) for i, g in group.items()}


@pytest.mark.parametrize("part", [512, 4])
def test_minhash_duplicates(spark, monkeypatch, part):
    monkeypatch.setattr("jsonweave.llm.minhash.PART", part)
    texts = varied_texts()
    chain = "a b c d e f g h i j k l m n o p q r s t u v w x y z".split()
    for k in range(12):  # each is similar to the next, but not to all
        texts[100 + k] = " ".join(chain[k:] + [f"x{i}" for i in range(40 + k)])
    assert {tuple(r) for r in minhash_duplicates(documents(spark, texts).repartition(4)).collect()} == plain_groups(texts)


def test_minhash_of_odd_rows(spark):
    rows = [(1, "a b c d e", None, None, 1), (1, "q r s t u v", None, None, 1), (2, "A B C D E", None, None, 1),
            (3, "q r s t u v", None, None, 1), (None, "a b c d e", None, None, 1), (4, None, None, None, None)]
    found = minhash_duplicates(spark.createDataFrame(rows, COLUMNS)).collect()
    assert {tuple(r) for r in found} == {(1, 3, 1, True), (2, 2, 1, False), (3, 3, 1, False), (4, 0, 4, True)}
    assert minhash_duplicates(spark.createDataFrame([], COLUMNS)).collect() == []


def test_pairs_at_the_threshold_stay_candidates():
    draw, needed = np.random.default_rng(0), least_agreement(80)
    agree = draw.random((200_000, 200)) < 0.8
    assert all((agree[:, :m].sum(axis=1) >= least).mean() > 0.9999 for m, least in needed.items())
    assert needed[200] > 100
