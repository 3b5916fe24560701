"""Queries without a SQL statement, checked against brute force on the sf0.01 tables."""

import itertools
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from jsonweave import jobs
from jsonweave.plans import analytics as an
from jsonweave.plans import estimates as es
from jsonweave.plans import questions as q


@pytest.fixture(scope="module")
def lists(spark, sf001):
    return jobs.level_up_move_lists(spark, sf001).cache()


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.8, 1.0])
def test_similar_pairs_equal_all_pairs(lists, threshold):
    sets = {r["url"]: set(m for m in r["lvl_method_moves"] if m is not None) for r in lists.collect()}
    sets = {u: s for u, s in sets.items() if len(s) >= 5}
    want = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= threshold:
            want[(a, b)] = j
    got = {(r["url_a"], r["url_b"]): r["similarity"]
           for r in es.similar_move_set_pairs(lists, 5, threshold).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)
    if threshold == 0.2:
        assert want


def test_similar_pairs_across_size_bands(spark):
    # Made-up move sets: nested sets whose sizes straddle the size bands, a duplicate,
    # null entries and a set below the minimum size.
    rows = [(f"u{n}", [f"m{i}" for i in range(n)] + [None]) for n in range(5, 40)]
    rows += [("dup", [f"m{i}" for i in range(12)] * 2), ("tiny", ["m0", "m1"])]
    lists = spark.createDataFrame(rows, "url string, lvl_method_moves array<string>")
    sets = {u: set(m for m in ms if m is not None) for u, ms in rows}
    sets = {u: s for u, s in sets.items() if len(s) >= 5}
    for threshold in (0.25, 0.5, 0.7, 0.9):
        want = {(a, b) for a, b in itertools.combinations(sorted(sets), 2)
                if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= threshold}
        got = {(r["url_a"], r["url_b"])
               for r in es.similar_move_set_pairs(lists, 5, threshold).collect()}
        assert got == want


def test_sets_that_share_only_a_few_moves_are_not_paired(spark):
    rows = [(f"u{i}", ["m", "n"] + [f"m{i}-{j}" for j in range(5 + i % 3)]) for i in range(60)]
    sets = spark.createDataFrame(rows + [("v", rows[0][1] + ["o"])], "set string, s array<string>")
    assert {tuple(r) for r in es.close_sets(sets.withColumn("s", F.array_sort("s")), 0.5).collect()} == {("u0", "v")}


def test_copies_of_a_set_are_paired_with_each_other_and_with_similar_sets(spark):
    moves = [f"m{i}" for i in range(6)]
    rows = [("b", moves), ("a", moves[::-1]), ("d", moves), ("c", moves[:5]), ("e", moves[:5])]
    lists = spark.createDataFrame(rows, "url string, lvl_method_moves array<string>")
    got = {tuple(r) for r in es.similar_move_set_pairs(lists, 5, 0.5).collect()}
    assert got == {(x, y, 1.0 if {x, y} <= set("abd") or {x, y} <= set("ce") else 5 / 6) for x, y in itertools.combinations("abcde", 2)}


def test_move_cooccurrence_equals_counting(lists):
    counts = Counter()
    for r in lists.collect():
        s = sorted(set(m for m in r["lvl_method_moves"] if m is not None))
        counts.update(itertools.combinations(s, 2))
    want = sorted(((a, b, n) for (a, b), n in counts.items()), key=lambda t: (-t[2], t[0], t[1]))[:20]
    got = [tuple(r) for r in an.move_cooccurrence_top(lists, 20).collect()]
    assert got == want


def test_heavy_moves_are_exact_shares(lists):
    occ = Counter(m for r in lists.collect() for m in r["lvl_method_moves"])
    total = sum(occ.values())
    want = {m: n / total for m, n in occ.items() if m is not None and n / total >= 0.01}
    got = {r["move"]: r["share_estimate"] for r in es.approx_heavy_level_up_moves(lists).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[m] - want[m]) < 1e-12 for m in want)


def test_quantiles_within_rank_error(spark, sf001):
    ents = jobs.entities(spark, sf001, "is_default", "base_experience", *jobs.STATS).where("is_default")
    values = {m: sorted(v for (v,) in ents.select(m).collect() if v is not None)
              for m in [*jobs.STATS, "base_experience"]}
    for r in es.approx_stat_quantiles(ents).collect():
        vals = values[r["measure"]]
        n = len(vals)
        assert r["n"] == n
        for q_, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks and any(abs(k - q_ * n) <= 0.01 * n + 1 for k in ranks), (r["measure"], col)


def test_model_close_to_least_squares(spark, sf001):
    ents = jobs.entities(spark, sf001, "name", "is_default", "base_experience", *jobs.STATS)
    pred = {r["url"]: r["predicted"] for r in es.base_experience_model(ents).collect()}
    rows = [r for r in ents.where("is_default").collect()
            if all(r[s] is not None for s in jobs.STATS)]
    assert set(pred) == {r["url"] for r in rows}
    train = [r for r in rows if r["base_experience"] is not None]
    x = np.array([[1.0, *[r[s] for s in jobs.STATS]] for r in train])
    y = np.array([r["base_experience"] for r in train], dtype=float)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    ols = np.sqrt(np.mean((x @ beta - y) ** 2))
    ours = np.sqrt(np.mean([(pred[r["url"]] - r["base_experience"]) ** 2 for r in train]))
    assert ours <= 1.1 * ols + 1e-9


def test_descendant_closure_equals_path_walk(spark, sf001):
    nodes = jobs.chain_nodes(spark, sf001).collect()
    want = Counter()
    for r in nodes:
        for pos, anc in enumerate(r["ancestors"]):
            want[(r["url"], anc, r["species"], r["level"] - pos)] += 1
    got = Counter((r["url"], r["ancestor"], r["descendant"], r["distance"])
                  for r in an.chain_descendant_closure(jobs.chain_nodes(spark, sf001)).collect())
    assert got == want
    assert all(d >= 1 for (_, _, _, d) in got)


def test_stat_totals_dense_rank(spark, sf001):
    ents = jobs.entities(spark, sf001, "name", "is_default", *jobs.STATS)
    got = {r["url"]: (r["total"], r["rank"]) for r in an.entity_stat_totals(ents).collect()}
    totals = sorted({t for t, _ in got.values() if t is not None}, reverse=True)
    rank = {t: i + 1 for i, t in enumerate(totals)}
    assert all(r == (rank[t] if t is not None else None) for t, r in got.values())


def test_edge_counts_by_pairing(spark, sf001):
    chains = jobs.chains(spark, sf001)
    both = {p: q.chain_edges(chains, p).count() for p in ("chain", "parent")}
    assert both["chain"] >= both["parent"] > 0
