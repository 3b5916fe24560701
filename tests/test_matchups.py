"""Matchups and teams against a plain comparison of all pairs of entities."""

from __future__ import annotations

import json
import math
import os

import pytest

from jsonweave import jobs
from jsonweave.plans import matchups
from tests.plain import current_of, default_entities, fetches, is_object, typed

LISTS = {"double_damage_to": 2, "half_damage_to": 0.5, "no_damage_to": 0}


def plain_factors(base):
    rows = fetches(base, "type")
    times = {}
    for r in rows:
        if r["status"] == 200 and is_object(r["body"]):
            times[r["url"]] = max(times.get(r["url"], r["fetched_at"]), r["fetched_at"])
    pages = {}
    for url, body in current_of(rows).items():
        d = json.loads(body)
        if typed(d.get("name"), str) is not None:
            pages.setdefault(d["name"], []).append((-times[url].timestamp(), url.encode(), d.get("damage_relations") or {}))
    out = {}
    for name, found in pages.items():
        relations = min(found, key=lambda p: p[:2])[2]
        for key, factor in LISTS.items():
            for target in {t.get("name") for t in relations.get(key) or []} - {None}:
                out[name, target] = out.get((name, target), 1) * factor
    return out


def beats(factors, a, b):
    def hit(x, y):
        return max((math.prod(factors.get((t, u), 1) for u in y) for t in x), default=1)

    return (hit(a, b) > hit(b, a)) - (hit(a, b) < hit(b, a))


def plain_team(entities, factors, size):
    covered, picks = set(), []
    while len(picks) < size:
        wins = {url: {o for o in entities if beats(factors, e["types"], entities[o]["types"]) > 0} - covered for url, e in entities.items()}
        url = min(wins, key=lambda u: (-len(wins[u]), entities[u]["name"] is None, (entities[u]["name"] or "").encode(), u.encode()))
        if not wins[url]:
            break
        covered |= wins[url]
        picks.append((len(picks) + 1, url, entities[url]["name"], len(wins[url]), len(covered)))
    return picks


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_against_all_pairs(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    entities, factors = default_entities(base), plain_factors(base)
    expected = set()
    for url, e in entities.items():
        results = [beats(factors, e["types"], o["types"]) for other, o in entities.items() if other != url]
        expected.add((url, e["name"], results.count(1), results.count(0), results.count(-1)))
    assert {tuple(r) for r in jobs.matchup_records(spark, base).collect()} == expected
    assert [tuple(r) for r in jobs.best_team(spark, base).orderBy("pick").collect()] == plain_team(entities, factors, 6)


def test_small_matchups(spark):
    # Made-up types: fire beats grass, ghosts are immune to fire, grass resists itself.
    factors = spark.createDataFrame([("fire", "grass", 2.0), ("fire", "ghost", 0.0), ("grass", "grass", 0.5)], "type_name string, target string, factor double")
    rows = [("f", "f", True, "fire", None), ("g", "g", True, "grass", "grass"), ("h", None, True, "ghost", None), ("n", "n", True, None, None),
            ("b", "b", True, "ghost", "fire"), ("x", "x", False, "fire", None)]
    entities = spark.createDataFrame(rows, "url string, name string, is_default boolean, type_1 string, type_2 string")
    known = {(r["type_name"], r["target"]): r["factor"] for r in factors.collect()}
    forms = {r[0]: {"name": r[1], "types": sorted({t for t in r[3:] if t})} for r in rows if r[2]}
    assert [tuple(r) for r in matchups.best_team(entities, factors).collect()] == plain_team(forms, known, 6)
    found = {r["url"]: (r["wins"], r["draws"], r["losses"]) for r in matchups.matchup_records(entities, factors).collect()}
    assert found == {u: tuple([beats(known, e["types"], o["types"]) for v, o in forms.items() if v != u].count(k) for k in (1, 0, -1))
                     for u, e in forms.items()}


def test_no_join_of_entities_with_entities(spark, data_root):
    plan = jobs.matchup_records(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Cross" not in plan and "CartesianProduct" not in plan
