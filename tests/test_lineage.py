"""Inherited moves, the species crosswalk and archetypes against plain versions."""

from __future__ import annotations

import json
import os
import unicodedata

import numpy as np
import pytest

from jsonweave import jobs
from jsonweave.plans import archetypes, lineage
from jsonweave.plans.archetypes import cluster, stat_archetypes
from jsonweave.schemas import STAT_NAMES
from tests.plain import current_bodies, default_entities, entity, tree_nodes

FOLDERS = ["sf0.001", "odd"]


def folder_of(data_root, folder):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    return base


def trees(base):
    return [json.loads(b)["chain"] for b in current_bodies(base, "chain").values() if isinstance(json.loads(b).get("chain"), dict)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_inherited_movepools(spark, data_root, folder):
    base = folder_of(data_root, folder)
    entities = default_entities(base)
    moves = {u: {(m.get("move") or {}).get("name") for m in e["moves"]} - {None} for u, e in entities.items()}
    by_name = {}
    for url, e in entities.items():
        by_name.setdefault(e["name"], set()).update(moves[url])
    stages = {}
    for tree in trees(base):
        for species, above in tree_nodes(tree):
            stages.setdefault(species.get("name"), []).extend((len(above) - i, a.get("name")) for i, a in enumerate(above))
    expected = set()
    for url, e in entities.items():
        found = dict.fromkeys(moves[url], 0)
        for steps, name in sorted(stages.get(e["name"], []), key=lambda s: s[0]) if e["name"] is not None else []:
            for move in by_name.get(name, set()) if name is not None else set():
                found.setdefault(move, steps)
        expected |= {(url, e["name"], move, steps) for move, steps in found.items()}
    assert {tuple(r) for r in jobs.inherited_movepools(spark, base).collect()} == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_moves_before_evolving(spark, data_root, folder):
    base = folder_of(data_root, folder)
    defaults, levels = default_entities(base), {}
    for r in jobs.entity_moves_flat(spark, base).collect():
        if r["url"] in defaults and r["method"] == "level-up" and None not in (r["move"], r["level"], r["version_group"]):
            own = levels.setdefault((r["url"], r["version_group"]), {})
            own[r["move"]] = min(r["level"], own.get(r["move"], r["level"]))
    steps = {(r["parent"], r["species"]) for r in jobs.species_chain_roots(spark, base).collect()}
    expected = set()
    for (url, group), own in levels.items():
        for (other, same), later in levels.items():
            names = defaults[url]["name"], defaults[other]["name"]
            if group == same and None not in names and names in steps:
                expected |= {(url, other, group, m, *names, level, later.get(m)) for m, level in own.items()
                             if m not in later or later[m] > level}
    found = [tuple(r) for r in jobs.moves_before_evolving(spark, base).collect()]
    assert set(found) == expected and len(found) == len(expected)
    assert found or folder == "odd"


def fold(name):
    return name and unicodedata.normalize("NFC", name).strip().lower()


@pytest.mark.parametrize("folder", FOLDERS)
def test_species_crosswalk(spark, data_root, folder):
    base = folder_of(data_root, folder)
    entities = {url: entity(b) for url, b in current_bodies(base, "entity").items()}
    expected = set()
    for name, url in {(s.get("name"), s.get("url")) for tree in trees(base) for s, _ in tree_nodes(tree)}:
        rules = {"name": lambda e: name is not None and e["name"] == name, "folded": lambda e: name is not None and fold(e["name"]) == fold(name),
                 "species_url": lambda e: e["is_default"] and url is not None and e["species"].get("url") == url}
        row = (name, url, "none", None, 0)
        for rule, meets in rules.items():
            found = sorted((not e["is_default"], u.encode()) for u, e in entities.items() if meets(e))
            if found:
                row = (name, url, rule, found[0][1].decode(), len(found))
                break
        expected.add(row)
    assert {tuple(r) for r in jobs.species_crosswalk(spark, base).collect()} == expected


def test_each_rule_of_the_crosswalk(spark):
    # Made-up names: one with a composed letter, one that only the species url can match.
    entities = spark.createDataFrame([("u2", "poké", True, "s1"), ("u1", "poké", False, "s1"), ("u3", "other", True, "s3"), ("u4", None, True, None)],
                                     "url string, name string, is_default boolean, species_url string")
    links = spark.createDataFrame([("poké", "x"), (" POKÉ\t", None), ("gone", "s3"), ("gone", None), (None, None)], "name string, url string")
    assert {tuple(r) for r in lineage.species_crosswalk(links, entities).collect()} == {
        ("poké", "x", "name", "u2", 2), (" POKÉ\t", None, "folded", "u2", 2), ("gone", "s3", "species_url", "u3", 1),
        ("gone", None, "none", None, 0), (None, None, "none", None, 0)}


@pytest.mark.parametrize("sample", [4096, 30])
def test_archetypes(spark, data_root, monkeypatch, sample):
    monkeypatch.setattr(archetypes, "SAMPLE", sample)
    base = folder_of(data_root, "sf0.01")
    forms = {u: e for u, e in default_entities(base).items() if None not in e["stats"]}
    entities = jobs.entities(spark, base, "name", "is_default", *STAT_NAMES)
    rows = {tuple(r) for r in stat_archetypes(entities).collect()}
    assert rows == {tuple(r) for r in stat_archetypes(entities.orderBy("hp", "url").repartition(5)).collect()}
    assert {(u, c) for u, c, _, _ in rows} == {(u, e["name"]) for u, e in forms.items()}
    groups = {}
    for url, _, group, distance in rows:
        groups.setdefault(group, []).append((np.array(forms[url]["stats"]), distance))
    assert set(groups) <= set(range(8))
    for members in groups.values():
        mean = np.mean([m for m, _ in members], axis=0)
        assert all(abs(np.linalg.norm(m - mean) - d) < 1e-6 for m, d in members)
    points = np.array([e["stats"] for e in forms.values()], dtype=float)
    best = min(cluster(points, np.ones(len(points)), 8, np.random.default_rng(100 + s))[0] for s in range(20))
    assert sum(d ** 2 for *_, d in rows) <= 1.1 * best


def test_few_distinct_stats(spark):
    rows = [(f"u{i}", "n", True, *([i % 3] * 6)) for i in range(10)] + [("none", "n", True, None, 1, 1, 1, 1, 1)]
    entities = spark.createDataFrame(rows, "url string, name string, is_default boolean, " + ", ".join(f"{s} int" for s in STAT_NAMES))
    found = stat_archetypes(entities, 4).collect()
    assert len(found) == 10 and all(r["distance"] == 0 for r in found) and len({r["archetype"] for r in found}) == 3
    assert stat_archetypes(entities.limit(0), 4).collect() == []
