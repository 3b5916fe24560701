"""Answers by day against a plain replay of the fetches, loaded at once, in parts and out of order."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from jsonweave import daily, jobs
from jsonweave.sources import landing
from tests.fixtures import fetch_rows
from tests.plain import current_of, entity, fetches


def plain_answers(entities, chains):
    days = sorted({r["fetched_at"].date() for r in entities + chains})
    out, before = set(), {}
    for day in days:
        current = {k: current_of([r for r in rows if r["fetched_at"].date() <= day]) for k, rows in (("e", entities), ("c", chains))}
        now = {(k, url): body for k, bodies in current.items() for url, body in bodies.items()}
        found = [entity(b) for b in current["e"].values()]
        moves = Counter((m.get("move") or {}).get("name") for e in found if e["is_default"] for m in e["moves"]
                        for d in m.get("version_group_details") or [] if (d.get("move_learn_method") or {}).get("name") == "level-up")
        moves.pop(None, None)
        kids = [(json.loads(b).get("chain") or {}).get("evolves_to") or [] for b in current["c"].values()]
        branching = sum(len(k) > 1 or (bool(k) and len(k[0].get("evolves_to") or []) > 1) for k in kids)
        out.add((day, len(now.keys() - before.keys()), sum(before[k] != now[k] for k in before),
                 max((e["height"] for e in found if e["height"] is not None), default=None), branching,
                 min(moves, key=lambda m: (-moves[m], m.encode())) if moves else None))
        before = now
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_in_one_run(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    assert {tuple(r) for r in jobs.answers_by_day(spark, base).collect()} == plain_answers(fetches(base, "entity"), fetches(base, "chain"))


def test_late_rows_correct_earlier_days(spark, data_root, workdir):
    base = os.path.join(data_root, "sf0.001")
    tables = {kind: landing.fetches(spark, base, kind) for kind in ("entity", "chain")}
    part = F.pmod(F.xxhash64("url", "fetched_at"), F.lit(3))
    for chosen in (part == 2, part != 1, F.lit(True)):  # the second run repeats rows of the first
        found = daily.answers_by_day(spark, {k: t.where(chosen) for k, t in tables.items()}, f"{workdir}/state")
    expected = plain_answers(fetches(base, "entity"), fetches(base, "chain"))
    assert {tuple(r) for r in found.collect()} == expected
    os.mkdir(f"{workdir}/state/loads/stopped")  # what a stopped run leaves does not count
    spark.range(3).write.parquet(f"{workdir}/state/loads/stopped/fetches")
    assert {tuple(r) for r in daily.answers_by_day(spark, tables, f"{workdir}/state").collect()} == expected


def test_equal_times_and_no_rows(spark, workdir):
    noon = dt.datetime(2026, 3, 2, 12)
    body = lambda height: json.dumps({"height": height, "is_default": True})
    rows = [("u", noon, 200, body(h), None) for h in (30, 4, 100)] + [("u", noon, 503, None, None)]
    chains = fetch_rows(spark, [])
    for n in (1, 2, 4):  # of several bodies at one time the greatest text is current, whichever came first
        found = daily.answers_by_day(spark, {"entity": fetch_rows(spark, rows[:n]), "chain": chains}, f"{workdir}/ties").collect()
        assert [tuple(r) for r in found] == [(noon.date(), 1, 0, 4 if n > 1 else 30, 0, None)]
    assert daily.answers_by_day(spark, {"entity": chains, "chain": chains}, f"{workdir}/none").collect() == []
