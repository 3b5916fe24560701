"""Snapshot rules: usability, ties, attempts, and merging batches by upsert."""

import datetime as dt

from pyspark.sql import functions as F

from jsonweave.plans import snapshot as snap
from tests.fixtures import fetch_rows

T0 = dt.datetime(2026, 3, 1, 10)
T1 = dt.datetime(2026, 3, 1, 11)
T2 = dt.datetime(2026, 3, 1, 12)


def log(spark):
    # Invented fetch rows, including a truncated body, repeats and ties.
    rows = [
        ("u1", T0, 200, '{"v":1}', None),
        ("u1", T1, 200, '{"v":2}', None),
        ("u1", T2, 200, '{"v":3', None),           # truncated body, newest
        ("u1", T2, 503, None, "HTTP 503"),
        ("u2", T1, 200, '{"a":1}', None),
        ("u2", T1, 200, '{"b":1}', None),           # tie on time: greatest body wins
        ("u2", T1, 200, '{"b":1}', None),           # exact repeat
        ("u3", T0, None, None, "read timeout after 30s"),
        ("u3", T1, 404, '{"detail":"Not found."}', "HTTP 404"),
        ("u4", T1, None, None, "timeout"),
        ("u4", T1, 500, None, "HTTP 500"),           # tie on time: null status is lowest, wins
        ("u5", T0, 200, "[1, 2]", None),            # valid JSON but not an object
    ]
    return fetch_rows(spark, rows).withColumn("kind", F.lit("entity"))


def as_dict(df):
    return {r["url"]: r.asDict() for r in df.collect()}


def test_latest_usable_wins(spark):
    got = as_dict(snap.snapshot(log(spark)))
    assert got["u1"]["body"] == '{"v":2}' and got["u1"]["usable"] and got["u1"]["attempts"] == 4
    assert got["u2"]["body"] == '{"b":1}' and got["u2"]["attempts"] == 3
    assert got["u3"]["status"] == 404 and not got["u3"]["usable"]
    assert got["u4"]["status"] is None and got["u4"]["error"] == "timeout"
    assert not got["u5"]["usable"]


def test_current_bodies_skip_urls_without_usable_fetch(spark):
    got = as_dict(snap.current_bodies(log(spark)))
    assert set(got) == {"u1", "u2"}
    assert got["u1"]["body"] == '{"v":2}'


def test_merge_equals_one_run(spark):
    full = log(spark)
    first = full.where(F.col("fetched_at") < T1)
    second = full.where(F.col("fetched_at") >= T1)
    merged = snap.merge_snapshot(snap.snapshot(first), second)
    once = snap.snapshot(full)
    cols = once.columns
    assert merged.select(*cols).exceptAll(once).count() == 0
    assert once.exceptAll(merged.select(*cols)).count() == 0


def test_as_of_cuts_later_rows(spark):
    got = as_dict(snap.snapshot_as_of(log(spark), "2026-03-01 10:30:00"))
    assert set(got) == {"u1", "u3", "u5"}
    assert got["u1"]["body"] == '{"v":1}' and got["u1"]["attempts"] == 1


def test_history_runs_cross_buckets(spark):
    from jsonweave.plans.crawl import entity_history

    # Invented bodies A A B A over several hours, one exact repeat and one bad fetch.
    def at(h, m=0):
        return dt.datetime(2026, 3, 2, h, m)
    rows = [
        ("u", at(1), 200, '{"base_experience":1}', None),
        ("u", at(1), 200, '{"base_experience":1}', None),
        ("u", at(2), 200, '{"base_experience":1}', None),
        ("u", at(2, 30), 200, '{"base_experience":2}', None),
        ("u", at(5), 503, None, "HTTP 503"),
        ("u", at(7), 200, '{"base_experience":1}', None),
        ("v", at(3), 200, '{"base_experience":9}', None),
    ]
    for bucket in (60_000_000, 3_600_000_000, 10 * 3_600_000_000):
        got = sorted(tuple(r) for r in entity_history(fetch_rows(spark, rows), bucket).collect())
        assert got == [
            ("u", 1, at(1), at(2, 30), 2, 1),
            ("u", 2, at(2, 30), at(7), 1, 2),
            ("u", 3, at(7), None, 1, 1),
            ("v", 1, at(3), None, 1, 9),
        ]
