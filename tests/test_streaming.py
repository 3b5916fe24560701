"""Streaming jobs: several batches, late rows, and a restart from saved progress."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from jsonweave.plans import crawl as cr
from jsonweave.plans import snapshot as snap
from jsonweave.streaming import jobs as sj


def split_files(src, folder, parts):
    """Writes the rows of ``src`` as ``parts`` files in reverse time order (late arrivals)."""
    table = pq.read_table(src)
    table = table.sort_by([("fetched_at", "descending")])
    n = table.num_rows
    os.makedirs(folder, exist_ok=True)
    step = (n + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))


def same(a, b):
    cols = b.columns
    return a.select(*cols).exceptAll(b).count() == 0 and b.exceptAll(a.select(*cols)).count() == 0


def test_snapshot_stream_restart_matches_batch(spark, sf0001, workdir):
    src = os.path.join(sf0001, "entity_fetches.parquet")
    incoming = os.path.join(workdir, "incoming")
    split_files(src, os.path.join(workdir, "all"), 4)
    os.makedirs(incoming)
    files = sorted(os.listdir(os.path.join(workdir, "all")))
    for f in files[:2]:
        os.link(os.path.join(workdir, "all", f), os.path.join(incoming, f))
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")
    sj.entity_snapshot_stream(spark, incoming, out, ck, max_files=1)
    for f in files[2:]:
        os.link(os.path.join(workdir, "all", f), os.path.join(incoming, f))
    got = sj.entity_snapshot_stream(spark, incoming, out, ck, max_files=1)
    want = snap.snapshot(spark.read.parquet(src), ["url"])
    assert same(got, want)


def test_hourly_counts_match_batch(spark, sf0001, workdir):
    sources = {}
    for kind, table in [("entity", "entity_fetches"), ("chain", "chain_fetches")]:
        folder = os.path.join(workdir, kind)
        split_files(os.path.join(sf0001, f"{table}.parquet"), folder, 3)
        sources[kind] = folder
    got = sj.fetch_status_hourly_stream(spark, sources, os.path.join(workdir, "out"),
                                        os.path.join(workdir, "ck"), max_files=1)
    rows = None
    for kind, table in [("entity", "entity_fetches"), ("chain", "chain_fetches")]:
        r = spark.read.parquet(os.path.join(sf0001, f"{table}.parquet")).withColumn("kind", F.lit(kind))
        rows = r if rows is None else rows.unionByName(r)
    want = snap.with_usable(rows).groupBy("kind", cr.utc_hour("fetched_at").alias("hour"), "status").agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(~F.col("usable"), 1)).alias("failures"))
    assert same(got, want)


def test_first_seen_once_per_url(spark, sf0001, workdir):
    folder = os.path.join(workdir, "in")
    split_files(os.path.join(sf0001, "entity_fetches.parquet"), folder, 3)
    out = os.path.join(workdir, "out")
    got = sj.first_seen_entities_stream(spark, folder, out, os.path.join(workdir, "ck"), max_files=1)
    raw = spark.read.parquet(os.path.join(sf0001, "entity_fetches.parquet"))
    good = raw.where(snap.usable("status", "body"))
    want = good.groupBy("url").agg(F.min("fetched_at").alias("first_fetched_at"),
                                   F.count(F.lit(1)).alias("usable_fetches"))
    assert same(got.select("url", "first_fetched_at", "usable_fetches"), want)
    announced = spark.read.parquet(os.path.join(out, "announced"))
    assert announced.count() == announced.select("url").distinct().count() == want.count()
