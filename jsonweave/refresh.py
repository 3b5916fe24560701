"""The refresh job: landing tables in, snapshot, decoded tables and answers out.

Every table is written under its own name in ``out`` and recorded in ``out/_manifest`` once
it is complete, with a digest of the input it was made from. A rerun after a stop skips
tables recorded for the same input and rewrites all others, so it ends with the same tables and counts and never doubles a row. Each step
reads the tables written before it, so answers come only from complete decoded tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jsonweave import jobs
from jsonweave.plans import crawl as cr
from jsonweave.plans import documents as docs
from jsonweave.plans import questions as q
from jsonweave.plans import snapshot as snap
from jsonweave.plans import types as ty
from jsonweave.sources import landing

PUBLISHED = [
    "snapshot_current", "fetch_quarantine", "fetch_resume_queue", "entity_documents",
    "chain_documents", "type_documents", "type_members", "tallest_entities",
    "branching_chain_count", "best_experience_in_type", "level_up_move_lists",
    "most_learned_level_up_move", "largest_stat_gain_top", "type_advantage_top",
]


class _Run:
    def __init__(self, spark: SparkSession, out: str, source: str):
        self.spark = spark
        self.source = source
        self.out = out.rstrip("/")
        self.done = self.manifest()

    def manifest(self) -> dict[str, int]:
        try:
            rows = self.spark.read.option("mergeSchema", "true").parquet(f"{self.out}/_manifest").collect()
        except AnalysisException:
            return {}
        return {r["table_name"]: r["rows"] for r in rows if r.asDict().get("source") == self.source}

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.out}/{name}")

    def step(self, name: str, build: Callable[[], DataFrame]) -> None:
        if name in self.done:
            return
        build().write.mode("overwrite").parquet(f"{self.out}/{name}")
        n = self.table(name).count()
        self.spark.createDataFrame([(name, n, self.source)], "table_name string, rows bigint, source string").coalesce(1).write.mode(
            "append"
        ).parquet(f"{self.out}/_manifest")
        self.done[name] = n


def input_digest(spark: SparkSession, base_dir: str) -> str:
    """A digest of which fetches the landing tables hold, read without their bodies."""
    pages = landing.index_pages(spark, base_dir).select(F.lit("page").alias("kind"), F.col("page_url").alias("url"), "fetched_at", "status")
    rows = landing.fetch_log(spark, base_dir).select("kind", "url", "fetched_at", "status").unionByName(pages)
    count, total = rows.agg(F.count("*"), F.sum(F.xxhash64("kind", "url", "fetched_at", "status").cast("decimal(38,0)"))).first()
    return f"{count}:{total}"


def refresh_and_answer(spark: SparkSession, base_dir: str, out: str,
                       type_name: str = "dusk", k: int = 7) -> DataFrame:
    """Builds every published table in ``out`` (resuming after a stop) and returns one row
    per published table with its row count."""
    run = _Run(spark, out, input_digest(spark, base_dir))

    def fetched() -> DataFrame:
        return landing.fetch_log(spark, base_dir)


    run.step("snapshot_current", lambda: snap.snapshot(fetched()))
    run.step("fetch_quarantine", lambda: jobs.quarantine_rows(fetched()))
    run.step("_listing_entries", lambda: cr.listing_entries(landing.index_pages(spark, base_dir)))
    run.step("fetch_resume_queue", lambda: cr.fetch_resume_queue(
        run.table("_listing_entries"), landing.fetch_log(spark, base_dir, ("entity", "chain"))))

    def current(kind: str) -> DataFrame:
        return run.table("snapshot_current").where((F.col("kind") == kind) & F.col("usable")).select(
            "url", "fetched_at", "body")

    run.step("_entities", lambda: docs.decode_entities(current("entity")))
    run.step("entity_documents", lambda: run.table("_entities").select(*docs.ENTITY_COLUMNS))
    run.step("_chains", lambda: docs.decode_chains(current("chain")))
    run.step("chain_documents", lambda: jobs.chain_table(current("chain")))
    run.step("_type_pages", lambda: docs.decode_type_pages(current("type")))
    run.step("type_documents", lambda: ty.type_documents(run.table("_type_pages")))
    run.step("type_members", lambda: ty.type_members(run.table("_type_pages")))

    def ents() -> DataFrame:
        return run.table("_entities")

    run.step("tallest_entities", lambda: q.tallest_entities(ents()))
    run.step("branching_chain_count", lambda: q.branching_chain_count(run.table("_chains")))
    run.step("best_experience_in_type", lambda: q.best_experience_in_type(
        run.table("type_members"), ents(), type_name))
    run.step("level_up_move_lists", lambda: q.level_up_move_lists(ents()))
    run.step("most_learned_level_up_move", lambda: q.most_learned_level_up_move(
        run.table("level_up_move_lists")))
    run.step("largest_stat_gain_top", lambda: q.largest_stat_gain_top(
        q.largest_stat_gain_all(q.edge_stat_deltas(run.table("_chains"), ents(), "chain")), k))
    run.step("type_advantage_top", lambda: ty.type_advantage_top(
        ty.type_advantage_scores(ents(), run.table("type_documents")), k))

    return spark.createDataFrame(
        [(name, run.done[name]) for name in PUBLISHED], "table_name string, rows bigint"
    )
