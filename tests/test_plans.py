"""Physical plans: JVM-only after the fetch, pruned scans, map-side combining, and results
that do not depend on the number of shuffle partitions."""

import pytest

from jsonweave import jobs
from jsonweave.plans.documents import decode_entities
from jsonweave.plans.snapshot import latest_decoded
from jsonweave.sources import landing
from tests.compare import spark_rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "tallest_entities", "most_learned_level_up_move", "largest_stat_gain_top",
    "type_advantage_top", "listing_entries", "fetch_status_summary", "entity_history",
])
def test_no_python_after_the_fetch(spark, sf0001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def narrow(spark, base):
    """Name and height per url, as the questions about current entities read them."""
    return latest_decoded(landing.fetches(spark, base, "entity"),
                          lambda rows, carry: decode_entities(rows, ["name", "height"], carry))


def test_bodies_stay_where_they_are_read(spark, sf0001):
    plan = narrow(spark, sf0001)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    exchanges = [part for part in plan.split("\n\n") if ") Exchange" in part.split("\n")[0]]
    assert exchanges and all("body#" not in part for part in exchanges), plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_of(narrow(spark, sf0001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("error" not in s.split("ReadSchema")[-1] for s in scans), scans


def test_choosing_current_bodies_combines_before_the_shuffle(spark, sf0001):
    current = jobs.current(spark, sf0001, "entity")
    plan = plan_of(current)
    exchange = plan.index("Exchange hashpartitioning(url")
    assert "partial_max" in plan[exchange:], plan


@pytest.mark.parametrize("name", ["largest_stat_gain_all", "type_advantage_scores", "entity_history",
                                  "move_learner_counts", "top_experience_per_type"])
def test_results_do_not_depend_on_partitioning(spark, sf0001, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = spark_rows(getattr(jobs, name)(spark, sf0001))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = spark_rows(getattr(jobs, name)(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


@pytest.mark.parametrize("name", ["entity_documents", "chain_documents", "branching_chain_count", "type_advantage_scores",
                                  "chain_edges", "edge_stat_deltas", "entity_type_slots"])
def test_results_do_not_depend_on_ansi_mode(spark, sf0001, name):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        a = spark_rows(getattr(jobs, name)(spark, sf0001))
        spark.conf.set("spark.sql.ansi.enabled", "false")
        b = spark_rows(getattr(jobs, name)(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert a == b
