"""The refresh job resumes after a stop and ends with the same tables and counts."""

import os

import pytest
from pyspark.sql import functions as F

from jsonweave import refresh


def counts(df):
    return {r["table_name"]: r["rows"] for r in df.collect()}


def test_resume_after_stop(spark, sf0001, workdir, monkeypatch):
    full = counts(refresh.refresh_and_answer(spark, sf0001, os.path.join(workdir, "a")))
    assert set(full) == set(refresh.PUBLISHED)
    assert full["tallest_entities"] >= 1 and full["branching_chain_count"] == 1

    out = os.path.join(workdir, "b")
    original = refresh._Run.step
    calls = {"n": 0}

    def stopping(self, name, build):
        calls["n"] += 1
        if name == "level_up_move_lists":
            # Simulate a stop in the middle of writing this table.
            build().limit(3).write.mode("overwrite").parquet(f"{self.out}/{name}")
            raise RuntimeError("stopped")
        return original(self, name, build)

    monkeypatch.setattr(refresh._Run, "step", stopping)
    with pytest.raises(RuntimeError):
        refresh.refresh_and_answer(spark, sf0001, out)
    monkeypatch.setattr(refresh._Run, "step", original)
    resumed = counts(refresh.refresh_and_answer(spark, sf0001, out))
    assert resumed == full
    written = spark.read.parquet(os.path.join(out, "level_up_move_lists"))
    assert written.count() == full["level_up_move_lists"]
    assert written.select("url").distinct().count() == written.count()
    snapshot = spark.read.parquet(os.path.join(out, "snapshot_current"))
    assert snapshot.groupBy("kind", "url").count().where(F.col("count") > 1).count() == 0
