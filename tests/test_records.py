"""JSON-lines records: inferred, declared and map reads of the same files."""

import os

from jsonweave.sources.records import read_json_maps, read_json_records, write_json_records


def test_three_ways_to_read(spark, workdir):
    # Invented records with a key missing in one and an extra key in another.
    df = spark.createDataFrame(
        [("a", 1, None), ("b", None, "x")], "name string, height int, extra string")
    path = os.path.join(workdir, "records")
    write_json_records(df, path)
    inferred = read_json_records(spark, path)
    assert sorted(inferred.columns) == ["extra", "height", "name"]
    declared = read_json_records(spark, path, "name string, height int, missing string")
    got = sorted(tuple(r) for r in declared.collect())
    assert got == [("a", 1, None), ("b", None, None)]
    maps = sorted((r["value"]["name"], r["value"].get("height")) for r in read_json_maps(spark, path).collect())
    assert maps == [("a", "1"), ("b", None)]


def test_records_are_written_compressed(spark, workdir):
    path = os.path.join(workdir, "repeated")
    write_json_records(spark.range(20_000).selectExpr("'the same text' as text"), path)
    assert sum(os.path.getsize(os.path.join(path, f)) for f in os.listdir(path)) < 20_000
    assert read_json_records(spark, path).count() == 20_000
