"""Schema inference against a plain reading of the same documents."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from jsonweave import jobs
from jsonweave.sources.inferred import inferred_paths, schema_of, typed_documents
from jsonweave.session import share_package
from tests.plain import current_bodies

# Made-up documents with keys and values that are hard to put into columns.
DOCUMENTS = [
    {"a": 1, "b": [1, 2.5], "c": {"x": None}, "mixed": 1, "empty": {}, "list": [], "A": "other", "big": 2 ** 63, "url": "own"},
    {"a": -3, "b": None, "c": {"x": True, "y": [{"z": "s"}, {"z": None, "w": 1}]}, "mixed": {"k": [1, "é"]}, "none": None, "a.b": 5},
    {"a": 2 ** 63 - 1, "mixed": [1.0], "list": [None], "": {"": 1}, "a b,;": False, "deep": [[[1]], []], "text": {"in": 1}},
    {"text": "t", "text.in": 7},
]


def plain_paths(documents):
    seen, count = {}, {}
    for document in documents:
        here = {}

        def walk(value, path, here=here):
            for key, inner in value.items() if isinstance(value, dict) else ((None, v) for v in value):
                at = path + "[]" if key is None else key if path is None else f"{path}.{key}"
                here.setdefault(at, []).append(inner)
                if isinstance(inner, dict | list):
                    walk(inner, at)

        walk(document, None)
        for path, values in here.items():
            known = [v for v in values if v is not None]
            seen.setdefault(path, []).extend(known)
            count[path] = count.get(path, 0) + bool(known)

    def name(values):
        whole = [type(v) is int and -(2 ** 63) <= v < 2 ** 63 for v in values]
        tests = {"boolean": [type(v) is bool for v in values], "struct": [type(v) is dict for v in values],
                 "array": [type(v) is list for v in values], "bigint": whole, "double": [type(v) in (int, float) for v in values]}
        return next((t for t, fits in tests.items() if values and all(fits)), "string")

    return {path: (name(values), count[path]) for path, values in seen.items()}


def inferred(spark, documents):
    share_package(spark)
    rows = spark.createDataFrame([("k", str(i), json.dumps(d)) for i, d in enumerate(documents)], "kind string, url string, body string")
    return rows.repartition(3), inferred_paths(rows).collect()


def test_types_and_counts(spark):
    _, found = inferred(spark, DOCUMENTS)
    expected = plain_paths(DOCUMENTS)
    below_text = {"mixed.k", "mixed.k[]", "mixed[]"}
    # "text.in" is both a key of its own and a part of the text column "text": as a key, it stays.
    assert {r["path"]: (r["data_type"], r["documents"]) for r in found} == {p: t for p, t in expected.items() if p not in below_text}


def test_no_value_is_lost(spark, workdir):
    rows, found = inferred(spark, DOCUMENTS)
    typed_documents(rows, schema_of([(r["data_type"], r["keys"]) for r in found])).write.parquet(f"{workdir}/table")
    table = {r["url"]: r.asDict(recursive=True) for r in spark.read.parquet(f"{workdir}/table").collect()}
    first, second, third, fourth = (table[str(i)] for i in range(4))
    assert (first["A"], first["a_2"], second["a_2"], third["a_2"]) == ("other", 1, -3, 2 ** 63 - 1)
    assert first["b"] == [1.0, 2.5] and first["big"] == 2.0 ** 63 and first["url_2"] == "own" and first["empty"] == "{}"
    assert [json.loads(r["mixed"]) for r in (first, second, third)] == [1, {"k": [1, "é"]}, [1.0]]
    assert second["c"] == {"x": True, "y": [{"z": "s", "w": None}, {"z": None, "w": 1}]} and second["a.b"] == 5
    assert third["_"] == {"_": 1} and third["a b,;"] is False and third["deep"] == [[[1]], []]
    assert (json.loads(third["text"]), fourth["text"], fourth["text.in"]) == ({"in": 1}, "t", 7)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_crawled_documents(spark, data_root, workdir, folder):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    found = jobs.inferred_schema_ingest(spark, base, workdir + "/out").collect()
    for kind in ("entity", "chain", "type"):
        bodies = current_bodies(base, kind)
        expected = plain_paths([json.loads(b) for b in bodies.values()])
        texts = [p for p, (t, _) in expected.items() if t == "string"]
        expected = {p: t for p, t in expected.items() if not any(p.startswith((f"{x}.", f"{x}[]")) for x in texts)}
        assert {r["path"]: (r["data_type"], r["documents"]) for r in found if r["kind"] == kind} == expected
        assert {r["url"] for r in spark.read.parquet(f"{workdir}/out/{kind}").select("url").collect()} == set(bodies)


def test_no_documents(spark):
    assert inferred(spark, [])[1] == []
