"""Rules that reference SQL written from the same reading would not catch, answered by hand.

All rows are made up for the tests.
"""

import datetime as dt
import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from jsonweave import jobs, refresh
from jsonweave.functions.json import is_json_object
from jsonweave.plans import analytics as an
from jsonweave.plans import crawl as cr
from jsonweave.plans import estimates as es
from jsonweave.plans import types as ty
from jsonweave.plans.documents import decode_entities
from jsonweave.plans.snapshot import current_documents
from jsonweave.sources.fetch import http_transport
from tests.fixtures import fetch_rows

T1, T2 = dt.datetime(2026, 3, 1, 10), dt.datetime(2026, 3, 1, 11)


def test_only_one_whole_object_is_a_json_object(spark):
    bodies = {'{"a":1}': True, ' {"a":{"b":1,"b":2}} \n': True, "{}": True, '{"a":1} junk': False, '{"a":1}{"b":2}': False,
              '{"a":1},{"b":2}': False, '{"a":1}] [{"b":2}': False, '{"a":1}],{"b":2}': False, '{"a":"]}"}': True, '{"_":1}': True, "{'a':1}": False, '{"a":NaN}': False, '{"a":': False, "[1]": False, "null": False, "": False}
    rows = spark.createDataFrame([(b,) for b in bodies] + [(None,)], "body string")
    assert {r[0]: r[1] for r in rows.select("body", is_json_object("body")).collect()} == bodies | {None: False}


def test_greatest_of_several_latest_bodies_is_decoded(spark):
    body = lambda height: json.dumps({"name": "x", "height": height})
    rows = fetch_rows(spark, [("u1", T1, 200, body(9), None), ("u1", T2, 200, body(3), None), ("u1", T2, 200, body(4), None),
                              ("u2", T2, 200, body(5), None), ("u2", T2, 200, body(5), None), ("u3", T2, 503, None, "HTTP 503")])
    found = current_documents(rows, lambda r, carry: decode_entities(r, ["height"], carry))
    assert {tuple(r) for r in found.collect()} == {("u1", 4), ("u2", 5)}


@pytest.mark.parametrize("threshold", [0.55, 0.7])
def test_pairs_exactly_at_the_threshold_are_found(spark, threshold):
    small = round(100 * threshold)
    rows = [("a", [f"m{i}" for i in range(100)]), ("b", [f"m{i}" for i in range(small)])]
    lists = spark.createDataFrame(rows, "url string, lvl_method_moves array<string>")
    assert [tuple(r) for r in es.similar_move_set_pairs(lists, 5, threshold).collect()] == [("a", "b", threshold)]


def test_type_member_comes_from_its_latest_page(spark):
    member = "array<struct<slot:int,name:string,url:string>>"
    rows = spark.createDataFrame(
        [("p1", T1, "fire", [(1, "old", "m")]), ("p3", T2, "fire", [(2, "b", "m")]), ("p2", T2, "fire", [(3, "z", "m"), (1, "a", "m")])],
        f"url string, fetched_at timestamp, type_name string, members {member}")
    assert [tuple(r) for r in ty.type_members(rows).collect()] == [("fire", "m", "z", 3)]


ENTITIES = [("u1", "one", True, "grass", "ice"), ("u2", "two", True, "fire", "fire"), ("u3", "three", True, None, None), ("u4", "four", False, "ice", None)]
ENTITY_SCHEMA = "url string, name string, is_default boolean, type_1 string, type_2 string"
TYPES = [("fire", ["grass", "ice", "grass"]), ("rock", ["ice"]), ("water", [])]


def test_weaknesses_and_relations_of_types(spark):
    entities, types = spark.createDataFrame(ENTITIES, ENTITY_SCHEMA), spark.createDataFrame(TYPES, "type_name string, double_damage_to array<string>")
    assert {tuple(r[:3]) + (tuple(r[3]),) for r in an.type_weakness_counts(entities, types).collect()} == {
        ("u1", "one", 2, ("fire", "rock")), ("u2", "two", 0, ()), ("u3", "three", 0, ())}
    assert sorted(tuple(r) for r in ty.double_damage_edges(types).collect()) == [
        ("fire", 0, "grass"), ("fire", 1, "ice"), ("fire", 2, "grass"), ("rock", 0, "ice")]
    assert {tuple(r) for r in ty.type_population(entities).collect()} == {("grass", 1), ("ice", 1), ("fire", 2)}


def test_membership_mismatches_in_both_directions(spark):
    entities = spark.createDataFrame(ENTITIES, ENTITY_SCHEMA)
    members = spark.createDataFrame([("grass", "u1"), ("fire", "u1"), ("fire", "u2"), ("fire", "unknown")], "type_name string, member_url string")
    assert {tuple(r) for r in an.type_membership_mismatches(members, entities).collect()} == {
        ("member_only", "fire", "u1"), ("entity_only", "ice", "u1"), ("entity_only", "ice", "u4")}


def test_types_are_covered_by_their_member_pages(spark):
    entries = spark.createDataFrame([("type", "t/1/", "a"), ("type", "t/2/", "b"), ("creature", "c/1/", "c")], "kind string, url string, name string")
    log = fetch_rows(spark, [("t/1/?offset=0", T1, 200, "{}", None), ("t/1/?offset=500", T1, 503, None, "HTTP 503"), ("t/2/?offset=0", T1, 503, None, "x")])
    found = cr.crawl_coverage(entries, log.withColumn("kind", F.lit("type"))).collect()
    assert {tuple(r) for r in found} == {("type", 2, 1, 1, 0, 0.5), ("creature", 1, 0, 0, 1, 0.0)}


def test_quantiles_have_a_row_for_every_measure(spark):
    empty = spark.createDataFrame([], "is_default boolean, base_experience int, hp int, attack int, defense int, "
                                      "special_attack int, special_defense int, speed int")
    rows = es.approx_stat_quantiles(empty).collect()
    assert len(rows) == 7 and all(r["n"] == 0 and r["p50"] is None for r in rows)


def landing_copy(source, target, bodies):
    """A landing folder whose entity fetches also hold the given bodies, one url each."""
    os.makedirs(target)
    for name in ("index_pages", "chain_fetches", "type_fetches"):
        shutil.copy(os.path.join(source, f"{name}.parquet"), target)
    return os.path.join(target, "entity_fetches.parquet"), [(f"https://new.test/{i}", T2, 200, b, None) for i, b in enumerate(bodies)]


def test_field_report_counts_documents_with_repeated_inner_keys(spark, sf0001, workdir):
    path, rows = landing_copy(sf0001, os.path.join(workdir, "crawl"), ['{"odd": {"k": 1, "k": 2}}', '{"odd": "5"}', '{"odd": 5}'])
    fetch_rows(spark, rows).write.parquet(path)
    found = jobs.entity_field_type_report(spark, os.path.dirname(path)).where("field = 'odd'")
    assert {(r["json_type"], r["documents"]) for r in found.collect()} == {("object", 1), ("string", 1), ("number", 1)}


def test_refresh_notices_new_fetches(spark, sf0001, workdir):
    path, rows = landing_copy(sf0001, os.path.join(workdir, "crawl"), ['{"name": "giant", "height": 100000, "is_default": true}'])
    old = spark.read.parquet(os.path.join(sf0001, "entity_fetches.parquet"))
    old.write.parquet(path)
    out = os.path.join(workdir, "out")
    refresh.refresh_and_answer(spark, os.path.dirname(path), out)
    fetch_rows(spark, rows).write.mode("append").parquet(path)
    refresh.refresh_and_answer(spark, os.path.dirname(path), out)
    assert [r["name"] for r in spark.read.parquet(f"{out}/tallest_entities").collect()] == ["giant"]


def test_public_stream_goes_on_where_it_stopped(spark, sf0001, workdir):
    out = os.path.join(workdir, "stream")
    first = jobs.entity_snapshot_stream(spark, sf0001, out).agg(F.sum("attempts"), F.count("*")).first()
    again = jobs.entity_snapshot_stream(spark, sf0001, out).agg(F.sum("attempts"), F.count("*")).first()
    assert first == again and first[0] >= first[1] > 0


@pytest.mark.parametrize("url", ["file:///etc/hostname", "no url", "", "http://[broken", "http://a b/"])
def test_urls_that_cannot_be_requested_are_errors(url):
    status, body, error = http_transport(url, 1.0)
    assert status is None and body is None and error.startswith("not requested")
