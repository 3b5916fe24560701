"""Decoding is strict per field and keeps strings exactly."""

import datetime as dt
import json

from jsonweave.plans import documents as docs
from jsonweave.plans import snapshot as snap
from tests.fixtures import fetch_rows

T = dt.datetime(2026, 3, 1)


def test_mistyped_fields_become_null_alone(spark):
    # Invented documents with values of the wrong JSON kind.
    bodies = [
        {"id": 1, "name": "café ", "height": "12", "is_default": "true", "base_experience": None,
         "types": [{"slot": 1, "type": {"name": "x", "url": "t1"}}],
         "stats": [{"base_stat": 5}, {"base_stat": "6"}]},
        {"id": "2", "name": 7, "height": 3, "is_default": False},
        {"name": "café", "moves": None, "types": []},
    ]
    rows = [(f"u{i}", T, 200, json.dumps(b, ensure_ascii=False), None) for i, b in enumerate(bodies)]
    ents = docs.decode_entities(snap.current_bodies(fetch_rows(spark, rows)))
    got = {r["url"]: r.asDict() for r in ents.collect()}
    a, b, c = got["u0"], got["u1"], got["u2"]
    assert a["name"] == "café " and a["height"] is None and a["is_default"] is None
    assert a["id"] == 1 and a["type_1"] == "x" and a["type_2"] is None
    assert a["hp"] == 5 and a["attack"] is None and a["defense"] is None
    assert b["id"] is None and b["name"] is None and b["height"] == 3 and b["is_default"] is False
    assert c["name"] == "café" and c["n_moves"] == 0 and c["type_1"] is None


def test_requested_columns_only(spark):
    rows = [("u", T, 200, json.dumps({"name": "a", "height": 2, "moves": [{}, {}]}), None)]
    ents = docs.decode_entities(snap.current_bodies(fetch_rows(spark, rows)), ["height", "n_moves"])
    assert ents.columns == ["url", "height", "n_moves"]
    assert tuple(ents.first()) == ("u", 2, 2)


def test_chain_walk_reaches_any_depth(spark):
    def node(i, depth):
        kids = [node(i + 1, depth - 1)] if depth > 1 else []
        return {"species": {"name": f"n{i}"}, "evolves_to": kids}

    body = json.dumps({"id": 9, "chain": node(0, 7)})
    nodes = docs.chain_nodes(snap.current_bodies(fetch_rows(spark, [("c", T, 200, body, None)])))
    got = sorted((r["level"], r["species"], r["parent"]) for r in nodes.collect())
    assert got == [(i, f"n{i}", None if i == 0 else f"n{i - 1}") for i in range(7)]


def test_link_names_must_be_strings(spark):
    # Invented document whose species and first type name arrive as numbers.
    body = json.dumps({"name": "a", "species": {"name": 5, "url": "s"},
                       "types": [{"slot": 1, "type": {"name": 7, "url": "t"}},
                                 {"slot": 2, "type": {"name": "y", "url": 8}}]})
    ents = docs.decode_entities(snap.current_bodies(fetch_rows(spark, [("u", T, 200, body, None)])))
    r = ents.first()
    assert (r["species_name"], r["species_url"]) == (None, "s")
    assert (r["type_1"], r["url_type_1"], r["type_2"], r["url_type_2"]) == (None, "t", "y", None)
    assert [(t["type"]["name"], t["type"]["url"]) for t in r["types"]] == [(None, "t"), ("y", None)]
