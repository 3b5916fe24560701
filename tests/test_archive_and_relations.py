"""The body archive and the relational dataset against plain readings of the landing tables."""

from __future__ import annotations

import hashlib
import json
import os

import pyarrow.parquet as pq
import pytest

from jsonweave import jobs
from jsonweave.sources.archive import distinct_bodies, restored
from tests.plain import current_bodies, tree_nodes, typed

TABLES = ("index_pages", "entity_fetches", "chain_fetches", "type_fetches")


@pytest.fixture(params=["sf0.001", "odd"])
def base(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder


def test_body_archive(spark, base, workdir):
    bodies = {}
    for table in TABLES:
        for r in pq.read_table(f"{base}/{table}.parquet").to_pylist():
            if r["body"] is not None:
                bodies.setdefault(r["body"], []).append((r["fetched_at"].replace(tzinfo=None), table, r.get("page_url", r.get("url"))))
    expected = {(hashlib.sha256(b.encode()).hexdigest(), len(b.encode()), len(u), len({x[1:] for x in u}), min(u)[0], max(u)[0])
                for b, u in bodies.items()}
    assert {tuple(r) for r in jobs.body_archive(spark, base, f"{workdir}/archive").collect()} == expected
    for table in TABLES:
        landed, back = spark.read.parquet(f"{base}/{table}.parquet"), restored(spark, f"{workdir}/archive", table)
        assert back.columns == landed.columns and back.count() == landed.count()
        assert back.exceptAll(landed).isEmpty() and landed.exceptAll(back).isEmpty()


def test_bodies_are_dealt_out_before_they_are_sorted(spark, base, capsys):
    found = distinct_bodies(spark.read.parquet(f"{base}/{table}.parquet") for table in TABLES)
    found.explain()
    after, before = capsys.readouterr().out.rsplit("Exchange", 1)
    assert "Sort" in after and "Sort" not in before and "Aggregate" not in before


def plain_tables(base):
    out = {name: set() for name in ("creature", "species", "move", "type", "creature_type", "creature_move", "evolution", "type_damage", "type_member")}
    cut = lambda url: url and url.split("?")[0]
    for url, body in current_bodies(base, "entity").items():
        d = json.loads(body)
        out["creature"].add((url,))
        out["species"].add(((d.get("species") or {}).get("url"),))
        for t in d.get("types") or []:
            out["creature_type"].add((url, ("", typed(t.get("slot"), int)), cut((t.get("type") or {}).get("url"))))
        for m in d.get("moves") or []:
            move = (m.get("move") or {}).get("url")
            out["move"].add((move,))
            for v in m.get("version_group_details") or []:
                out["creature_move"].add((url, move, (v.get("move_learn_method") or {}).get("url"), (v.get("version_group") or {}).get("url"),
                                          ("", typed(v.get("level_learned_at"), int))))
    for body in current_bodies(base, "chain").values():
        for species, above in tree_nodes(json.loads(body).get("chain") or {}):
            if above:
                out["evolution"].add((above[-1].get("url"), species.get("url")))
    for url, body in current_bodies(base, "type").items():
        d = json.loads(body)
        out["type"].add((cut(url),))
        out["type_damage"] |= {(cut(url), key, cut(t.get("url"))) for key, ts in (d.get("damage_relations") or {}).items() for t in ts or []}
        out["type_member"] |= {(cut(url), (m.get("creature") or {}).get("url")) for m in d.get("creature") or []}
    return {name: {r for r in rows if None not in r} for name, rows in out.items()}


def test_relational_dataset(spark, base, workdir):
    tables = plain_tables(base)
    has = lambda name, url: (url,) in tables[name]
    lacks = {"creature_type": lambda r: not has("type", r[2]), "type_damage": lambda r: not has("type", r[2]),
             "evolution": lambda r: not (has("species", r[0]) and has("species", r[1])), "type_member": lambda r: not has("creature", r[1])}
    expected = {(name, len(rows), sum(map(lacks.get(name, lambda r: False), rows))) for name, rows in tables.items()}
    assert {tuple(r) for r in jobs.relational_dataset(spark, base, f"{workdir}/tables").collect()} == expected
    written = spark.read.parquet(f"{workdir}/tables/creature_type").select("creature_url", "slot", "type_url").collect()
    assert {(r[0], ("", r[1]), r[2]) for r in written} == tables["creature_type"]


def test_relations_without_documents(spark, workdir):
    for table in TABLES:
        spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", f"{table}.parquet")).limit(0).write.parquet(f"{workdir}/{table}.parquet")
    assert {tuple(r)[1:] for r in jobs.relational_dataset(spark, workdir).collect()} == {(0, 0)}
    assert jobs.body_archive(spark, workdir).collect() == []
    assert jobs.inferred_schema_ingest(spark, workdir).collect() == []
