"""The landing tables read without Spark, for tests that answer the same question in plain Python."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow.parquet as pq

TABLES = {"entity": "entity_fetches", "chain": "chain_fetches", "type": "type_fetches"}


def fetches(base: str, kind: str) -> list[dict]:
    return pq.read_table(f"{base}/{TABLES[kind]}.parquet").to_pylist()


def is_object(body: str | None) -> bool:
    def refuse(constant: str) -> None:
        raise ValueError(constant)

    try:
        return body is not None and isinstance(json.loads(body, parse_constant=refuse), dict)
    except ValueError:
        return False


def current_of(rows: list[dict]) -> dict[str, str]:
    """The current body of each url: latest usable fetch, then greatest text."""
    best: dict[str, tuple] = {}
    for r in rows:
        if r["status"] == 200 and is_object(r["body"]):
            best[r["url"]] = max(best.get(r["url"], (r["fetched_at"], b"")), (r["fetched_at"], r["body"].encode()))
    return {url: body.decode() for url, (_, body) in best.items()}


def current_bodies(base: str, kind: str) -> dict[str, str]:
    return current_of(fetches(base, kind))


def typed(value: object, kind: type) -> object:
    """The value if it is of that JSON kind, else None."""
    return value if type(value) is kind else None


def entity(body: str) -> dict:
    """The fields of an entity that the questions use."""
    d = json.loads(body)
    types = d.get("types") or []
    names = [typed(((t or {}).get("type") or {}).get("name"), str) for t in types[:2]]
    stats = [typed((s or {}).get("base_stat"), int) for s in (d.get("stats") or [])[:6]]
    return {"name": typed(d.get("name"), str), "is_default": typed(d.get("is_default"), bool), "height": typed(d.get("height"), int),
            "species": d.get("species") or {}, "types": sorted({n for n in names if n is not None}),
            "stats": stats + [None] * (6 - len(stats)), "moves": d.get("moves") or []}


def default_entities(base: str) -> dict[str, dict]:
    found = {url: entity(body) for url, body in current_bodies(base, "entity").items()}
    return {url: e for url, e in found.items() if e["is_default"]}


def tree_nodes(node: dict, above: tuple = ()) -> Iterator[tuple[dict, tuple]]:
    """Each node's species link with those of its ancestors, from the root down."""
    species = node.get("species") or {}
    yield species, above
    for child in node.get("evolves_to") or []:
        yield from tree_nodes(child, (*above, species))
