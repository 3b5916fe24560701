"""A small invented crawl, small enough to check every answer by hand.

All names, numbers and URLs here are made up for the tests.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

STAT_KEYS = ["hp", "attack", "defense", "special-attack", "special-defense", "speed"]

# name, is_default, height, base_experience, types, stats
ENTITIES = [
    ("ash", True, 5, 60, ["fire"], [40, 50, 40, 60, 50, 65]),
    ("blaze", True, 10, 140, ["fire"], [60, 70, 60, 80, 65, 80]),
    ("cinder", True, 30, 240, ["fire", "grass"], [80, 110, 80, 100, 85, 100]),
    ("drip", True, 3, 50, ["water"], [30, 30, 30, 30, 30, 30]),
    ("eddy", True, 8, 120, ["water"], [40, 40, 65, 40, 40, 40]),
    ("frost", True, 12, 200, ["water", "ice"], [50, 50, 70, 90, 50, 50]),
    ("geyser", True, 9, 120, ["water"], [35, 35, 35, 35, 35, 60]),
    ("hail", True, 14, 200, ["ice"], [45, 45, 45, 45, 80, 70]),
    ("ivy", True, 4, 55, ["grass"], [50, 50, 50, 50, 50, 50]),
    ("juniper", True, 7, 110, ["grass"], [45, 48, 45, 45, 45, 45]),
    ("kelp", True, 11, 180, ["grass", "water"], [70, 60, 60, 60, 60, 60]),
    ("lichen", False, 30, 300, ["grass", "ice"], [99, 99, 99, 99, 99, 99]),
    ("moss", True, 2, None, ["ice"], [20, 20, 20, 20, 20, 20]),
    ("nomad-plain", True, 6, 70, ["normal"], [10, 10, 10, 10, 10, 10]),
    ("oak", True, 9, 130, ["normal"], [20, 20, 20, 20, 20, 20]),
    ("pine", True, 15, 210, ["normal"], [120, 120, 120, 120, 120, 120]),
    ("quartz", True, 1, 40, ["normal"], [10, 10, 10, 10, 10, 10]),
    ("rock", True, 2, 80, ["normal"], [10, 10, 22, 10, 10, 10]),
]

# move learn details per entity: move name -> methods, one per version detail
MOVES = {
    "ash": [("tackle", ["level-up"]), ("ember", ["level-up", "level-up", "level-up"])],
    "blaze": [("tackle", ["level-up", "machine"])],
    "drip": [("tackle", ["machine"]), ("splash", ["level-up"])],
    "lichen": [("tackle", ["level-up", "level-up", "level-up"])],
}

CHAINS = {
    1: ("ash", [("blaze", ["cinder"])]),
    2: ("drip", [("eddy", ["frost"]), ("geyser", ["hail"])]),
    3: ("ivy", [("juniper", ["kelp", "lichen"])]),
    4: ("moss", []),
    5: ("nomad", [("oak", ["pine"])]),
    6: ("quartz", [("rock", [])]),
}

DOUBLE_DAMAGE = {
    "fire": ["grass", "ice", "steel"],
    "water": ["fire"],
    "grass": ["water"],
    "ice": ["grass", "fire"],
    "normal": [],
    "steel": [],
}


def link(kind: str, name: str) -> dict:
    return {"name": name, "url": f"fixture://{kind}/{name}/"}


def entity_url(name: str) -> str:
    return f"fixture://creature/{name}/"


def entity_body(i: int, row) -> str:
    name, is_default, height, exp, types, stats = row
    return json.dumps({
        "id": i + 1,
        "name": name,
        "is_default": is_default,
        "height": height,
        "weight": height * 10,
        "base_experience": exp,
        "species": link("species", name),
        "stats": [{"base_stat": v, "effort": 1 if j == 0 else 0, "stat": link("stat", STAT_KEYS[j])}
                  for j, v in enumerate(stats)],
        "types": [{"slot": s + 1, "type": link("type", t)} for s, t in enumerate(types)],
        "moves": [
            {"move": link("move", m), "version_group_details": [
                {"level_learned_at": 5 if meth == "level-up" else 0,
                 "move_learn_method": link("method", meth), "version_group": link("vg", "red")}
                for meth in methods]}
            for m, methods in MOVES.get(name, [])
        ],
    })


def chain_body(cid: int, tree) -> str:
    root, kids = tree

    def node(name, children):
        return {"species": link("species", name), "is_baby": False, "evolution_details": [],
                "evolves_to": children}

    return json.dumps({"id": cid, "baby_trigger_item": None, "chain": node(root, [
        node(k, [node(g, []) for g in grand]) for k, grand in kids
    ])})


def type_body(tid: int, name: str) -> str:
    members = [{"slot": r[4].index(name) + 1, "creature": {"name": r[0], "url": entity_url(r[0])}}
               for r in ENTITIES if name in r[4]]
    return json.dumps({"id": tid, "name": name,
                       "damage_relations": {"double_damage_to": [link("type", t) for t in DOUBLE_DAMAGE[name]]},
                       "creature": members})


def fetch_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        rows, "url string, fetched_at timestamp, status int, body string, error string"
    )


def entity_fetches(spark: SparkSession) -> DataFrame:
    import datetime as dt
    t = dt.datetime(2026, 3, 1)
    return fetch_rows(spark, [(entity_url(r[0]), t, 200, entity_body(i, r), None)
                              for i, r in enumerate(ENTITIES)])


def chain_fetches(spark: SparkSession) -> DataFrame:
    import datetime as dt
    t = dt.datetime(2026, 3, 1)
    return fetch_rows(spark, [(f"fixture://evolution-chain/{c}/", t, 200, chain_body(c, tree), None)
                              for c, tree in CHAINS.items()])


def type_fetches(spark: SparkSession) -> DataFrame:
    import datetime as dt
    t = dt.datetime(2026, 3, 1)
    return fetch_rows(spark, [(f"fixture://type/{i + 1}/?offset=0&limit=500", t, 200, type_body(i + 1, n), None)
                              for i, n in enumerate(DOUBLE_DAMAGE)])
