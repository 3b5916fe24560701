"""Decoding current bodies into typed tables.

Bodies are parsed in the JVM with ``from_json``. Spark keeps only the fields a query selects,
so a job that reads two fields of an entity does not build its moves. A field of the wrong
JSON kind becomes null on its own, leaving the rest of the document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jsonweave import schemas
from jsonweave.functions.json import strict_string
from jsonweave.operators.hierarchy import branches_near_root, walk_tree
from jsonweave.operators.nested import empty_if_null

ENTITY_COLUMNS = [
    "url", "id", "name", "is_default", "base_experience", "height", "weight",
    "species_name", "type_1", "type_2", *schemas.STAT_NAMES, "n_moves",
]


# The top-level body fields each decoded entity column is read from.
ENTITY_SOURCES = {
    "id": ["id"], "name": ["name"], "is_default": ["is_default"],
    "base_experience": ["base_experience"], "height": ["height"], "weight": ["weight"],
    "species_name": ["species"], "species_url": ["species"],
    "type_1": ["types"], "type_2": ["types"], "url_type_1": ["types"], "url_type_2": ["types"],
    **{s: ["stats"] for s in schemas.STAT_NAMES},
    "n_moves": ["moves"], "stats": ["stats"], "types": ["types"], "moves": ["moves"],
    "abilities": ["abilities"],
}
ALL_ENTITY_COLUMNS = list(ENTITY_SOURCES)


def decode_entities(current: DataFrame, columns: Sequence[str] | None = None,
                    carry: Sequence[str] = ()) -> DataFrame:
    """Entity bodies as typed rows: ``url`` and the requested ``columns`` (default: all),
    and the columns of ``current`` named in ``carry``.

    The body is parsed once, with a schema holding only the fields the columns need, so a
    query reading heights never builds move lists. Types and stats are read by array
    position. Names and urls of the species and type links, like the top-level name,
    must be JSON strings; another kind gives null. Columns: the flat ``ENTITY_COLUMNS`` plus ``species_url``, ``url_type_1``,
    ``url_type_2`` and the nested ``stats``, ``types``, ``moves``, ``abilities`` arrays.
    """
    columns = list(columns or ALL_ENTITY_COLUMNS)
    fields = {f for c in columns for f in ENTITY_SOURCES[c]}
    schema = StructType([f for f in schemas.ENTITY.fields if f.name in fields])
    d = current.select("url", *carry, F.from_json("body", schema).alias("d"))
    types = F.col("d.types")
    stats = F.col("d.stats")
    exprs = {
        "id": F.col("d.id"),
        "name": strict_string("d.name"),
        "is_default": F.col("d.is_default"),
        "base_experience": F.col("d.base_experience"),
        "height": F.col("d.height"),
        "weight": F.col("d.weight"),
        "species_name": strict_string(F.col("d.species.name")),
        "species_url": strict_string(F.col("d.species.url")),
        "type_1": strict_string(F.get(types, 0)["type"]["name"]),
        "type_2": strict_string(F.get(types, 1)["type"]["name"]),
        "url_type_1": strict_string(F.get(types, 0)["type"]["url"]),
        "url_type_2": strict_string(F.get(types, 1)["type"]["url"]),
        **{n: F.get(stats, i)["base_stat"] for i, n in enumerate(schemas.STAT_NAMES)},
        "n_moves": F.size(empty_if_null(F.col("d.moves"))),
        "stats": stats,
        "types": F.transform(types, lambda t: F.struct(
            t["slot"].alias("slot"),
            F.struct(strict_string(t["type"]["name"]).alias("name"),
                     strict_string(t["type"]["url"]).alias("url")).alias("type"),
        )),
        "moves": F.col("d.moves"),
        "abilities": F.col("d.abilities"),
    }
    return d.select("url", *carry, *[exprs[c].alias(c) for c in columns if c != "url"])


def defaults(entities: DataFrame) -> DataFrame:
    """Default forms only: is_default true; false, null and mistyped values drop out."""
    return entities.where(F.col("is_default"))


def decode_chains(current: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Chain bodies read three levels deep: url, id, root, children, first_child_children,
    branching and the ``tree`` struct (root with children and grandchildren)."""
    d = current.select("url", *carry, F.from_json("body", schemas.CHAIN).alias("d"))
    kids = empty_if_null(F.col("d.chain.evolves_to"))
    return d.select(
        "url",
        *carry,
        F.col("d.id").alias("id"),
        F.col("d.chain.species.name").alias("root"),
        F.size(kids).alias("children"),
        F.size(empty_if_null(F.get(kids, 0)["evolves_to"])).alias("first_child_children"),
        F.coalesce(branches_near_root(F.col("d.chain")), F.lit(False)).alias("branching"),
        F.col("d.chain").alias("tree"),
    )


def chain_nodes(current: DataFrame, species: str = "name") -> DataFrame:
    """Every species node of every chain at any depth.

    Output: url, id, species, root, parent, level, ancestors. A species is given by its name
    or, as ``species`` asks, by its ``url``; ``*`` gives the whole link.
    """
    roots = current.select(
        "url", F.from_json("body", schemas.CHAIN_ROOT_TEXT).alias("d")
    ).select("url", F.col("d.id").alias("id"), F.col("d.chain").alias("node"))
    label = F.col("_n.species") if species == "*" else F.col(f"_n.species.{species}")
    nodes = walk_tree(roots, ["url", "id"], "node", schemas.CHAIN_NODE_TEXT, label)
    return nodes.withColumnRenamed("name", "species")


def decode_type_pages(current: DataFrame) -> DataFrame:
    """Type member pages: url, fetched_at, type_id, type_name, double_damage_to (names in
    document order) and members (slot, name, url)."""
    d = current.select("url", "fetched_at", F.from_json("body", schemas.TYPE_PAGE).alias("d"))
    return d.select(
        "url",
        "fetched_at",
        F.col("d.id").alias("type_id"),
        strict_string("d.name").alias("type_name"),
        F.transform(
            empty_if_null(F.col("d.damage_relations.double_damage_to")), lambda t: t["name"]
        ).alias("double_damage_to"),
        F.transform(
            empty_if_null(F.col("d.creature")),
            lambda m: F.struct(
                m["slot"].alias("slot"),
                m["creature"]["name"].alias("name"),
                m["creature"]["url"].alias("url"),
            ),
        ).alias("members"),
    )
