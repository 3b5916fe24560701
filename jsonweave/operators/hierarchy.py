"""Trees held in documents: branch tests, edge lists and walks to any depth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from jsonweave.operators.nested import empty_if_null


def branches_near_root(root: Column) -> Column:
    """True when the root, or the root's first child, has more than one child."""
    kids = empty_if_null(root["evolves_to"])
    first_kids = F.coalesce(F.size(F.get(kids, 0)["evolves_to"]), F.lit(0))
    return (F.size(kids) > 1) | (first_kids > 1)


def three_level_edges(root: Column, pairing: str = "chain") -> Column:
    """Edges of the first three tree levels as an array of (pre_evo, evolve) structs.

    Every root-child pair is an edge. With ``pairing='parent'`` each child is paired with its
    own children; with ``pairing='chain'`` each child is paired with every grandchild of the
    whole tree, whatever its parent.
    """
    if pairing not in ("chain", "parent"):
        raise ValueError("pairing must be 'chain' or 'parent'")

    def edge(a: Column, b: Column) -> Column:
        return F.struct(a.alias("pre_evo"), b.alias("evolve"))

    kids = empty_if_null(root["evolves_to"])
    top = F.transform(kids, lambda c: edge(root["species"]["name"], c["species"]["name"]))
    if pairing == "parent":
        lower = F.flatten(
            F.transform(
                kids,
                lambda c: F.transform(
                    empty_if_null(c["evolves_to"]),
                    lambda g: edge(c["species"]["name"], g["species"]["name"]),
                ),
            )
        )
    else:
        grandkids = F.flatten(F.transform(kids, lambda c: empty_if_null(c["evolves_to"])))
        lower = F.flatten(
            F.transform(
                kids,
                lambda c: F.transform(
                    grandkids, lambda g: edge(c["species"]["name"], g["species"]["name"])
                ),
            )
        )
    return F.concat(top, lower)


def walk_tree(
    roots: DataFrame,
    keys: Sequence[str],
    node: str,
    node_schema: StructType,
    label: Column,
) -> DataFrame:
    """Every node of every tree at any depth, visited level by level.

    ``roots`` has the key columns and a struct column ``node`` whose ``evolves_to`` children
    are JSON text; each level parses its children with ``node_schema``. ``label`` computes a
    node's name, of any type, from the parsed struct (bound to the column ``_n``). Each level is checkpointed
    to cut lineage, and the walk stops at the first empty level, so depth is unbounded.

    Output: keys, name, root, parent, level, ancestors (names from the root down, excluded).
    """
    current = roots.where(F.col(node).isNotNull()).select(
        *keys,
        F.col(node).alias("_n"),
    )
    kind = current.select(label.alias("_name")).schema["_name"].dataType
    current = current.select(
        *keys,
        label.alias("name"),
        label.alias("root"),
        F.lit(None).cast(kind).alias("parent"),
        F.lit(0).alias("level"),
        F.array().cast(ArrayType(kind)).alias("ancestors"),
        F.col("_n.evolves_to").alias("_kids"),
    )
    current = current.checkpoint(eager=True)
    levels = [current]
    while True:
        nxt = (
            current.select(
                *keys,
                "root",
                F.col("name").alias("parent"),
                (F.col("level") + 1).alias("level"),
                F.concat("ancestors", F.array("name")).alias("ancestors"),
                F.explode("_kids").alias("_text"),
            )
            .where(F.col("_text").isNotNull())
            .select(
                *keys, "root", "parent", "level", "ancestors",
                F.from_json("_text", node_schema).alias("_n"),
            )
            .select(
                *keys,
                label.alias("name"),
                "root",
                "parent",
                "level",
                "ancestors",
                F.col("_n.evolves_to").alias("_kids"),
            )
            .checkpoint(eager=True)
        )
        if nxt.isEmpty():
            break
        levels.append(nxt)
        current = nxt
    out = levels[0]
    for lvl in levels[1:]:
        out = out.unionByName(lvl)
    return out.drop("_kids")


def ancestor_pairs(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every (ancestor, descendant, distance) pair along each node's own root path."""
    return nodes.select(
        *keys,
        F.posexplode("ancestors").alias("_pos", "ancestor"),
        F.col("name").alias("descendant"),
        "level",
    ).select(
        *keys, "ancestor", "descendant", (F.col("level") - F.col("_pos")).alias("distance")
    )
