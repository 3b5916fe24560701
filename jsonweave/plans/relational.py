"""The crawled documents as linked tables, and a check of the references between them.

Each entity document is one row, so what lies inside it is made distinct within the row; only
what several documents share is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jsonweave.functions.json import strict_string
from jsonweave.operators.nested import empty_if_null

# Columns of each table that name a row of another one.
REFERENCES = {
    "creature": {}, "species": {}, "move": {}, "type": {},
    "creature_type": {"creature_url": "creature", "type_url": "type"},
    "creature_move": {"creature_url": "creature", "move_url": "move"},
    "evolution": {"parent_url": "species", "child_url": "species"},
    "type_damage": {"type_url": "type", "target_url": "type"},
    "type_member": {"type_url": "type", "creature_url": "creature"},
}


def page_of(url: Column | str) -> Column:
    """A type's url without the part that selects a page of its members."""
    return F.substring_index(url, "?", 1)


def named(links: DataFrame) -> DataFrame:
    """One row per url, with the smallest name that it is given."""
    return links.where("url is not null").groupBy("url").agg(F.min("name").alias("name"))


def relational_tables(entities: DataFrame, nodes: DataFrame, type_pages: DataFrame) -> dict[str, DataFrame]:
    """The tables by name, each of distinct rows; rows with a null url are left out.

    ``entities`` are decoded entity documents, ``nodes`` tree nodes with species given by url,
    and ``type_pages`` current type bodies.
    """
    slots = F.transform(empty_if_null(F.col("types")), lambda t: F.struct(t["slot"].alias("slot"), page_of(t["type"]["url"]).alias("type_url")))
    lessons = F.flatten(F.transform(empty_if_null(F.col("moves")), lambda m: F.transform(
        empty_if_null(m["version_group_details"]), lambda d: F.struct(
            m["move"]["url"].alias("move_url"), d["move_learn_method"]["url"].alias("method_url"),
            d["version_group"]["url"].alias("version_group_url"), d["level_learned_at"].alias("level_learned_at")))))
    link = "struct<name: string, url: string>"
    types = type_pages.select(page_of("url").alias("type_url"), F.from_json(
        "body", f"name variant, damage_relations map<string, array<{link}>>, creature array<struct<creature: {link}>>").alias("d"))
    damage = types.select("type_url", F.explode("d.damage_relations").alias("relation", "targets")).select(
        "type_url", "relation", F.explode("targets.url").alias("target_url")).withColumn("target_url", page_of("target_url"))
    tables = {
        "creature": entities.select("url", "name", "is_default", "base_experience", "height", "weight", "species_url"),
        "species": named(entities.select(F.col("species_url").alias("url"), F.col("species_name").alias("name"))),
        "move": named(entities.select(F.explode("moves.move").alias("move")).select("move.name", "move.url")),
        "type": named(types.select(F.col("type_url").alias("url"), strict_string("d.name").alias("name"))),
        "creature_type": entities.select(F.col("url").alias("creature_url"), F.explode(F.array_distinct(slots)).alias("t")).select("creature_url", "t.*"),
        "creature_move": entities.select(F.col("url").alias("creature_url"), F.explode(F.array_distinct(lessons)).alias("l")).select("creature_url", "l.*"),
        "evolution": nodes.where("level > 0").select(F.col("parent").alias("parent_url"), F.col("species").alias("child_url")).distinct(),
        "type_damage": damage.distinct(),
        "type_member": types.select("type_url", F.explode("d.creature.creature.url").alias("creature_url")).distinct(),
    }
    keys = {name: [c for c in table.columns if c.endswith("url") and (name, c) != ("creature", "species_url")] for name, table in tables.items()}
    return {name: table.dropna(subset=keys[name]) for name, table in tables.items()}


def reference_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: table_name, rows, and orphans, the rows that name something which its table lacks."""
    out = None
    for name, references in REFERENCES.items():
        rows, known = tables[name], F.lit(True)
        for column, target in references.items():
            found = tables[target].select(F.col("url").alias(column), F.lit(True).alias(f"has_{column}"))
            rows = rows.join(found, column, "left")
            known &= F.col(f"has_{column}").isNotNull()
        counted = rows.agg(F.lit(name).alias("table_name"), F.count("*").alias("rows"), F.count_if(~known).alias("orphans"))
        out = counted if out is None else out.unionByName(counted)
    return out.select("table_name", "rows", "orphans")
