"""What evolution trees tell about entities: inherited moves, and which entity a species is."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jsonweave.operators.hierarchy import ancestor_pairs
from jsonweave.plans.documents import defaults
from jsonweave.session import materialize


def inherited_movepools(entities: DataFrame, nodes: DataFrame) -> DataFrame:
    """Every move that a default form learns itself or that an earlier stage of its evolution learns.

    Returns url, creature, move and steps_back, the fewest steps back in the trees to a stage that
    learns it: 0 for the entity itself. Stages are matched by exact name, and learn what all default forms
    of that name learn. Moves are gathered per name, so entities of one name share the work.
    """
    own = materialize(defaults(entities).select(
        "url", "name", F.array_distinct(F.array_compact(F.coalesce("moves.move.name", F.array().cast("array<string>")))).alias("moves")))
    learned = own.where("name is not null").select("name", F.explode("moves").alias("move")).distinct()
    stages = ancestor_pairs(nodes.withColumnRenamed("species", "name"), ["url"]).groupBy("descendant", "ancestor").agg(F.min("distance").alias("steps"))
    inherited = stages.join(learned.withColumnRenamed("name", "ancestor"), "ancestor").groupBy(F.col("descendant").alias("name"), "move").agg(
        F.min("steps").alias("steps_back"))
    rows = own.select("url", "name", F.explode("moves").alias("move"), F.lit(0).alias("steps_back"))
    rows = rows.unionByName(own.select("url", "name").join(inherited, "name").select("url", "name", "move", "steps_back"))
    return rows.groupBy("url", F.col("name").alias("creature"), "move").agg(F.min("steps_back").cast("int").alias("steps_back"))


def moves_before_evolving(moves: DataFrame, nodes: DataFrame) -> DataFrame:
    """Moves that a default form learns by level-up sooner than its evolved form, which may never learn them.

    ``moves`` holds the learn details of default forms. Forms are compared within a version group in
    which both learn by level-up; their names must equal those of a tree's parent and child. Returns url,
    evolved_url, version_group, move, creature, evolved, and the lowest level of each form, null for an evolved
    form that doesn't learn the move. A form's levels travel as one map for each version group.
    """
    levels = moves.where("method = 'level-up' and move is not null and level is not null and version_group is not null").groupBy(
        "url", "name", "version_group", "move").agg(F.min("level").alias("level"))
    learned = materialize(levels.groupBy("url", "name", "version_group").agg(
        F.map_from_entries(F.collect_list(F.struct("move", "level"))).alias("levels")))
    steps = nodes.where("parent is not null and species is not null").select(
        F.col("parent").alias("creature"), F.col("species").alias("evolved")).distinct()
    later = learned.select(F.col("url").alias("evolved_url"), F.col("name").alias("evolved"), "version_group", F.col("levels").alias("later"))
    both = learned.withColumnRenamed("name", "creature").join(steps, "creature").join(later, ["evolved", "version_group"])
    rows = both.select("url", "evolved_url", "version_group", "creature", "evolved", "later", F.explode("levels").alias("move", "level"))
    return rows.withColumn("evolved_level", F.try_element_at("later", "move")).where("evolved_level is null or evolved_level > level").select(
        "url", "evolved_url", "version_group", "move", "creature", "evolved", "level", "evolved_level")


def folded(name: Column) -> Column:
    """A name in composed Unicode form, without outer white space and in lower case."""
    @F.pandas_udf("string")
    def fold(names: pd.Series) -> pd.Series:
        return names.map(lambda n: None if n is None else unicodedata.normalize("NFC", n).strip().lower())

    return fold(name)


def species_crosswalk(links: DataFrame, entities: DataFrame) -> DataFrame:
    """The entity that each species link (name, url) of the evolution trees means.

    Rules are tried in turn, each only on the species that earlier ones left over: 'name', an
    entity of exactly that name; 'folded', one whose name is the same but for case, outer white space
    and Unicode form; 'species_url', a default form that links to the same species. Returns species, species_url,
    matched_by ('none' if no rule applies), entity_url and candidates, the number of entities
    that meet the rule. Of several, the smallest url of a default form stands, else the smallest.
    """
    entities = materialize(entities)
    default = F.coalesce("is_default", F.lit(False))
    rules = {
        "name": (F.col("species"), F.col("name")),
        "folded": (folded(F.col("species")), folded(F.col("name"))),
        "species_url": (F.col("species_url"), F.when(default, F.col("species_url"))),
    }
    rest = links.select(F.col("name").alias("species"), F.col("url").alias("species_url")).distinct()
    out = None
    for rule, (of_species, of_entity) in rules.items():
        found = entities.select(of_entity.alias("key"), "url", default.alias("default")).where("key is not null").groupBy("key").agg(
            F.count("*").alias("candidates"), F.coalesce(F.min(F.when(F.col("default"), F.col("url"))), F.min("url")).alias("entity_url"))
        tried = materialize(rest.withColumn("key", of_species).join(found, "key", "left").drop("key"))
        matched = tried.where("candidates is not null").withColumn("matched_by", F.lit(rule))
        out = matched if out is None else out.unionByName(matched)
        rest = tried.where("candidates is null").select("species", "species_url")
    left = rest.withColumns({"matched_by": F.lit("none"), "entity_url": F.lit(None).cast("string"), "candidates": F.lit(0).cast("bigint")})
    return out.unionByName(left).select("species", "species_url", "matched_by", "entity_url", "candidates")
