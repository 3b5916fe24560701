"""The questions asked of the decoded crawl: tallest, branching, best in type, level-up
moves, largest stat gains along evolution edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonweave.operators.hierarchy import three_level_edges
from jsonweave.operators.nested import greatest_and_name, learned_by
from jsonweave.operators.ranking import rows_at_max
from jsonweave.plans.documents import defaults
from jsonweave.schemas import STAT_NAMES
from jsonweave.session import materialize


def tallest_entities(entities: DataFrame) -> DataFrame:
    """Every entity, default form or not, at the maximum height; ties kept."""
    return rows_at_max(entities, "height").select(
        "name", F.col("height").alias("creature_height")
    )


def branching_chain_count(chains: DataFrame) -> DataFrame:
    """Chains whose root, or whose root's first child, has more than one child."""
    return chains.agg(F.count(F.when(F.col("branching"), 1)).cast("bigint").alias("answer"))


def best_experience_in_type(
    members: DataFrame, entities: DataFrame, type_name: str = "dusk"
) -> DataFrame:
    """Default-form members of one type at their highest base experience; ties kept.

    The default-form filter comes before the maximum. The joined rows, a single type's
    members, are written once so that the maximum and the filter read them, not the bodies.
    """
    mem = members.where(F.col("type_name") == type_name).select("member_url")
    joined = materialize(
        defaults(entities).join(mem, F.col("url") == F.col("member_url"), "inner")
        .select("name", "base_experience")
    )
    return rows_at_max(joined, "base_experience").select(
        F.col("name").alias("creature"), "base_experience"
    )


def level_up_move_lists(entities: DataFrame, method: str = "level-up") -> DataFrame:
    """Default forms with their attack stat and one move name per level-up detail."""
    return defaults(entities).select(
        "url",
        "name",
        "is_default",
        F.col("attack").alias("stat_attack"),
        learned_by(F.col("moves"), method).alias("lvl_method_moves"),
    )


def move_occurrences(lists: DataFrame) -> DataFrame:
    """Per (move, url): how often the url's list names the move."""
    return (
        lists.select("url", F.explode("lvl_method_moves").alias("move"))
        .where(F.col("move").isNotNull())
        .groupBy("move", "url")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def level_up_move_frequency(lists: DataFrame) -> DataFrame:
    """Each move's occurrences over all lists (learned) and the urls naming it (learners)."""
    return move_occurrences(lists).groupBy("move").agg(
        F.sum("n").cast("bigint").alias("learned"),
        F.count(F.lit(1)).cast("bigint").alias("learners"),
    )


def most_learned_level_up_move(lists: DataFrame) -> DataFrame:
    """The move named most often, ties to the smallest name; no row when there is none."""
    counts = (
        lists.select(F.explode("lvl_method_moves").alias("move"))
        .where(F.col("move").isNotNull())
        .groupBy("move")
        .agg(F.count(F.lit(1)).cast("bigint").alias("learned"))
    )
    return counts.orderBy(F.desc("learned"), "move").limit(1)


def chain_edges(chains: DataFrame, pairing: str = "chain") -> DataFrame:
    """Edges over the first three levels of each chain: id, pre_evo, evolve."""
    return chains.select("id", F.explode(three_level_edges(F.col("tree"), pairing)).alias("e")).select(
        "id", "e.pre_evo", "e.evolve"
    )


def edge_stat_deltas(chains: DataFrame, entities: DataFrame, pairing: str = "chain") -> DataFrame:
    """Child minus parent for the six stats, over edges between default forms.

    A chain whose root names no entity gives no edges; each edge end is matched by exact
    name to default forms, and several matches multiply rows.
    """
    names = entities.where(F.col("name").isNotNull()).select(F.col("name").alias("_root"))
    kept = chains.join(names, chains["root"] == names["_root"], "left_semi")
    edges = chain_edges(kept, pairing)
    stats = defaults(entities).where(F.col("name").isNotNull()).select("name", *STAT_NAMES)
    parent = stats.select(F.col("name").alias("_p"), *[F.col(s).alias(f"_p_{s}") for s in STAT_NAMES])
    child = stats.select(F.col("name").alias("_c"), *[F.col(s).alias(f"_c_{s}") for s in STAT_NAMES])
    return (
        edges.join(parent, edges["pre_evo"] == parent["_p"])
        .join(child, edges["evolve"] == child["_c"])
        .select(
            "id",
            "pre_evo",
            "evolve",
            *[(F.col(f"_c_{s}") - F.col(f"_p_{s}")).alias(s) for s in STAT_NAMES],
        )
    )


def largest_stat_gain_all(deltas: DataFrame) -> DataFrame:
    """Per edge: the greatest delta and the first stat, in stat order, that has it."""
    value, name = greatest_and_name(STAT_NAMES)
    return deltas.select("pre_evo", "evolve", name.alias("stats"), value.alias("value"))


def largest_stat_gain_top(scored: DataFrame, k: int = 7) -> DataFrame:
    """The k largest gains, nulls last, ties by pre_evo, evolve and stats."""
    return scored.orderBy(
        F.col("value").desc_nulls_last(), "pre_evo", "evolve", "stats"
    ).limit(k)
