"""Types assembled from member pages, populations and double-damage scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonweave.operators.joins import bounded_broadcast
from jsonweave.operators.latest import best_per_key
from jsonweave.plans.documents import defaults

# Types are a small, fixed vocabulary; tables keyed by type are broadcast up to this size.
MAX_TYPES = 100_000


def type_documents(pages: DataFrame) -> DataFrame:
    """One row per type name: type_id and double_damage_to from its latest page (ties to the
    smallest url), members = distinct member urls over all its pages, pages = page urls."""
    named = pages.where(F.col("type_name").isNotNull())
    latest = best_per_key(
        named,
        ["type_name"],
        [-F.unix_micros("fetched_at"), F.col("url")],
        payload=["type_id", "double_damage_to"],
        aggs=[F.count(F.lit(1)).alias("pages")],
        smallest=True,
    )
    members = (
        named.select("type_name", F.explode("members.url").alias("member_url"))
        .where(F.col("member_url").isNotNull())
        .distinct()
        .groupBy("type_name")
        .agg(F.count(F.lit(1)).alias("members"))
    )
    return latest.join(members, "type_name", "left").select(
        "type_name",
        "type_id",
        "double_damage_to",
        F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
        F.col("pages").cast("bigint").alias("pages"),
    )


def type_members(pages: DataFrame) -> DataFrame:
    """Member links of every type over all its pages: type_name, member_url, member_name,
    slot; one row per (type_name, member_url), as its latest page gives it (ties: the
    smallest page url, then the first element)."""
    elements = (
        pages.where(F.col("type_name").isNotNull())
        .select("type_name", "url", "fetched_at", F.posexplode("members").alias("position", "m"))
        .where(F.col("m.url").isNotNull())
        .select("type_name", F.col("m.url").alias("member_url"), "url", "fetched_at", "position",
                F.col("m.name").alias("member_name"), F.col("m.slot").alias("slot"))
    )
    return best_per_key(
        elements, ["type_name", "member_url"], [-F.unix_micros("fetched_at"), F.col("url"), F.col("position")],
        payload=["member_name", "slot"], smallest=True,
    ).select("type_name", "member_url", "member_name", "slot")


def double_damage_edges(types: DataFrame) -> DataFrame:
    """The directed relation type_name -> target, one row per element of each type's list
    with its zero-based position."""
    return types.select("type_name", F.posexplode("double_damage_to").alias("position", "target"))


def slot_types(entities: DataFrame, distinct: bool = False) -> DataFrame:
    """The entity rows once per non-null slot type, as ``type_name``."""
    arr = F.array_compact(F.array("type_1", "type_2"))
    if distinct:
        arr = F.array_distinct(arr)
    return entities.withColumn("type_name", F.explode(arr))


def type_population(entities: DataFrame) -> DataFrame:
    """Default forms per type, pooled over both slots: type_name, population."""
    return (
        slot_types(defaults(entities).select("type_1", "type_2"))
        .groupBy("type_name")
        .agg(F.count(F.lit(1)).cast("bigint").alias("population"))
    )


def advantage_weights(entities: DataFrame, types: DataFrame) -> DataFrame:
    """For each type, the summed population of every name in its double_damage_to list."""
    pop = type_population(entities)
    targets = types.select("type_name", F.explode("double_damage_to").alias("target"))
    return (
        targets.join(pop.withColumnRenamed("type_name", "target"), "target", "left")
        .groupBy("type_name")
        .agg(F.coalesce(F.sum("population"), F.lit(0)).cast("bigint").alias("weight"))
    )


def type_advantage_scores(entities: DataFrame, types: DataFrame) -> DataFrame:
    """Per default form: the sum over its two slots of its slot type's weight.

    The weight table has one row per type, so it is broadcast (size checked) and joined
    once per slot; the entity rows are never shuffled.
    """
    w = bounded_broadcast(advantage_weights(entities, types), MAX_TYPES)
    w1 = w.select(F.col("type_name").alias("_t1"), F.col("weight").alias("_w1"))
    w2 = w.select(F.col("type_name").alias("_t2"), F.col("weight").alias("_w2"))
    ent = defaults(entities).select("url", "name", "type_1", "type_2")
    return (
        ent.join(w1, ent["type_1"] == w1["_t1"], "left")
        .join(w2, ent["type_2"] == w2["_t2"], "left")
        .select(
            "url",
            F.col("name").alias("creature"),
            (F.coalesce("_w1", F.lit(0)) + F.coalesce("_w2", F.lit(0))).cast("bigint").alias("value"),
        )
    )


def type_advantage_top(scores: DataFrame, k: int = 7) -> DataFrame:
    """The k widest advantages, ties by creature then url."""
    return scores.orderBy(F.desc("value"), "creature", "url").limit(k).select("creature", "value")
