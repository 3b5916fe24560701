"""Type matchups between all default forms, and teams that win most of them.

Entities with the same set of types fare alike, so sets are compared, not entities, each with
the number of its entities. Two sets are compared only where a damage relation joins them; all
others draw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jsonweave.functions.json import strict_string
from jsonweave.operators.joins import bounded_broadcast
from jsonweave.operators.latest import best_per_key
from jsonweave.plans.documents import defaults
from jsonweave.session import materialize

# What each list of a type's damage relations does to its hits.
FACTORS = {"double_damage_to": 2.0, "half_damage_to": 0.5, "no_damage_to": 0.0}
MAX_TYPE_SETS = 1_000_000


def damage_factors(current: DataFrame) -> DataFrame:
    """type_name, target, factor: how hard a type hits another; pairs that are not named have factor 1.

    A type's relations come from its latest current page, ties to the smallest url. A target
    in several lists takes all their factors, but each list only once.
    """
    lists = ", ".join(f"{name}: array<struct<name: string>>" for name in FACTORS)
    pages = current.select("url", "fetched_at", F.from_json("body", f"name variant, damage_relations struct<{lists}>").alias("d")).select(
        "url", "fetched_at", strict_string("d.name").alias("type_name"), F.col("d.damage_relations").alias("relations"))
    latest = best_per_key(pages.where("type_name is not null"), ["type_name"], [-F.unix_micros("fetched_at"), F.col("url")],
                          payload=["relations"], smallest=True)

    def targets_of(name: str, factor: float) -> Column:
        names = F.array_distinct(F.coalesce(F.col(f"relations.{name}.name"), F.array().cast("array<string>")))
        return F.transform(names, lambda t: F.struct(t.alias("target"), F.lit(factor).alias("factor")))

    targets = F.flatten(F.array(*(targets_of(name, factor) for name, factor in FACTORS.items())))
    return latest.select("type_name", F.explode(targets).alias("t")).where("t.target is not null").groupBy(
        "type_name", F.col("t.target").alias("target")).agg(F.product("t.factor").alias("factor"))


def type_set() -> Column:
    return F.array_sort(F.array_distinct(F.array_compact(F.array("type_1", "type_2"))))


def hits(sets: DataFrame, factors: DataFrame) -> DataFrame:
    """How hard each type set hits another, for all pairs that a relation joins: a, b, hit.

    A set hits with its best type; that type's factors for all types of the other set multiply.
    """
    types = sets.select("types", F.explode("types").alias("type"))
    joined = (types.withColumnsRenamed({"types": "a", "type": "type_name"}).join(factors, "type_name")
              .join(types.withColumnsRenamed({"types": "b", "type": "target"}), "target"))
    by_type = joined.groupBy("a", "b", "type_name").agg(F.product("factor").alias("factor"))
    # A type without a relation to the other set hits with factor 1.
    neutral = F.when(F.count("*") < F.size(F.first("a")), 1.0).otherwise(0.0)
    return by_type.groupBy("a", "b").agg(F.greatest(F.max("factor"), neutral).alias("hit"))


def set_matchups(entities: DataFrame, factors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The type sets of default forms with their ``size``, and all pairs (a, b) of which ``a`` wins."""
    sets = materialize(defaults(entities).groupBy(type_set().alias("types")).agg(F.count("*").alias("size")))
    hit = materialize(hits(sets, factors))
    back = hit.select(F.col("a").alias("b"), F.col("b").alias("a"), F.col("hit").alias("back"))
    both = hit.join(back, ["a", "b"], "full").select("a", "b", F.coalesce("hit", F.lit(1.0)).alias("hit"), F.coalesce("back", F.lit(1.0)).alias("back"))
    return sets, materialize(both.where("hit > back").select("a", "b"))


def matchup_records(entities: DataFrame, factors: DataFrame) -> DataFrame:
    """Wins, draws and losses of each default form against all others: url, creature, wins, draws, losses.

    A default form wins against another when it hits harder than it is hit. Forms without
    types hit, and are hit, with factor 1.
    """
    sets, won = set_matchups(entities, factors)
    size = sets.select(F.col("types").alias("other"), "size")

    def total(of: str, other: str, name: str) -> DataFrame:
        rows = won.select(F.col(of).alias("types"), F.col(other).alias("other")).join(size, "other")
        return rows.groupBy("types").agg(F.sum("size").alias(name))

    records = sets.select("types").join(total("a", "b", "wins"), "types", "left").join(total("b", "a", "losses"), "types", "left")
    records = records.select("types", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("wins", "losses")),
                             (sets.select(F.sum("size")).scalar() - 1).alias("others"))
    forms = defaults(entities).select("url", F.col("name").alias("creature"), type_set().alias("types"))
    return forms.join(bounded_broadcast(records, MAX_TYPE_SETS), "types").select(
        "url", "creature", "wins", (F.col("others") - F.col("wins") - F.col("losses")).alias("draws"), "losses")


def best_team(entities: DataFrame, factors: DataFrame, size: int = 6) -> DataFrame:
    """A team picked one by one, each pick beating the most default forms that no earlier one beats.

    Ties go to the smallest name, null last, then the smallest url. Returns pick, url,
    creature, added (how many it beats that no earlier pick does) and covered; fewer than ``size`` picks if
    nobody adds any.
    """
    sets, won = set_matchups(entities, factors)
    first = F.min(F.struct(F.col("name").isNull().alias("unnamed"), "name", "url"))
    members = materialize(defaults(entities).groupBy(type_set().alias("a")).agg(first.alias("member")))
    left = won.join(sets.withColumnRenamed("types", "b"), "b")
    picks, covered = [], 0
    while len(picks) < size:
        gains = left.groupBy("a").agg(F.sum("size").alias("added")).join(members, "a")
        best = gains.orderBy(F.desc("added"), "member").first()
        if best is None:
            break
        covered += best["added"]
        picks.append((len(picks) + 1, best["member"]["url"], best["member"]["name"], best["added"], covered))
        beaten = won.where(F.col("a") == F.lit(best["a"])).select("b")
        left = materialize(left.join(beaten, "b", "left_anti"))
    return entities.sparkSession.createDataFrame(picks, "pick int, url string, creature string, added bigint, covered bigint")
