"""Further questions over decoded entities, chains and types: per-type maxima and top-k,
move and stat summaries, link in-degrees, data-quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jsonweave.operators.hierarchy import ancestor_pairs
from jsonweave.operators.joins import bounded_broadcast
from jsonweave.operators.nested import empty_if_null, greatest_and_name, pairs_within
from jsonweave.operators.ranking import rows_at_group_max, top_k_per_group
from jsonweave.plans.documents import defaults
from jsonweave.plans.types import MAX_TYPES, double_damage_edges, slot_types
from jsonweave.schemas import STAT_NAMES

# Distinct stat totals are bounded by the stat range; their ranks are broadcast up to this.
MAX_DISTINCT_TOTALS = 1_000_000


def tallest_per_type(entities: DataFrame) -> DataFrame:
    """Per type (either slot, all forms): the entities at the type's maximum height."""
    rows = slot_types(entities.select("url", "name", "height", "type_1", "type_2"), distinct=True)
    return rows_at_group_max(rows, "type_name", "height", MAX_TYPES).select(
        "type_name", "url", "name", "height"
    )


def top_experience_per_type(entities: DataFrame, k: int = 3) -> DataFrame:
    """Per type: the k default forms with the highest base experience, ranked 1..k."""
    rows = slot_types(
        defaults(entities).where(F.col("base_experience").isNotNull()).select(
            "url", "name", "base_experience", "type_1", "type_2"
        ),
        distinct=True,
    )
    return top_k_per_group(
        rows, ["type_name"], k, [F.desc("base_experience"), F.asc("name"), F.asc("url")]
    ).select("type_name", "rank", "url", "name", "base_experience")


def moves_flat(entities: DataFrame) -> DataFrame:
    """One row per learn detail of every move: url, move_index, detail_index, name, move,
    method, level, version_group."""
    return (
        entities.select("url", "name", F.posexplode("moves").alias("move_index", "m"))
        .select(
            "url", "name", "move_index", F.col("m.move.name").alias("move"),
            F.posexplode("m.version_group_details").alias("detail_index", "d"),
        )
        .select(
            "url",
            F.col("move_index").cast("int").alias("move_index"),
            F.col("detail_index").cast("int").alias("detail_index"),
            "name",
            "move",
            F.col("d.move_learn_method.name").alias("method"),
            F.col("d.level_learned_at").alias("level"),
            F.col("d.version_group.name").alias("version_group"),
        )
    )


def move_learner_counts(entities: DataFrame) -> DataFrame:
    """Per (move, method) over default forms: learners (distinct urls) and details."""
    flat = moves_flat(defaults(entities)).where(
        F.col("move").isNotNull() & F.col("method").isNotNull()
    )
    return (
        flat.groupBy("move", "method", "url")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("move", "method")
        .agg(F.count(F.lit(1)).cast("bigint").alias("learners"),
             F.sum("n").cast("bigint").alias("details"))
    )


def level_learned_histogram(entities: DataFrame, method: str = "level-up") -> DataFrame:
    """Level-up details of default forms in bands of ten levels: details and learners."""
    flat = moves_flat(defaults(entities)).where(
        (F.col("method") == method) & F.col("level").isNotNull()
    )
    band = (F.floor(F.col("level") / 10) * 10).cast("int")
    return (
        flat.groupBy(band.alias("band"), "url")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("band")
        .agg(F.sum("n").cast("bigint").alias("details"),
             F.count(F.lit(1)).cast("bigint").alias("learners"))
    )


def version_group_level_up_counts(entities: DataFrame, method: str = "level-up") -> DataFrame:
    """Per version group, level-up learning of default forms: details, learners (distinct
    urls), moves (distinct names) and the level range."""
    flat = moves_flat(defaults(entities)).where((F.col("method") == method) & F.col("version_group").isNotNull())
    per_url = flat.groupBy("version_group", "url").agg(
        F.count(F.lit(1)).alias("n"), F.min("level").alias("lo"), F.max("level").alias("hi")
    ).groupBy("version_group").agg(
        F.sum("n").cast("bigint").alias("details"),
        F.count(F.lit(1)).cast("bigint").alias("learners"),
        F.min("lo").alias("min_level"),
        F.max("hi").alias("max_level"),
    )
    per_move = (
        flat.where(F.col("move").isNotNull())
        .select("version_group", "move").distinct()
        .groupBy("version_group").agg(F.count(F.lit(1)).cast("bigint").alias("moves"))
    )
    return per_url.join(per_move, "version_group", "left").select(
        "version_group", "details", F.coalesce("moves", F.lit(0)).cast("bigint").alias("moves"),
        "learners", "min_level", "max_level",
    )


def dual_type_pair_counts(entities: DataFrame) -> DataFrame:
    """Default forms per ordered (type_1, type_2) pair."""
    return (
        defaults(entities)
        .where(F.col("type_1").isNotNull() & F.col("type_2").isNotNull())
        .groupBy("type_1", "type_2")
        .agg(F.count(F.lit(1)).cast("bigint").alias("entities"))
    )


def type_weakness_counts(entities: DataFrame, types: DataFrame) -> DataFrame:
    """Per default form: the types that deal double damage to either of its types.

    One row per entity, with an empty list if there are none. The attackers of each type
    are one array in a table of a row per type, joined once per slot, so entity rows are
    neither expanded nor shuffled.
    """
    attackers = bounded_broadcast(
        double_damage_edges(types).where(F.col("target").isNotNull())
        .groupBy("target").agg(F.collect_set("type_name").alias("by")), MAX_TYPES)
    out = defaults(entities).select("url", F.col("name").alias("creature"), "type_1", "type_2")
    for slot in ("type_1", "type_2"):
        side = attackers.select(F.col("target").alias(f"_{slot}"), F.col("by").alias(f"by_{slot}"))
        out = out.join(side, out[slot] == side[f"_{slot}"], "left")
    names = F.array_sort(F.array_union(*(F.coalesce(f"by_{s}", F.array().cast("array<string>")) for s in ("type_1", "type_2"))))
    return out.select("url", "creature", F.size(names).alias("weak_to"), names.alias("attackers"))


def chain_depth_distribution(chain_table: DataFrame) -> DataFrame:
    """Chains per number of levels, with their species and how many branch near the root."""
    return chain_table.groupBy("levels").agg(
        F.count(F.lit(1)).cast("bigint").alias("chains"),
        F.sum("species").cast("bigint").alias("species"),
        F.count(
            F.when((F.col("children") > 1) | (F.col("first_child_children") > 1), 1)
        ).cast("bigint").alias("branching"),
    )


def species_chain_roots(nodes: DataFrame) -> DataFrame:
    return nodes.select("url", "id", "species", "root", "parent", F.col("level").cast("int"))


def unmatched_chain_species(nodes: DataFrame, entities: DataFrame) -> DataFrame:
    """Chain nodes whose species name equals no entity name (any form). An unmatched root
    (level 0) drops its whole chain from the stat-gain edges; another node drops its own edges."""
    names = entities.where(F.col("name").isNotNull()).select(F.col("name").alias("_n"))
    return nodes.join(names, nodes["species"] == names["_n"], "left_anti").select(
        "url", "id", "species", F.col("level").cast("int")
    )


def entities_without_chain(entities: DataFrame, nodes: DataFrame) -> DataFrame:
    """Default forms whose name is no species of any chain node; null names listed."""
    species = nodes.where(F.col("species").isNotNull()).select(F.col("species").alias("_s"))
    ent = defaults(entities).select("url", "name")
    return ent.join(species, ent["name"] == species["_s"], "left_anti")


def chain_descendant_closure(nodes: DataFrame) -> DataFrame:
    """Every ancestor-descendant pair along tree paths, with the number of steps."""
    return ancestor_pairs(nodes.withColumnRenamed("species", "name"), ["url", "id"]).select(
        "url", "id", "ancestor", "descendant", F.col("distance").cast("int")
    )


def link_in_degree_top(entities: DataFrame, k: int = 20) -> DataFrame:
    """The k link targets referenced by the most entity documents, over species, types,
    moves and abilities; each document counts once per target."""
    links = {
        "species": F.array("species_url"),
        "types": F.transform(empty_if_null(F.col("types")), lambda t: t["type"]["url"]),
        "moves": F.transform(empty_if_null(F.col("moves")), lambda m: m["move"]["url"]),
        "abilities": F.transform(empty_if_null(F.col("abilities")), lambda a: a["ability"]["url"]),
    }
    per_doc = entities.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(field).alias("field"),
                         F.array_distinct(F.array_compact(arr)).alias("targets"))
                for field, arr in links.items()
            ])
        ).alias("l")
    ).select("l.field", F.explode("l.targets").alias("target_url"))
    counts = per_doc.groupBy("field", "target_url").agg(
        F.count(F.lit(1)).cast("bigint").alias("sources")
    )
    return counts.orderBy(F.desc("sources"), "field", "target_url").limit(k)


def form_counts_per_species(entities: DataFrame) -> DataFrame:
    """Per species url: its smallest name, entity urls, default forms and other forms."""
    return (
        entities.where(F.col("species_url").isNotNull())
        .groupBy("species_url")
        .agg(
            F.min("species_name").alias("species_name"),
            F.count(F.lit(1)).cast("bigint").alias("total"),
            F.count(F.when(F.col("is_default"), 1)).cast("bigint").alias("defaults"),
            F.count(F.when(~F.col("is_default"), 1)).cast("bigint").alias("forms"),
        )
    )


def effort_yield_by_stat(entities: DataFrame) -> DataFrame:
    """Per stat name, over default forms: summed effort and urls yielding above zero."""
    rows = defaults(entities).select("url", F.explode("stats").alias("s")).where(
        F.col("s.stat.name").isNotNull()
    )
    return (
        rows.groupBy(F.col("s.stat.name").alias("stat"), "url")
        .agg(F.sum("s.effort").alias("e"), F.max(F.col("s.effort") > 0).alias("pos"))
        .groupBy("stat")
        .agg(F.sum("e").cast("bigint").alias("total_effort"),
             F.count(F.when(F.col("pos"), 1)).cast("bigint").alias("yielders"))
    )


def duplicate_entity_names(entities: DataFrame) -> DataFrame:
    """Names carried by two or more entity urls, exact comparison."""
    return (
        entities.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count(F.lit(1)).cast("bigint").alias("urls"), F.min("url").alias("first_url"))
        .where(F.col("urls") >= 2)
    )


def top_stat_per_entity(entities: DataFrame) -> DataFrame:
    """Per default form: its greatest base stat and the first stat name holding it."""
    value, name = greatest_and_name(STAT_NAMES)
    return defaults(entities).select(
        "url", F.col("name").alias("creature"), name.alias("stats"), value.alias("value")
    )


def stat_gain_stat_counts(scored: DataFrame) -> DataFrame:
    """Edges per stat that gains most, with the mean and greatest gain."""
    return scored.groupBy("stats").agg(
        F.count(F.lit(1)).cast("bigint").alias("edges"),
        F.avg("value").alias("avg_value"),
        F.max("value").alias("max_value"),
    )


def entity_stat_totals(entities: DataFrame) -> DataFrame:
    """Per default form: the total of its six stats and its dense rank, highest first.

    Ranks are computed over the distinct totals only, a table bounded by the stat range,
    and joined back by broadcast, so no window spans all entities.
    """
    all_null = F.lit(True)
    for s in STAT_NAMES:
        all_null = all_null & F.col(s).isNull()
    total = sum(F.coalesce(F.col(s), F.lit(0)) for s in STAT_NAMES)
    rows = defaults(entities).select(
        "url", F.col("name").alias("creature"),
        F.when(~all_null, total).cast("int").alias("total"),
    )
    ranks = (
        rows.where(F.col("total").isNotNull()).select("total").distinct()
        .withColumn("rank", F.dense_rank().over(Window.orderBy(F.desc("total"))).cast("int"))
        .withColumnRenamed("total", "_total")
    )
    ranks = bounded_broadcast(ranks, MAX_DISTINCT_TOTALS)
    return rows.join(ranks, rows["total"] == ranks["_total"], "left").select(
        "url", "creature", "total", "rank"
    )


def type_stat_averages(entities: DataFrame) -> DataFrame:
    """Per type, over default forms that have it in either slot: count and mean stats. An
    entity with the same type in both slots counts once."""
    rows = slot_types(defaults(entities), distinct=True)
    return rows.groupBy("type_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("entities"),
        *[F.avg(s).alias(f"avg_{s}") for s in STAT_NAMES],
        F.avg("base_experience").alias("avg_base_experience"),
    )


def move_cooccurrence_top(lists: DataFrame, k: int = 20) -> DataFrame:
    """The k pairs of level-up moves learned together by the most default forms.

    Pairs come from each entity's own distinct move set, a bounded row-local array, and
    are counted with a map-side combined aggregation.
    """
    sets = lists.select(F.array_sort(F.array_distinct(F.array_compact("lvl_method_moves"))).alias("s"))
    pairs = sets.select(F.explode(pairs_within(F.col("s"))).alias("p"))
    counts = pairs.groupBy(F.col("p.a").alias("move_a"), F.col("p.b").alias("move_b")).agg(
        F.count(F.lit(1)).cast("bigint").alias("entities")
    )
    return counts.orderBy(F.desc("entities"), "move_a", "move_b").limit(k)


def type_membership_mismatches(members: DataFrame, entities: DataFrame) -> DataFrame:
    """Disagreements between type member lists and entity type slots, both directions.

    ``member_only``: a type lists an entity whose current document lacks that type.
    ``entity_only``: an entity has a slot type whose members do not include it. Only
    entities with a current document are checked.
    """
    listed = members.select("type_name", F.col("member_url").alias("url"), F.lit(True).alias("_l"))
    slotted = slot_types(entities.select("url", "type_1", "type_2"), distinct=True).select(
        "type_name", "url", F.lit(True).alias("_s")
    )
    both = listed.join(slotted, ["type_name", "url"], "full_outer")
    listed_only = both.where(F.col("_s").isNull()).join(entities.select("url"), "url", "left_semi")
    return listed_only.select(F.lit("member_only").alias("side"), "type_name", "url").unionByName(
        both.where(F.col("_l").isNull()).select(F.lit("entity_only").alias("side"), "type_name", "url"))
