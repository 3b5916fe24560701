"""Estimates, similarity and a fitted model over the decoded entities."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jsonweave.operators.joins import bounded_broadcast
from jsonweave.operators.nested import empty_if_null
from jsonweave.plans.documents import defaults
from jsonweave.schemas import STAT_NAMES
from jsonweave.session import materialize

# The move vocabulary is broadcast up to this many distinct names.
MAX_MOVES = 1_000_000
ROUNDING = 1e-6
# 64-bit words in the bitmap of a move set.
BITMAP_WORDS = 4


def approx_move_learners(entities: DataFrame) -> DataFrame:
    """Distinct default forms learning each move by any method.

    Decoded entities hold one row per url, so de-duplicating names inside each document
    makes a plain count exact, cheaper than a distinct-count sketch over (move, url).
    """
    names = F.array_distinct(F.array_compact(
        F.transform(empty_if_null(F.col("moves")), lambda m: m["move"]["name"])
    ))
    return (
        defaults(entities).select(F.explode(names).alias("move"))
        .groupBy("move").agg(F.count(F.lit(1)).cast("bigint").alias("learners"))
    )


def approx_stat_quantiles(entities: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentiles of each base stat and of base experience over
    default forms, from Spark's streaming quantile summaries (rank error 1/accuracy)."""
    measures = [*STAT_NAMES, "base_experience"]
    stacked = defaults(entities).select(
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures
        ])).alias("r")
    ).select("r.measure", "r.value")
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    every = stacked.sparkSession.createDataFrame([(m,) for m in measures], "measure string")
    found = stacked.groupBy("measure").agg(
        F.count("value").alias("n"), q.alias("_q")
    )
    return every.join(found, "measure", "left").select(
        "measure", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.get("_q", 0).cast("int").alias("p50"),
        F.get("_q", 1).cast("int").alias("p90"),
        F.get("_q", 2).cast("int").alias("p99"),
    )


def approx_heavy_level_up_moves(lists: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Level-up moves whose share of all level-up details is at least ``min_share``.

    Counts are combined map-side per move; the total is a scalar subquery.
    """
    occ = lists.select(F.explode("lvl_method_moves").alias("move"))
    counts = occ.groupBy("move").agg(F.count(F.lit(1)).alias("n"))
    total = occ.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("move").isNotNull()).select(
        "move", (F.col("n") / total).alias("share_estimate")
    ).where(F.col("share_estimate") >= min_share)


def similar_move_set_pairs(lists: DataFrame, min_moves: int = 5, threshold: float = 0.5) -> DataFrame:
    """Pairs of urls whose distinct level-up move sets have Jaccard similarity >= threshold.

    Urls with equal sets form a class, and classes are compared. Prefix filtering finds those
    that may be similar: with moves ordered rarest first, two sets that share at least k moves
    share one among the first n - k + 1 of each. Bitmaps of the sets then bound how much a pair
    differs while it is joined, so that only pairs close to the threshold are written and
    compared in full. No qualifying pair is missed.
    """
    moves = F.array_sort(F.array_distinct(F.array_compact("lvl_method_moves")))
    sets = materialize(lists.select("url", moves.alias("s")).where(F.size("s") >= min_moves)
                       .select("url", F.unhex(F.sha2(F.to_json("s"), 256)).alias("set"), "s"))
    classes = materialize(sets.groupBy("set").agg(F.first("s").alias("s"), F.count(F.lit(1)).alias("urls")))
    near = _compared(close_sets(classes, threshold).distinct(), classes).where(F.col("similarity") >= threshold)
    if threshold <= 1:
        same = classes.where(F.col("urls") > 1)
        near = near.unionByName(same.select(F.col("set").alias("set_a"), F.col("set").alias("set_b"), F.lit(1.0).alias("similarity")))
    one = sets.select(F.col("set").alias("set_a"), F.col("url").alias("one"))
    other = sets.select(F.col("set").alias("set_b"), F.col("url").alias("other"))
    return (
        near.join(one, "set_a").join(other, "set_b")
        .where((F.col("set_a") != F.col("set_b")) | (F.col("one") < F.col("other")))
        .select(F.least("one", "other").alias("url_a"), F.greatest("one", "other").alias("url_b"), "similarity")
    )


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The exact similarity of each pair (set_a, set_b)."""
    sa = sets.select(F.col("set").alias("set_a"), F.col("s").alias("sa"))
    sb = sets.select(F.col("set").alias("set_b"), F.col("s").alias("sb"))
    similarity = F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))
    return pairs.join(sa, "set_a").join(sb, "set_b").select("set_a", "set_b", similarity.alias("similarity"))


def close_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs of different sets (set, s) that may reach the threshold, some of them more than once: set_a, set_b."""
    tokens = sets.select("set", F.size("s").alias("n"), F.explode("s").alias("move"))
    freq = bounded_broadcast(
        tokens.groupBy("move").agg(F.count(F.lit(1)).alias("df")), MAX_MOVES
    )
    bit = F.pmod(F.xxhash64("move"), F.lit(64 * BITMAP_WORDS))
    word = [F.when(F.floor(bit / 64) == i, F.expr("shiftleft(1L, cast(pmod(xxhash64(move), 64) as int))")) for i in range(BITMAP_WORDS)]
    bits = [f"w{i}" for i in range(BITMAP_WORDS)]
    ranked = tokens.join(freq, "move").groupBy("set", "n").agg(
        F.array_sort(F.collect_list(F.struct("df", "move"))).alias("ordered"),
        *[F.coalesce(F.bit_or(w), F.lit(0)).alias(name) for name, w in zip(bits, word)],
    )
    # Sizes of a qualifying pair differ by at most a factor 1/threshold, so with log-size bands
    # of that width the smaller set lies in the band of the larger one or in the one below.
    # Joining on (move, band) splits a move shared by many sets into groups of compatible sizes.
    if 0 < threshold < 1:
        band = F.floor(F.log(F.col("n")) / F.lit(math.log(1.0 / threshold) * (1 + ROUNDING))).cast("int")
        reach = F.array(band, band + 1)
    else:
        band = F.lit(0)
        reach = F.array(band)

    def prefixes(side: str, share: float, bands: Column) -> DataFrame:
        """Sets by the moves of which they must share one, if they share ``share`` of their own.

        A product such as 100 * 0.55 may come out a little above the whole number it stands
        for. ROUNDING keeps such sets in; the exact comparison at the end decides.
        """
        length = F.col("n") - F.ceil(F.col("n") * F.lit(share) - ROUNDING).cast("int") + 1
        return ranked.select(
            F.col("set").alias(f"set_{side}"), F.col("n").alias(f"n{side}"), *[F.col(w).alias(w + side) for w in bits],
            bands.alias("band"), F.explode(F.slice("ordered", 1, length)["move"]).alias("move"))

    # The smaller set (a) lies in the larger one (b) with a greater share of its moves.
    a = prefixes("a", 2 * threshold / (1 + threshold), reach).withColumn("band", F.explode("band"))
    b = prefixes("b", threshold, band)
    differing = sum((F.bit_count(F.col(w + "a").bitwiseXOR(F.col(w + "b"))) for w in bits), F.lit(0))
    return (
        a.join(b, ["move", "band"])
        .where((differing <= (F.col("na") + F.col("nb")) * ((1 - threshold) / (1 + threshold)) + ROUNDING)
               & (F.col("na") >= F.col("nb") * threshold - ROUNDING)
               & ((F.col("na") < F.col("nb")) | ((F.col("na") == F.col("nb")) & (F.col("set_a") < F.col("set_b")))))
        .select("set_a", "set_b")
    )


def base_experience_model(entities: DataFrame) -> DataFrame:
    """Least-squares fit of base experience on the six stats; predictions for every default
    form with all six stats. Uses the normal-equation solver, which is deterministic.
    Predictions are null if no default form has a base experience to learn from."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    rows = defaults(entities).select("url", F.col("name").alias("creature"), "base_experience",
                                     *STAT_NAMES)
    complete = F.lit(True)
    for s in STAT_NAMES:
        complete = complete & F.col(s).isNotNull()
    rows = rows.where(complete)
    assembled = VectorAssembler(inputCols=STAT_NAMES, outputCol="features").transform(
        rows.select("url", "creature", F.col("base_experience").cast("double").alias("label"),
                    *[F.col(s).cast("double").alias(s) for s in STAT_NAMES])
    )
    assembled = materialize(assembled)
    labelled = assembled.where(F.col("label").isNotNull())
    if labelled.isEmpty():
        return assembled.select("url", "creature", F.lit(None).cast("double").alias("predicted"))
    model = LinearRegression(solver="normal", regParam=0.0, fitIntercept=True).fit(labelled)
    return model.transform(assembled).select("url", "creature", F.col("prediction").alias("predicted"))
