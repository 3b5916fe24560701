"""Groups of entities with similar stats."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jsonweave.plans.documents import defaults
from jsonweave.schemas import STAT_NAMES
from jsonweave.session import materialize

# Distinct stat vectors from which the starting centres are found, and random starts among them.
SAMPLE, STARTS = 4096, 30
# Rounds over all vectors, if the centres still move by then.
ROUNDS = 50


def cluster(points: np.ndarray, weight: np.ndarray, k: int, draw: np.random.Generator) -> tuple[float, np.ndarray]:
    """One k-means run from centres drawn apart from each other: its squared error and centres."""
    centres = points[[draw.choice(len(points), p=weight / weight.sum())]]
    while len(centres) < k:
        away = ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1) * weight
        if not away.any():
            break
        centres = np.vstack([centres, points[draw.choice(len(points), p=away / away.sum())]])
    while True:
        away = ((points[:, None] - centres) ** 2).sum(axis=2)
        group = away.argmin(axis=1)
        moved = np.array([np.average(points[group == g], axis=0, weights=weight[group == g]) if (group == g).any() else centres[g]
                          for g in range(len(centres))])
        if np.allclose(moved, centres):
            return float((away.min(axis=1) * weight).sum()), centres
        centres = moved


def squared_distance(centre: np.ndarray) -> Column:
    return sum(((F.col(s) - F.lit(float(c))) ** 2 for s, c in zip(STAT_NAMES, centre, strict=True)), F.lit(0.0))


def nearest(centres: np.ndarray) -> Column:
    """The number of the nearest centre, the first of equally near ones."""
    away = F.array(*(squared_distance(c) for c in centres))
    return (F.array_position(away, F.array_min(away)) - 1).cast("int")


def stat_archetypes(entities: DataFrame, k: int = 8) -> DataFrame:
    """Default forms in ``k`` groups by their six stats: url, creature, archetype (from 0) and
    distance, how far the stats are from the mean of the group.

    Equal stat vectors count as one of their weight. The best of several seeded k-means runs on
    a sample of vectors, chosen by hash, gives the starting centres; rounds over all vectors follow
    until no centre moves. Sums are of whole numbers, so row order changes nothing. Entities that lack a
    stat are left out; there are fewer groups if there are fewer distinct vectors.
    """
    known = " and ".join(f"{s} is not null" for s in STAT_NAMES)
    forms = materialize(defaults(entities).where(known).select("url", F.col("name").alias("creature"), *STAT_NAMES))
    points = materialize(forms.groupBy(*STAT_NAMES).agg(F.count("*").alias("weight")))
    sample = np.array(points.orderBy(F.xxhash64(*STAT_NAMES), *STAT_NAMES).limit(SAMPLE).collect(), dtype=float)
    if not len(sample):
        return forms.select("url", "creature", F.lit(0).alias("archetype"), F.lit(0.0).alias("distance"))
    runs = [cluster(sample[:, :-1], sample[:, -1], k, np.random.default_rng(seed)) for seed in range(STARTS)]
    centres = min(runs, key=lambda run: run[0])[1]
    for _ in range(ROUNDS):
        sums = points.groupBy(nearest(centres).alias("group")).agg(
            F.sum("weight").alias("n"), *(F.sum(F.col(s).cast("bigint") * F.col("weight")).alias(s) for s in STAT_NAMES)).collect()
        means = centres.copy()
        for r in sums:
            means[r["group"]] = [r[s] / r["n"] for s in STAT_NAMES]
        if (means == centres).all():
            break
        before, centres = centres, means
    else:
        centres = before  # the groups whose means are known
    group = nearest(centres)
    away = F.get(F.array(*(squared_distance(m) for m in means)), F.col("archetype"))
    return forms.withColumn("archetype", group).select("url", "creature", "archetype", F.sqrt(away).alias("distance"))
