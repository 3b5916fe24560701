"""Mixing sources to target weights by budgets that flow down a tree."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jsonweave.llm.storage import written
from jsonweave.llm.tokens import encoder

#: Slices of a leaf's random order; only one of them has to be read in order.
SLICES = 4096


def token_count(text: str | Column, tokenizer_file: str) -> Column:
    """Number of tokens of a whole text; null has none."""
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encode = encoder(tokenizer_file)
        return pd.Series([len(encode(t)) if t else 0 for t in texts], dtype="int64")

    return count(text)


def weight_of(path: Sequence[str], weights: Mapping[tuple[str, ...], float]) -> Column:
    """The weight given for a node, named by its path from the root; others weigh 1."""
    out = F.lit(1.0)
    for names, weight in weights.items():
        if len(names) == len(path):
            same = F.lit(True)
            for column, name in zip(path, names, strict=True):
                same &= F.col(column) == name
            out = F.when(same, float(weight)).otherwise(out)
    return out


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[tuple[str, ...], float], budget: float) -> DataFrame:
    """Share ``budget`` out over the leaves, whose ``capacity`` bounds what they can take.

    Each node divides its budget among its children by weight. What a child cannot take,
    because all leaves below it are short, goes to its siblings by weight; only what all of
    them together cannot take is left to the level above, where it was never assigned.
    """
    given = leaves.agg(F.least(F.lit(float(budget)), F.coalesce(F.sum("capacity"), F.lit(0)).cast("double")).alias("budget"))
    for depth in range(1, len(levels) + 1):
        path, parent = list(levels[:depth]), list(levels[:depth - 1])
        nodes = leaves.groupBy(path).agg(F.sum("capacity").cast("double").alias("capacity"))
        nodes = nodes.withColumn("weight", weight_of(path, weights)).where("weight > 0 and capacity > 0")
        nodes = nodes.join(given, parent) if parent else nodes.join(F.broadcast(given))
        ordered = Window.partitionBy(parent or [F.lit(0)]).orderBy(F.col("capacity") / F.col("weight"), *path)
        full = F.coalesce(F.sum("capacity").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        rest = F.sum("weight").over(ordered.rowsBetween(0, Window.unboundedFollowing))
        # Budget per weight if all smaller siblings are full: greatest at the true dividing point.
        nodes = nodes.withColumn("level", (F.col("budget") - full) / rest)
        level = F.max("level").over(Window.partitionBy(parent or [F.lit(0)]))
        given = nodes.withColumn("budget", F.least("capacity", F.col("weight") * level)).select(*path, "budget")
    return given


def budget_for_all(leaves: DataFrame, levels: Sequence[str], weights: Mapping[tuple[str, ...], float]) -> float:
    """The least budget of which every leaf that weighs anything gets its ``total`` or more.

    From the leaves up, the child that needs most for its weight sets what its siblings get,
    as far as their ``capacity`` goes.
    """
    nodes = leaves.withColumn("needed", F.col("total").cast("double"))
    for depth in range(len(levels), 0, -1):
        path, parent = list(levels[:depth]), list(levels[:depth - 1])
        nodes = nodes.withColumn("weight", weight_of(path, weights))
        level = F.max(F.when(F.col("weight") > 0, F.col("needed") / F.col("weight"))).over(Window.partitionBy(parent or [F.lit(0)]))
        nodes = nodes.withColumn("level", F.coalesce(level, F.lit(0.0))).groupBy(*parent).agg(
            F.sum(F.least(F.col("capacity").cast("double"), F.col("weight") * F.col("level"))).alias("needed"),
            F.sum("capacity").alias("capacity"))
    return nodes.first()["needed"] or 0.0


def mix_sources(documents: DataFrame, levels: Sequence[str], tokens: Column, share: float | None,
                weights: Mapping[tuple[str, ...], float] | None = None, max_epochs: int = 1, seed: int = 0) -> DataFrame:
    """Choose documents so that the tree of ``levels`` columns gets its target weights.

    ``share`` times all tokens is the budget; None takes the least budget that uses every
    document, so that weights decide only how often documents are repeated. A leaf whose budget exceeds its tokens repeats
    its documents, at most ``max_epochs`` times; the last, partial epoch is the prefix of a
    seeded random order that has just as many tokens as are left, so its last document is cut. Returns one row per
    chosen doc_id: the levels, tokens, epochs (how often it is used) and used_tokens, which are
    fewer than tokens * epochs if its last use is cut. Null and empty
    level values are one node. Rows that repeat a ``doc_id`` are one document of their
    greatest values; rows without one are left out. Documents without tokens cost nothing
    and are chosen with the part of the order that they fall into.
    """
    sizes = documents.where("doc_id is not null").select(
        "doc_id", F.struct(*(F.coalesce(documents[c].cast("string"), F.lit("")).alias(c) for c in levels), tokens.alias("tokens")).alias("row"))
    sizes = written(sizes.groupBy("doc_id").agg(F.max("row").alias("row")).select("doc_id", "row.*"), "token-counts")
    leaves = written(sizes.groupBy(*levels).agg(F.sum("tokens").alias("total")), "leaves").withColumn(
        "capacity", F.col("total") * max_epochs)
    if share is None:
        budget = budget_for_all(leaves, levels, weights or {}) * (1 + 1e-9)  # rounding must not cost a document
    else:
        budget = share * (leaves.agg(F.sum("total")).first()[0] or 0)
    quota = leaf_budgets(leaves, levels, weights or {}, budget).join(leaves, list(levels)).withColumn(
        "whole", F.floor(F.col("budget") / F.col("total") + 1e-12)).withColumn(
        "rest", F.col("budget") - F.col("whole") * F.col("total")).select(*levels, "whole", "rest")
    place = F.xxhash64(F.lit(seed), "whole", "doc_id")
    rows = sizes.join(written(quota, "quotas"), list(levels)).withColumn("place", place).withColumn(
        "slice", F.pmod(F.shiftright("place", 40), F.lit(SLICES)))
    key = [*levels, "slice"]
    before = F.sum("in_slice").over(Window.partitionBy(*levels).orderBy("slice"))
    slices = rows.groupBy(key).agg(F.sum("tokens").alias("in_slice")).withColumn("before", before - F.col("in_slice"))
    rows = rows.join(slices, key)
    inside = F.col("before") + F.col("in_slice") <= F.col("rest")
    cut = (F.col("before") <= F.col("rest")) & ~inside
    running = F.sum("tokens").over(Window.partitionBy(*key).orderBy("place", "doc_id"))
    left = F.floor(F.col("rest") + 1e-6) - F.col("before") - running + F.col("tokens")
    last = F.when(F.col("whole") >= max_epochs, -1).otherwise(F.least(F.col("tokens"), left))
    chosen = rows.where(~cut).withColumn("last", F.when(inside & (F.col("whole") < max_epochs), F.col("tokens")).otherwise(-1)).unionByName(
        rows.where(cut).withColumn("last", last))
    used = (F.col("last") > 0) | ((F.col("last") == 0) & (F.col("tokens") == 0))
    return chosen.withColumn("epochs", (F.col("whole") + used.cast("int")).cast("int")).where("epochs > 0").select(
        "doc_id", *levels, "tokens", "epochs", (F.col("whole") * F.col("tokens") + F.greatest("last", F.lit(0))).cast("long").alias("used_tokens"))
