"""A Merkle manifest of a dataset: one digest for all rows, and for each row the proof that it belongs."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jsonweave.llm.storage import written

#: Leaves of the subtrees that one task hashes at a time, at most.
BLOCK = 4096
PATH = "array<struct<left: string, right: string>>"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's values in hexadecimal: each as its length in UTF-8 bytes, a colon and its text, a null as a dash."""
    parts = []
    for column in columns:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: str | Column, path: str | Column) -> Column:
    """The root that a leaf leads to when it is hashed with what stands beside it on each level of its path."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def path_digest(path: str | Column) -> Column:
    """SHA-256 of all siblings on a path, level by level from the leaf up, each level from left to right."""
    return F.sha2(F.concat_ws("", F.transform(path, lambda step: F.concat(step["left"], step["right"]))), 256)


def climb(nodes: list[str], fanout: int, levels: int | None) -> tuple[str, list[list[tuple[str, str]]]]:
    """Hash runs of ``fanout`` nodes until one is left, or over ``levels`` levels.

    Returns the top node, and for each level what stands to the left and right of every node in its run.
    """
    beside: list[list[tuple[str, str]]] = []
    while len(nodes) > 1 if levels is None else len(beside) < levels:
        runs = [nodes[i:i + fanout] for i in range(0, len(nodes), fanout)]
        beside.append([("".join(run[:k]), "".join(run[k + 1:])) for run in runs for k in range(len(run))])
        nodes = [hashlib.sha256("".join(run).encode()).hexdigest() for run in runs]
    return nodes[0], beside


def numbered(rows: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """Adds ``place``, counted from 0 within each tree, and ``total``, the tree's number of rows.

    Rows are sorted in ranges and counted per range, so that a tree may have any share of them.
    """
    ranges = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    ranges = written(ranges.withColumn("number", F.monotonically_increasing_id()), "sorted-leaves").withColumn(
        "range", F.shiftright("number", 33))
    counts = ranges.groupBy(tree, "range").agg(F.min("number").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(tree)
    starts = counts.select(tree, "range", "first", F.sum("n").over(whole).alias("total"),
                           (F.sum("n").over(whole.orderBy("range")) - F.col("n")).alias("before"))
    return ranges.join(starts, [tree, "range"]).withColumn(
        "place", F.col("before") + F.col("number") - F.col("first")).drop("number", "range", "first", "before")


def exchange(nodes: DataFrame, fanout: int) -> DataFrame:
    """Let every node of a tree find its tree's root and the path to it; needs tree, place, total and node.

    In each round, groups of ``fanout`` participants, one from each subtree of a run and at
    the same place within it, swap the subtree roots that they have reached, and all hash the
    next one. Each participant so learns what stands beside its subtree, and nothing has to be
    sent down the tree afterwards. Where the last subtree is incomplete, its participants
    answer for the missing ones. Returns tree, place, node (now the root) and path.
    """
    nodes = nodes.select("tree", "place", "total", "node", F.array().cast(PATH).alias("path"))
    most, span = nodes.agg(F.max("total")).first()[0] or 0, 1
    while span < most:
        rows = nodes.withColumns({"subtree": F.expr(f"place div {span}"), "own": F.col("place") % span,
                                  "last": F.expr(f"(total - 1) div {span}")})
        rows = rows.withColumn("at", F.col("subtree") % fanout)
        stands_in = (F.col("subtree") == F.col("last")) & (F.col("at") > 0)
        lanes = F.when(stands_in, F.sequence("own", F.lit(span - 1).cast("long"), F.col("total") - F.col("last") * span))
        rows = rows.withColumn("lane", F.explode(F.coalesce(lanes, F.array("own"))))
        member = F.struct("at", "node", (F.col("lane") == F.col("own")).alias("home"), "place", "total", "path")
        groups = rows.groupBy("tree", F.expr(f"subtree div {fanout}").alias("run"), "lane").agg(
            F.array_sort(F.collect_list(member)).alias("members"))
        homes = groups.select("tree", "members", F.explode(F.filter("members", lambda m: m["home"])).alias("m"))

        def beside(side: Column) -> Column:
            return F.concat_ws("", F.transform(side, lambda m: m["node"]))

        step = F.struct(beside(F.filter("members", lambda m: m["at"] < F.col("m.at"))).alias("left"),
                        beside(F.filter("members", lambda m: m["at"] > F.col("m.at"))).alias("right"))
        unfinished = F.col("m.total") > span
        nodes = written(homes.select(
            "tree", "m.place", "m.total",
            F.when(unfinished, F.sha2(beside(F.col("members")), 256)).otherwise(F.col("m.node")).alias("node"),
            F.when(unfinished, F.concat("m.path", F.array(step))).otherwise(F.col("m.path")).alias("path")), "subtree-roots")
        span *= fanout
    return nodes.drop("total")


def manifest(rows: DataFrame, digest: str, tree: str, order: Sequence[str], fanout: int = 2) -> DataFrame:
    """Hash rows into one tree for each value of ``tree``, and these trees into one root.

    The leaves of a tree are the row digests in the column ``digest``, sorted by ``order``
    (nulls first), then by digest. On each level, runs of ``fanout`` nodes become the SHA-256 of
    their concatenated hexadecimal digests; a shorter last run does too. The roots of
    the trees, sorted by the value of ``tree`` (null first), are hashed in the same way.

    Returns all rows and columns with subroot (the root of the row's tree), root and path:
    what stands to the left and right of the row's node on every level, from which
    ``folded`` leads back to the root. Those names replace columns of the input. Repeated rows are
    leaves like any other, and no rows give no result. All columns travel through the
    shuffle, so select small ones.
    """
    levels = 0
    while fanout ** (levels + 1) <= BLOCK:
        levels += 1
    size = fanout ** levels
    names = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    rows = rows.select([F.col(f"`{c}`") for c in names])
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(f"`{tree}`").cast("string")), F.lit("")).alias("tree"),
        F.struct(*(F.col(f"`{c}`") for c in order)).alias("order"), F.col(f"`{digest}`").alias("leaf"), F.struct("*").alias("row"))
    leaves = numbered(written(leaves, "leaves"), "tree", ["order", "leaf"]).select(
        "tree", F.expr(f"place div {size}").alias("block"), "place", "total", "leaf", "row")

    def levels_of(block: pa.Table) -> tuple[pa.Table, str, list[list[tuple[str, str]]]]:
        block = block.sort_by("place")
        return block, *climb(block.column("leaf").to_pylist(), fanout, levels if block.column("total")[0].as_py() > size else None)

    def top(block: pa.Table) -> pa.Table:
        block, node, _ = levels_of(block.select(["tree", "block", "place", "total", "leaf"]))
        total = -(-block.column("total")[0].as_py() // size)
        return pa.table({"tree": block.column("tree")[:1], "place": block.column("block")[:1], "total": [total], "node": [node]})

    blocks = exchange(written(leaves.select("tree", "block", "place", "total", "leaf").groupBy("tree", "block").applyInArrow(
        top, "tree string, place long, total long, node string"), "block-roots"), fanout)
    trees = blocks.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    trees = written(numbered(trees, "tree", ["name"]), "trees")
    roots = exchange(trees, fanout).join(trees.select("place", "name"), "place").select(
        F.col("name").alias("tree"), F.col("node").alias("root"), F.col("path").alias("upper"))
    above = blocks.join(roots, "tree").select(
        "tree", F.col("place").alias("block"), F.col("node").alias("subroot"), "root", F.concat("path", "upper").alias("path"))

    out = StructType.fromJson(leaves.select("row").schema.jsonValue()).add("subroot", "string").add("root", "string")
    out = out.add("path", above.schema["path"].dataType)

    def prove(block: pa.Table, known: pa.Table) -> pa.Table:
        block, _, beside = levels_of(block)
        beside += [[(step["left"], step["right"])] for step in known.column("path")[0].as_py()]
        first = np.cumsum([0] + [len(level) for level in beside])[:-1]
        leaf = np.arange(block.num_rows)
        at = np.stack([start + np.minimum(leaf // fanout ** k, len(level) - 1) for k, (start, level) in enumerate(zip(first, beside, strict=True))],
                      axis=1).ravel() if beside else leaf[:0]
        sides = [pa.array([pair[k] for level in beside for pair in level], pa.string()).take(pa.array(at)) for k in (0, 1)]
        path = pa.ListArray.from_arrays(pa.array(np.arange(block.num_rows + 1) * len(beside), pa.int32()),
                                        pa.StructArray.from_arrays(sides, ["left", "right"]))
        same = {c: pa.repeat(known.column(c)[0], block.num_rows) for c in ("subroot", "root")}
        return pa.table({"row": block.column("row"), **same, "path": path})

    proven = leaves.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(prove, out)
    return proven.select("row.*", "subroot", "root", "path")
