"""Exact duplicates by progressive refinement: length, then a prefix, then the whole text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jsonweave.llm.storage import written

PREFIX = 64


def without_spaces(text: str | Column) -> Column:
    """The text without its white space (space and U+0009 to U+000D); null is empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(column.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", "")


def exact_duplicates(documents: DataFrame, prefix: int = PREFIX) -> DataFrame:
    """Which document stays for each group of documents that are equal but for white space.

    A first read takes each text's length and, to refine groups of one length, a hash of its
    first ``prefix`` characters. Only documents that share both with another one have their
    whole text read again and hashed (SHA-256). Of equal texts, the one with the most characters stays, white space counted,
    then the smallest ``doc_id``.

    Returns one row per ``doc_id``: doc_id, keep_id, group_size, kept. Null texts count as
    empty ones and are each other's duplicates. Rows that repeat a ``doc_id`` are one
    document, represented by the longest text (then the greatest). Rows without a
    ``doc_id`` cannot be named in the result and are left out. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    bare = without_spaces("text")
    rows = documents.where("doc_id is not null").select("doc_id", text.alias("text"))
    outline = written(
        rows.select("doc_id", F.length("text").alias("size"), F.length(bare).alias("length"),
                    F.xxhash64(F.substring(bare, 1, prefix)).alias("start")), "text-outlines")
    shared = outline.groupBy("length", "start").count().where("count > 1")
    suspects = outline.join(shared, ["length", "start"], "left_semi").select("doc_id")
    hashed = rows.join(suspects, "doc_id", "left_semi").select(
        "doc_id", F.length("text").alias("size"), F.sha2(bare, 256).alias("hash"))
    hashed = written(
        hashed.groupBy("doc_id").agg(F.max(F.struct("size", "hash")).alias("best"))
        .select("doc_id", "best.size", "best.hash"), "text-hashes")
    groups = hashed.groupBy("hash").agg(
        F.max_by("doc_id", F.struct("size", -F.col("doc_id"))).alias("keep_id"),
        F.count("*").alias("group_size")).where("group_size > 1")
    members = hashed.join(groups, "hash").select("doc_id", "keep_id", "group_size")
    ids = outline.groupBy("doc_id").agg(F.lit(1).alias("one")).select("doc_id")
    return ids.join(members, "doc_id", "left").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"))
