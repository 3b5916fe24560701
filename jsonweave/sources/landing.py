"""Reading the landing tables of a crawl: one Parquet table per resource kind."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Fetch tables by the kind of resource they hold.
FETCH_TABLES = {"entity": "entity_fetches", "chain": "chain_fetches", "type": "type_fetches"}
KINDS = ("entity", "chain", "type")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One landing table of the folder ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def fetches(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    """The fetch log of one kind: url, fetched_at, status, body, error."""
    return read_table(spark, base_dir, FETCH_TABLES[kind])


def fetch_log(spark: SparkSession, base_dir: str, kinds: Sequence[str] = KINDS) -> DataFrame:
    """All fetch logs in one table, with ``kind`` naming the source table."""
    out = None
    for kind in kinds:
        part = fetches(spark, base_dir, kind).select(
            F.lit(kind).alias("kind"), "url", "fetched_at", "status", "body", "error"
        )
        out = part if out is None else out.unionByName(part)
    return out


def index_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing pages: page_url, kind, fetched_at, status, body."""
    return read_table(spark, base_dir, "index_pages")
