"""JSON-lines records: documents written as text files and read back into DataFrames.

Three ways to read them, for three kinds of callers: with a schema Spark infers from the
data, with a declared schema (undeclared keys dropped, missing keys null), or as one
string-to-string map per record when the keys vary from record to record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_json_records(df: DataFrame, path: str) -> None:
    """Writes each row as one JSON object per line, in compressed files."""
    df.write.mode("overwrite").json(path, compression="gzip")


def read_json_records(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON-lines records; the schema is inferred from the files when none is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_json_maps(spark: SparkSession, path: str) -> DataFrame:
    """Each JSON-lines record as a ``value`` map of strings; nested values stay JSON text."""
    return spark.read.text(path).select(F.from_json("value", "map<string,string>").alias("value"))
