"""Typed tables from JSON documents without a declared schema.

Every task notes which JSON kinds stand at each path of its documents. These notes merge in any
order, and together give one schema for all documents. Where kinds do not fit together, the
column is text and holds each value's JSON.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, DoubleType, LongType, StringType, StructField, StructType

# One bit for each kind of JSON value, so that kinds merge with a bitwise or.
BOOLEAN, WHOLE, NUMBER, TEXT, OBJECT, LIST = (1 << k for k in range(6))
SCALARS = {"boolean": BooleanType(), "bigint": LongType(), "double": DoubleType(), "string": StringType()}
# Paths that a task holds before it passes them on; documents may use data as keys.
MOST_PATHS = 100_000


def kind_of(value: object) -> int:
    """The bit of a parsed value's kind; whole numbers beyond 64 bits are plain numbers."""
    if isinstance(value, dict):
        return OBJECT
    if isinstance(value, list):
        return LIST
    if isinstance(value, bool):
        return BOOLEAN
    if isinstance(value, int):
        return WHOLE if -(1 << 63) <= value < 1 << 63 else NUMBER
    return NUMBER if isinstance(value, float) else TEXT


class Paths:
    """What stands at each path of the documents noted so far.

    A path is its text, such as ``moves[].move.name``. ``keys`` are the ways to reach it, with
    None for the elements of an array; there are several only if keys hold dots or brackets.
    """

    def __init__(self) -> None:
        self.kinds: dict[str, int] = {}
        self.keys: dict[str, set[tuple]] = {}
        self.documents: dict[str, int] = {}
        self.below: dict[tuple, dict] = {}

    def note(self, document: dict) -> None:
        found: dict[str, int] = {}
        todo = [(document, "", ())]
        while todo:
            value, path, keys = todo.pop()
            known = self.below.setdefault(keys, {})
            members = value.items() if isinstance(value, dict) else ((None, v) for v in value)
            for key, inner in members:
                at = known.get(key)
                if at is None:
                    text = f"{path}[]" if key is None else f"{path}.{key}" if keys else key
                    at = known[key] = text, (*keys, key)
                    self.keys.setdefault(text, set()).add(at[1])
                found[at[0]] = found.get(at[0], 0) | (0 if inner is None else kind_of(inner))
                if isinstance(inner, dict | list):
                    todo.append((inner, *at))
        for path, kinds in found.items():
            self.kinds[path] = self.kinds.get(path, 0) | kinds
            self.documents[path] = self.documents.get(path, 0) + (kinds > 0)

    def rows(self, kind: str) -> pd.DataFrame:
        keys = [[list(k) for k in sorted(self.keys[p], key=repr)] for p in self.kinds]
        return pd.DataFrame({"kind": kind, "path": list(self.kinds), "kinds": list(self.kinds.values()),
                             "documents": [self.documents[p] for p in self.kinds], "keys": keys})


def paths_in(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    noted: dict[str, Paths] = {}
    for batch in batches:
        for kind, body in zip(batch["kind"], batch["body"], strict=True):
            paths = noted.setdefault(kind, Paths())
            paths.note(json.loads(body))
            if len(paths.kinds) > MOST_PATHS:
                yield noted.pop(kind).rows(kind)
    for kind, paths in noted.items():
        yield paths.rows(kind)


def inferred_paths(documents: DataFrame) -> DataFrame:
    """The type of every path in JSON objects, given rows with ``kind`` and ``body``.

    Returns kind, path, data_type, documents (how many have a non-null value there) and keys.
    data_type is boolean, bigint, double, struct or array if all non-null values fit it, else
    string; paths below a string are left out, as its values stay whole. Of a key that is
    repeated in an object, the last value counts.
    """
    noted = documents.select("kind", "body").mapInPandas(
        paths_in, "kind string, path string, kinds int, documents long, keys array<array<string>>")
    merged = noted.groupBy("kind", "path").agg(
        F.bit_or("kinds").alias("kinds"), F.sum("documents").alias("documents"),
        F.array_distinct(F.flatten(F.collect_set("keys"))).alias("keys"))
    data_type = (
        F.when(F.col("kinds") == BOOLEAN, "boolean").when(F.col("kinds") == OBJECT, "struct").when(F.col("kinds") == LIST, "array")
        .when(F.col("kinds") == WHOLE, "bigint").when(F.col("kinds").isin(NUMBER, NUMBER | WHOLE), "double").otherwise("string"))
    typed = merged.select("kind", "path", data_type.alias("data_type"), "documents", "keys")
    ways = typed.select("kind", "path", "data_type", F.explode("keys").alias("way"))
    texts = ways.where("data_type = 'string'").select("kind", F.col("way").alias("above"))
    above = F.explode(F.expr("transform(sequence(1, size(way) - 1), n -> slice(way, 1, n))")).alias("above")
    within = ways.where("size(way) > 1").select("kind", "way", above).join(texts, ["kind", "above"], "left_semi")
    kept = ways.join(within, ["kind", "way"], "left_anti").groupBy("kind", "path").agg(F.collect_list("way").alias("keys"))
    return typed.drop("keys").join(kept, ["kind", "path"])


def schema_of(paths: list[tuple[str, list[list[str | None]]]]) -> StructType:
    """The schema of documents with these (data_type, keys) paths.

    Objects without keys are text, as a table cannot hold them.
    """
    types = {tuple(k): data_type for data_type, keys in paths for k in keys}
    below: dict[tuple, list[tuple]] = {}
    for keys in sorted(types, key=lambda k: [x or "" for x in k]):
        below.setdefault(keys[:-1], []).append(keys)

    def build(keys: tuple, data_type: str) -> DataType:
        if data_type == "array":
            inner = (*keys, None)
            return ArrayType(build(inner, types[inner]) if inner in types else StringType())
        if data_type == "struct" and keys in below:
            return StructType([StructField(k[-1], build(k, types[k])) for k in below[keys]])
        return SCALARS.get(data_type, StringType())

    return build((), "struct") if () in below else StructType()


def table_type(data_type: DataType, taken: tuple[str, ...] = ()) -> DataType:
    """The same type with field names that a table can hold side by side.

    Keys that are empty or equal but for case, to each other or to a name in ``taken``, get a number.
    """
    if isinstance(data_type, ArrayType):
        return ArrayType(table_type(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    used, fields = {name.lower() for name in taken}, []
    for f in data_type:
        name, n = f.name or "_", 2
        while name.lower() in used:
            name, n = f"{f.name or '_'}_{n}", n + 1
        used.add(name.lower())
        fields.append(StructField(name, table_type(f.dataType)))
    return StructType(fields)


def typed_documents(documents: DataFrame, schema: StructType) -> DataFrame:
    """One row per document: its url and a column for each top-level key."""
    row = F.from_json("body", schema).cast(table_type(schema, ("url",)))
    return documents.select("url", row.alias("document")).select("url", "document.*")
