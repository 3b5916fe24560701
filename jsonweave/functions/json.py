"""JSON column functions that stay inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(body: Column | str) -> Column:
    """True when the whole text is one JSON object, in strict syntax.

    ``from_json`` ignores what follows the first value, so the text is read as the first of
    two elements of a list, the second being a mark made from the text. Whatever ends the
    text's own value early, or adds another one, moves the mark or cuts it off. No field is
    built. A truncated body, an array or single-quoted keys are no object.
    """
    body = F.col(body) if isinstance(body, str) else body
    mark = F.xxhash64(body).cast("string")
    listed = F.from_json(F.concat(F.lit("["), body, F.lit(',{"_":"'), mark, F.lit('"}]')), "array<struct<_: string>>", STRICT)
    closed = F.rtrim(body, F.lit(" \t\r\n")).endswith("}")
    return F.coalesce(closed & (F.size(listed) == 2) & F.get(listed, F.lit(0)).isNotNull()
                      & (F.get(listed, F.lit(1))["_"] == mark), F.lit(False))


def usable_filter(status: Column | str, body: Column | str) -> Column:
    """The usable test as a filter: a plain ``status = 200`` that Parquet scans can push
    down, then the JSON-object check on the rows that pass it."""
    status = F.col(status) if isinstance(status, str) else status
    return (status == 200) & is_json_object(body)


def usable(status: Column | str, body: Column | str) -> Column:
    """A fetch is usable when it returned HTTP 200 and a body that is a JSON object."""
    status = F.col(status) if isinstance(status, str) else status
    return F.coalesce((status == 200) & is_json_object(body), F.lit(False))


def strict_string(value: Column | str) -> Column:
    """The text of a VARIANT that holds a JSON string; null for any other JSON kind."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(
        F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string")
    )


def json_kind(value: Column | str) -> Column:
    """The JSON kind of a VARIANT: null, boolean, number, string, array or object."""
    value = F.col(value) if isinstance(value, str) else value
    shape = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None))
        .when(shape == "VOID", "null")
        .when(shape == "BOOLEAN", "boolean")
        .when(shape == "STRING", "string")
        .when(shape.startswith("ARRAY"), "array")
        .when(shape.startswith("OBJECT"), "object")
        .otherwise("number")
    )
