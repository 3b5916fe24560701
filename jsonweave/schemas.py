"""Canonical schemas of the crawled resources, as read by ``from_json``.

Only the fields that some job reads are declared; ``from_json`` skips the rest of each body.
Top-level names are declared as VARIANT so that a value of another JSON kind (a number where
a string belongs) can be told apart and nulled; numbers and booleans are strict already,
because ``from_json`` nulls a mistyped field and keeps the rest of the document.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

LINK = StructType([StructField("name", StringType()), StructField("url", StringType())])

# A link whose name and url are checked to be JSON strings (see ``functions.strict_string``).
STRICT_LINK = StructType([StructField("name", VariantType()), StructField("url", VariantType())])

STAT = StructType(
    [
        StructField("base_stat", IntegerType()),
        StructField("effort", IntegerType()),
        StructField("stat", LINK),
    ]
)

TYPE_SLOT = StructType([StructField("slot", IntegerType()), StructField("type", STRICT_LINK)])

LEARN_DETAIL = StructType(
    [
        StructField("level_learned_at", IntegerType()),
        StructField("move_learn_method", LINK),
        StructField("version_group", LINK),
    ]
)

MOVE = StructType(
    [
        StructField("move", LINK),
        StructField("version_group_details", ArrayType(LEARN_DETAIL)),
    ]
)

ABILITY = StructType(
    [
        StructField("ability", LINK),
        StructField("is_hidden", BooleanType()),
        StructField("slot", IntegerType()),
    ]
)

ENTITY = StructType(
    [
        StructField("id", IntegerType()),
        StructField("name", VariantType()),
        StructField("is_default", BooleanType()),
        StructField("base_experience", IntegerType()),
        StructField("height", IntegerType()),
        StructField("weight", IntegerType()),
        StructField("order", IntegerType()),
        StructField("species", STRICT_LINK),
        StructField("stats", ArrayType(STAT)),
        StructField("types", ArrayType(TYPE_SLOT)),
        StructField("moves", ArrayType(MOVE)),
        StructField("abilities", ArrayType(ABILITY)),
    ]
)

# Stat names in the order of the positional ``stats`` array.
STAT_NAMES = ["hp", "attack", "defense", "special_attack", "special_defense", "speed"]


def chain_node(depth: int) -> StructType:
    """An evolution-tree node read ``depth`` levels deep; the last level has no children."""
    fields = [StructField("species", LINK)]
    if depth > 1:
        fields.append(StructField("evolves_to", ArrayType(chain_node(depth - 1))))
    return StructType(fields)


# A chain body read to three levels: root, children and grandchildren.
CHAIN = StructType([StructField("id", IntegerType()), StructField("chain", chain_node(3))])

# A tree node whose children stay JSON text, for walking trees of any depth level by level.
CHAIN_NODE_TEXT = StructType(
    [StructField("species", LINK), StructField("evolves_to", ArrayType(StringType()))]
)
CHAIN_ROOT_TEXT = StructType(
    [StructField("id", IntegerType()), StructField("chain", CHAIN_NODE_TEXT)]
)

MEMBER = StructType([StructField("slot", IntegerType()), StructField("creature", LINK)])

TYPE_PAGE = StructType(
    [
        StructField("id", IntegerType()),
        StructField("name", VariantType()),
        StructField(
            "damage_relations",
            StructType([StructField("double_damage_to", ArrayType(LINK))]),
        ),
        StructField("creature", ArrayType(MEMBER)),
    ]
)

LISTING = StructType(
    [
        StructField("next", StringType()),
        StructField("previous", StringType()),
        StructField("results", ArrayType(LINK)),
    ]
)

# Entries read as string maps: each key present in the JSON element, values as text.
LISTING_MAPS = "struct<results: array<map<string,string>>>"

# Landing rows of one fetch: the output of the fetch job and the input of every later job.
FETCH = StructType(
    [
        StructField("url", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("status", IntegerType()),
        StructField("body", StringType()),
        StructField("error", StringType()),
    ]
)
