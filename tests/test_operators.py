"""Operators on small invented rows: ties, nulls, empty arrays and hot keys."""

from pyspark.sql import functions as F
from jsonweave.operators.hierarchy import three_level_edges
from jsonweave.operators.latest import best_per_key
from jsonweave.operators.nested import greatest_and_name, learned_by, pairs_within


def test_best_per_key_hot_key_and_nulls(spark):
    rows = [("hot", i % 7, f"p{i}") for i in range(5000)] + [("cold", None, "x"), ("cold", None, "y")]
    df = spark.createDataFrame(rows, "k string, v int, p string").repartition(8)
    got = {r["k"]: (r["v"], r["p"]) for r in best_per_key(df, ["k"], ["v", "p"]).collect()}
    assert got["hot"] == (6, "p993")
    assert got["cold"] == (None, "y")


def test_learned_by_handles_null_arrays(spark):
    df = spark.createDataFrame(
        [([{"move": {"name": "m1"}, "version_group_details": None},
           {"move": {"name": "m2"}, "version_group_details": [
               {"move_learn_method": {"name": "level-up"}}, {"move_learn_method": None},
               {"move_learn_method": {"name": "level-up"}}]}],),
         (None,)],
        "moves array<struct<move:struct<name:string>,version_group_details:"
        "array<struct<move_learn_method:struct<name:string>>>>>")
    got = [r[0] for r in df.select(learned_by(F.col("moves"), "level-up")).collect()]
    assert got == [["m2", "m2"], []]


def test_greatest_and_name_first_listed_wins(spark):
    df = spark.createDataFrame([(1, 3, 3), (None, None, None), (-1, None, -2)], "a int, b int, c int")
    value, name = greatest_and_name(["a", "b", "c"])
    assert [tuple(r) for r in df.select(value, name).collect()] == [(3, "b"), (None, None), (-1, "a")]


def test_pairs_within(spark):
    df = spark.createDataFrame([(["a", "b", "c"],), (["x"],), ([],)], "s array<string>")
    got = [[(p["a"], p["b"]) for p in r[0]] for r in df.select(pairs_within(F.col("s"))).collect()]
    assert got == [[("a", "b"), ("a", "c"), ("b", "c")], [], []]


def test_three_level_edges_pairings(spark):
    schema = ("t struct<species:struct<name:string>,evolves_to:array<struct<species:struct<name:string>,"
              "evolves_to:array<struct<species:struct<name:string>>>>>>")
    tree = {"species": {"name": "a"}, "evolves_to": [
        {"species": {"name": "b"}, "evolves_to": [{"species": {"name": "d"}}]},
        {"species": {"name": "c"}, "evolves_to": [{"species": {"name": "e"}}]}]}
    lone = {"species": {"name": "z"}, "evolves_to": None}
    df = spark.createDataFrame([(tree,), (lone,)], schema)

    def edges(pairing):
        return sorted((e["pre_evo"], e["evolve"]) for r in df.select(three_level_edges(F.col("t"), pairing)).collect()
                      for e in r[0])

    assert edges("chain") == [("a", "b"), ("a", "c"), ("b", "d"), ("b", "e"), ("c", "d"), ("c", "e")]
    assert edges("parent") == [("a", "b"), ("a", "c"), ("b", "d"), ("c", "e")]
