"""jsonweave: batch and streaming analytics over crawled, linked JSON documents on Spark.

The library turns landing tables of REST fetches (one row per HTTP fetch, the body kept as
received) into a de-duplicated snapshot, decodes the bodies into typed DataFrames with
``from_json``, reshapes nested arrays and trees into rows and edges, and answers frequency,
maximum, top-k and scoring questions with built-in Spark operators.
"""

__all__ = ["schemas", "session"]
