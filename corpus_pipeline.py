"""From raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jsonweave.llm.mixing import mix_sources, token_count
from jsonweave.llm.near_duplicates import near_duplicates
from jsonweave.llm.packing import packed_documents
from jsonweave.llm.queries import MIX_EPOCHS, MIX_LEVELS, MIX_WEIGHTS, table, tokenizer_file, with_domain
from jsonweave.llm.repeated_lines import without_repeated_lines
from jsonweave.llm.storage import written
from jsonweave.llm.toxicity import REJECTED, learn_toxicity, score_toxicity
from jsonweave.session import share_package


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labels, does not reject."""
    model = learn_toxicity(docs, table(spark, sf_dir, "labels"))
    return score_toxicity(docs, model).where(F.col("toxicity") < REJECTED).select(docs.columns)


def without_line_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents less their repeated runs of lines; those of which nothing is left go."""
    share_package(spark)
    cut = without_repeated_lines(docs).where(~((F.col("lines_removed") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    share_package(spark)
    copies = near_duplicates(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents that have an id, those of short sources repeated towards the target weights.

    A last use that the mix would cut counts if it covers at least half of the document. Copies
    stand next to each other.
    """
    share_package(spark)
    chosen = mix_sources(with_domain(docs), MIX_LEVELS, token_count("text", tokenizer_file()), None, MIX_WEIGHTS, MIX_EPOCHS)
    times = F.greatest(F.round(F.col("used_tokens") / F.greatest("tokens", F.lit(1))), F.lit(1)).cast("int")
    epochs = chosen.select("doc_id", F.sequence(F.lit(1), times).alias("epochs"))
    return docs.join(epochs, "doc_id").select(*(docs[c] for c in docs.columns), F.explode("epochs").alias("epoch")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of the remaining documents lies in the training sequences."""
    share_package(spark)
    return packed_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_line_repeats),
    ("n-gram Jaccard join", one_of_near_duplicates),
    ("mixing sources to target weights", mixed),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each reads what the one before it has written."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
