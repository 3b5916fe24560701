"""Each operator over its whole table, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jsonweave.llm.exact_duplicates import exact_duplicates, without_spaces
from jsonweave.llm.languages import learn_languages, predict_languages
from jsonweave.llm.main_text import main_texts
from jsonweave.llm.minhash import minhash_duplicates
from jsonweave.llm.mixing import mix_sources, token_count
from jsonweave.llm.near_duplicates import near_duplicates
from jsonweave.llm.nearest import nearest
from jsonweave.llm.packing import packed_documents
from jsonweave.llm.repeated_lines import without_repeated_lines
from jsonweave.llm.repeated_passages import without_repeated_passages
from jsonweave.llm.toxicity import REJECTED, learn_toxicity, score_toxicity
from jsonweave.session import share_package

#: Target weights of the mix, by domain and then language; nodes that are not named weigh 1.
MIX_WEIGHTS = {("even",): 3.0, ("odd",): 2.0, ("even", "en"): 4.0, ("odd", "en"): 4.0}
MIX_LEVELS = ["domain", "lang", "source"]
MIX_SHARE = 0.5
MIX_EPOCHS = 4


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fold(documents: DataFrame, folds: int) -> Column:
    """The part of the data that a document belongs to, from a checksum of its id."""
    return F.crc32(documents["doc_id"].cast("string")) % folds


def language_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those that name theirs."""
    documents = table(spark, base_dir, "documents")
    model = learn_languages(documents.where(fold(documents, 4) != 2))
    predicted = predict_languages(documents, model)
    return predicted.select("doc_id", (fold(predicted, 4) == 2).alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as sequences of at most 2048 tokens: where each piece lies."""
    return packed_documents(table(spark, base_dir, "documents"), tokenizer_file())


def exact_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts, with a digest of every text."""
    documents = table(spark, base_dir, "documents")
    digests = documents.select("doc_id", F.sha2(without_spaces("text"), 256).alias("text_sha256"))
    return exact_duplicates(documents).join(digests, "doc_id")


def documents_without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document, words removed as repeats, and a digest of what stays."""
    return without_repeated_passages(table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.8 of their five-word shingles."""
    return near_duplicates(table(spark, base_dir, "documents"))


def minhash_duplicate_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.8 of their four-word shingles, and which one stays."""
    return minhash_duplicates(table(spark, base_dir, "documents"))


def toxicity_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    documents, labels = table(spark, base_dir, "documents"), table(spark, base_dir, "labels")
    model = learn_toxicity(documents, labels.where(fold(labels, 3) != 1))
    scored = score_toxicity(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", (fold(scored, 3) == 1).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= REJECTED).cast("int").alias("predicted"))


def nearest_by_inner_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best matches, among all other vectors, of every hundredth vector."""
    embeddings = table(spark, base_dir, "embeddings")
    return nearest(embeddings, embeddings.where("vec_id % 100 = 0"), 10)


def main_text_of_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article text of every crawled page and its number of characters."""
    return main_texts(table(spark, base_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, less the long lines and runs of two or more lines that stood earlier in the corpus."""
    return without_repeated_lines(table(spark, base_dir, "documents"))


def with_domain(documents: DataFrame) -> DataFrame:
    """Adds the two domains that sources are divided into: even and odd source numbers."""
    number = F.coalesce(F.regexp_extract("source", r"(\d{1,9})$", 1).try_cast("int"), F.lit(0))
    return documents.withColumn("domain", F.when(number % 2 == 0, "even").otherwise("odd"))


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents chosen so that domains, languages and sources get their target weights in tokens."""
    documents = with_domain(table(spark, base_dir, "documents").select("doc_id", "text", "lang", "source"))
    return mix_sources(documents, MIX_LEVELS, token_count("text", tokenizer_file()), MIX_SHARE, MIX_WEIGHTS, MIX_EPOCHS)
