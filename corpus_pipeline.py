"""Turn raw documents into training tokens.

Five stages run in order, each over everything that the one before it kept:
low-quality documents go, one document of every group of near copies stays,
documents with benchmark text go, the rest is interleaved by source weights,
and the token store is written in that order. Each stage's result is written
as Parquet, so that a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import contamination, jaccard, mixing, quality, tokens
from cinelake.llm.queries import END_ID, default_tokenizer, describe_tokens
from cinelake.plans.store import write_and_read
from cinelake.session import new_run_dir, table_path


def _only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``chosen``."""
    return docs.join(chosen.select(F.col("doc_id").alias("_chosen")), F.col("doc_id") == F.col("_chosen"), "left_semi")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules or the trees reject."""
    statistics = write_and_read(spark, quality.text_statistics(docs), new_run_dir(spark, "quality"))
    model = quality.train_quality_model(statistics, spark.read.parquet(table_path(spark, sf_dir, "labels")))
    return _only(docs, quality.judge_quality(statistics, model).where("kept"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    firsts = jaccard.similar_groups(spark, docs).where("doc_id = component_id")
    return _only(docs, firsts).dropDuplicates(["doc_id"])


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words (or all) of a benchmark item."""
    found = contamination.contamination(docs, spark.read.parquet(table_path(spark, sf_dir, "benchmark")))
    return _only(docs, found.where("n_hit = 0"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents out so that every stretch follows the source weights."""
    return mixing.in_mixed_order(docs, mixing.mix_sources(docs, mixing.tempered_weights(docs)))


def write_training_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token store in mixed order and describe each document read back from it.

    Places in the mix depend on ids and sources alone, so they are derived
    again here rather than taken from the order in which files are read.
    """
    places = mixing.mix_sources(docs, mixing.tempered_weights(docs)).select(F.col("doc_id").alias("_id"), "position")
    placed = docs.select("doc_id", "text").join(places, F.col("doc_id") == F.col("_id"))
    store = new_run_dir(spark, "tokens")
    tokens.write_tokens(spark, placed, default_tokenizer(), END_ID, store, order="position")
    return describe_tokens(tokens.read_tokens(spark, store))


STAGES = [
    ("quality rules", keep_good),
    ("near copies", keep_one_of_each),
    ("decontamination", drop_benchmark_text),
    ("mixing", mix),
    ("token output", write_training_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the last one's result."""
    docs, folder = spark.read.parquet(table_path(spark, sf_dir, "documents")), new_run_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_and_read(spark, stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
