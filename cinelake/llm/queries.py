"""The training-data operations applied to landed tables with production settings.

Each function takes the session and the folder that holds the tables, and
returns one row per document, page or conversation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import contamination, importance, jaccard, language_model, licenses, mixing, quality, repeats, sharding, tokens, urls
from cinelake.plans.store import write_and_read
from cinelake.session import new_run_dir, table_path

END_ID = 2
SHARDS = 8
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(spark, folder, name))


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mix that favours small sources."""
    docs = _table(spark, folder, "documents")
    return mixing.mix_sources(docs, mixing.tempered_weights(docs))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard (0 to 7, nearly equal bytes) and slot in it."""
    dealt = sharding.shard_by_bytes(_table(spark, folder, "documents"), shards=SHARDS)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def describe_tokens(stored: DataFrame) -> DataFrame:
    """Place, length and checksum of each document read from a token store."""
    return stored.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store and describe each one as read back from it."""
    store = new_run_dir(spark, "tokens")
    tokens.write_tokens(spark, _table(spark, folder, "documents"), default_tokenizer(), END_ID, store)
    return describe_tokens(tokens.read_tokens(spark, store))


def filter_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's address."""
    model = urls.train_url_model(urls.labelled_urls(spark))
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return urls.filter_urls(pages, URL_RULES, model).select("page_id", "host", "path", "rule", "verdict", "block_score")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics of every document, and whether rules and trees keep it."""
    measured = quality.text_statistics(_table(spark, folder, "documents"))
    statistics = write_and_read(spark, measured, new_run_dir(spark, "quality"))
    model = quality.train_quality_model(statistics, _table(spark, folder, "labels"))
    return quality.judge_quality(statistics, model).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "good"
    )


def scan_document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.scan_licenses(_table(spark, folder, "documents")).drop("notices")


def decontaminate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark text in every document, in words and items."""
    found = contamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    listed = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(listed, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_ids").cast("long").alias("n_near_items"),
    )


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard.similar_groups(spark, _table(spark, folder, "documents"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without passages of 400 bytes that occur elsewhere."""
    found = repeats.remove_repeats(spark, _table(spark, folder, "documents"))
    text = F.make_valid_utf8(F.col("kept").cast("string"))  # a cut may fall inside a character
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.length(text).cast("long").alias("n_kept"),  # in characters, as the table's n_chars
        text.alias("kept_text"),
    )


def draw_benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    return importance.draw_similar(spark, _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a language model of six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.score_texts(spark, _table(spark, folder, "documents"), held_out)
