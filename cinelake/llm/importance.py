"""Draw documents that resemble a target corpus, by importance resampling.

Words (or runs of them) are hashed into buckets, and a bucket's gain says how
much more common it is in the target than in the corpus. A document's weight is
the mean gain of its features. Noise with a Gumbel distribution, repeatable per
document, turns the largest sums of weight and noise into a weighted draw
without replacement.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.numbering import number_in_order
from cinelake.llm.words import in_pieces, letter_words
from cinelake.plans.store import write_and_read
from cinelake.session import new_run_dir

BUCKETS = 10_000
# Bytes of text whose features are hashed together.
PIECE = 1 << 22


@functools.cache
def _steps() -> np.ndarray:
    """The CRC-32 register after each byte value, from the reversed polynomial."""
    register = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        register = (register >> np.uint32(1)) ^ (register & np.uint32(1)) * np.uint32(0xEDB88320)
    return register


def crc32_of_each(features: list[bytes]) -> np.ndarray:
    """Unsigned CRC-32 of every feature.

    Features of equal length form one matrix of bytes, and all its checksums
    advance together, one column at a time.
    """
    lengths = np.fromiter(map(len, features), np.int64, len(features))
    order, found = np.argsort(lengths, kind="stable"), np.zeros(len(features), np.uint32)
    for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if features else []:
        letters = np.frombuffer(b"".join([features[i] for i in rows]), np.uint8).reshape(len(rows), lengths[rows[0]])
        register = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in np.ascontiguousarray(letters.T):
            register = _steps()[(register ^ column) & np.uint32(255)] ^ (register >> np.uint32(8))
        found[rows] = ~register
    return found


def word_runs(words: list[bytes], longest_run: int) -> list[bytes]:
    """All runs of one to ``longest_run`` consecutive words, joined by a space, repeats included."""
    runs = (zip(*(words[i:] for i in range(size)), strict=False) for size in range(2, longest_run + 1))
    return words + [b" ".join(run) for same in runs for run in same]


def hashed_features(docs: DataFrame, buckets: int = BUCKETS, longest_run: int = 1) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and the bucket of every feature (as packed integers)."""
    kind = np.min_scalar_type(buckets - 1)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in in_pieces(batches, "text", PIECE):
            words = [letter_words(text or b"") for text in rows["text"]]
            found = [word_runs(w, longest_run) for w in words]
            distinct = list(set().union(*found))
            bucket = dict(zip(distinct, (crc32_of_each(distinct) % np.uint32(buckets)).tolist(), strict=True))
            packed = [np.fromiter(map(bucket.__getitem__, f), kind, len(f)).tobytes() for f in found]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "n_words": [*map(len, words)], "n_features": [*map(len, found)], "buckets": packed})

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInPandas(measure, "doc_id long, n_words long, n_features long, buckets binary")


def bucket_counts(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of the whole table fall into each bucket (``buckets`` numbers reach the driver)."""
    kind = np.min_scalar_type(buckets - 1)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch["buckets"]:
                total += np.bincount(np.frombuffer(packed, kind), minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    counted = features.select("buckets").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros(buckets, np.int64)
    found[counted["bucket"].to_numpy(np.int64)] = counted["n"]
    return found


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in target and corpus, with one added to every bucket."""
    sizes = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * sizes[0] / ((s + 1) * sizes[1]))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)])


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of a Gumbel-distributed number that ``seed`` and ``key`` decide."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / F.lit(4294967296.0))))


def draw_similar(
    spark: SparkSession, docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20,
    seed: int = 2024, buckets: int = BUCKETS, longest_run: int = 1,
) -> DataFrame:
    """Draw ``percent`` of the documents with ``min_words`` words or more, favouring those like ``target``.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` (1 for
    the highest score, ties to the smaller id; null if not drawn) for every row
    of ``docs``. ``target`` needs a column ``text``. A null or empty text has no
    features and weighs 0; a null id counts as empty text in the noise; repeated
    rows are drawn one by one; an empty target favours rare words alone.
    """
    folder = new_run_dir(spark, "drawn")
    features = write_and_read(spark, hashed_features(docs, buckets, longest_run), f"{folder}/features")
    wanted = hashed_features(target.select(F.lit(None).alias("doc_id"), "text"), buckets, longest_run)
    gains, kind = bucket_gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets)), np.min_scalar_type(buckets - 1)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            weights = [int(gains[np.frombuffer(b, kind)].sum()) // max(len(b) // kind.itemsize, 1) for b in batch["buckets"]]
            yield batch[["doc_id", "n_words", "n_features"]].assign(weight=weights)

    weighed = features.mapInPandas(weigh, "doc_id long, n_words long, n_features long, weight long")
    scored = weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)).withColumn("able", F.col("n_words") >= min_words)
    ranked = number_in_order(spark, scored, [F.desc("able"), F.desc("score"), F.asc("doc_id")], "rank", f"{folder}/ranked")
    drawn = features.where(F.col("n_words") >= min_words).count() * percent // 100
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
