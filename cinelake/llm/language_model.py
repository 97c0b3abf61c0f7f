"""Score texts with a hidden Markov language model learned from the corpus.

Every word belongs to one of a fixed number of classes (by hash). Hidden
states follow each other with learned chances and emit classes; within its
class a word has its share of the corpus. So the model's arrays keep one size
however many words there are, while the counts behind them cover every word.

Texts are coded once, in chunks that each have their own list of words. Words
are counted over all chunks, and each chunk gets the counts of its words back.
Training reads only the coded chunks: every task sums the expected counts of
its sequences, Spark adds up the tasks' sums, and the driver holds one row per
class.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.words import in_pieces
from cinelake.plans.store import write_and_read
from cinelake.session import new_run_dir

STATES = 6
CLASSES = 8192
PASSES = 5
# Training treats stretches of this many tokens as sequences of their own.
STRETCH = 256
# Weight, in tokens, of the corpus-wide class shares in every state's shares.
SMOOTHING = 1000.0
# Bytes of text in a chunk; a longer text has its own.
CHUNK = 1 << 22
# Ends every text. No word is a space.
END = b" "

CHUNKS = "doc_ids array<string>, held_out array<boolean>, lengths array<int>, words array<binary>, learned array<long>, codes binary"


def code_texts(docs: DataFrame) -> DataFrame:
    """Chunks of coded texts from ``doc_id``, ``text`` and ``held_out``.

    ``codes`` are places in ``words``, text after text, each closed by the end
    token; ``learned`` counts each word in the chunk's texts that are not held out.
    """

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in in_pieces(batches, "text", CHUNK):
            texts = [[*(text or b"").lower().split(), END] for text in rows["text"]]
            # By first occurrence, so that common words have small codes, which compress well.
            words = list(dict.fromkeys(itertools.chain.from_iterable(texts)))
            place = dict(zip(words, range(len(words)), strict=True))
            codes = [np.fromiter(map(place.__getitem__, t), np.uint32, len(t)) for t in texts]
            learned = np.zeros(len(words), np.int64)
            known = [c for c, held in zip(codes, rows["held_out"], strict=True) if not held]
            if known:
                learned = np.bincount(np.concatenate(known), minlength=len(words))
            yield pd.DataFrame([{
                "doc_ids": rows["doc_id"].tolist(), "held_out": rows["held_out"].tolist(),
                "lengths": [*map(len, texts)], "words": words, "learned": learned, "codes": np.concatenate(codes).tobytes(),
            }])

    return docs.select("doc_id", F.col("text").cast("binary"), "held_out").mapInPandas(code, CHUNKS)


@dataclass
class Model:
    """Shares of first states, of next states per state, and of classes per state (class by row)."""

    first: np.ndarray
    follow: np.ndarray
    emit: np.ndarray


def starting_model(shares: np.ndarray, states: int, seed: int = 0) -> Model:
    """States that mostly follow themselves and emit classes by ``shares``, each with its own noise."""
    noisy = shares[:, None] * np.random.default_rng(seed).uniform(0.5, 1.5, (len(shares), states))
    follow = np.full((states, states), 0.1 / max(states - 1, 1))
    np.fill_diagonal(follow, 0.9)
    return Model(np.full(states, 1 / states), follow / follow.sum(1, keepdims=True), noisy / noisy.sum(0))


def _step_by_step(classes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``classes`` with all sequences' first tokens first, then all second ones, and so on.

    Within a step, longer sequences come first. Also returns each sequence's
    place in that order and where the steps start.
    """
    order = np.argsort(-lengths, kind="stable")
    place = np.empty(len(lengths), np.int64)
    place[order] = np.arange(len(lengths))
    active = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), side="right")
    edges = np.append(0, np.cumsum(active))
    step = np.arange(len(classes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    dealt = np.empty_like(classes)
    dealt[edges[step] + np.repeat(place, lengths)] = classes
    return dealt, place, edges


def log_likelihoods(model: Model, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Natural log of each sequence's chance, by the forward recursion scaled at every step."""
    dealt, place, edges = _step_by_step(classes, lengths)
    total, ones = np.zeros(len(lengths)), np.ones(len(model.first))
    ahead = np.tile(model.first, (len(lengths), 1))
    for low, high in zip(edges[:-1], edges[1:], strict=True):
        state = ahead[: high - low] * model.emit[dealt[low:high]]
        scale = state @ ones
        total[: high - low] += np.log(scale)
        ahead = (state / scale[:, None]) @ model.follow
    return total[place]


def expected_counts(model: Model, classes: np.ndarray, lengths: np.ndarray) -> Model:
    """How often each state is expected first, after another state, and with each class (forward-backward).

    Shares are kept in single precision, which is ample for counts.
    """
    dealt, _, edges = _step_by_step(classes, lengths)
    first, follow, emit = (x.astype(np.float32) for x in (model.first, model.follow, model.emit))
    ones, emitted = np.ones(len(first), np.float32), emit[dealt]
    forward, counts = np.empty_like(emitted), np.zeros(model.follow.shape)
    ahead = np.tile(first, (len(lengths), 1))
    for low, high in zip(edges[:-1], edges[1:], strict=True):
        state = ahead[: high - low] * emitted[low:high]
        scale = (state @ ones)[:, None]
        emitted[low:high] /= scale
        forward[low:high] = state / scale
        ahead = forward[low:high] @ follow
    share, behind = forward.copy(), np.ones((len(lengths), len(first)), np.float32)
    for step in range(len(edges) - 2, 0, -1):
        low, high = edges[step : step + 2]
        coming = emitted[low:high] * behind[: high - low]
        before = slice(edges[step - 1], edges[step - 1] + high - low)
        counts += forward[before].T @ coming
        behind[: high - low] = coming @ follow.T
        share[before] *= behind[: high - low]
    of_class = [np.bincount(dealt, column, minlength=len(emit)) for column in share.T]
    return Model(share[: edges[1]].sum(0) if len(edges) > 1 else 0 * first, counts * model.follow, np.stack(of_class, axis=1))


def _stretches(lengths: np.ndarray) -> np.ndarray:
    """Lengths of the stretches that sequences of ``lengths`` are cut into, in order."""
    parts = -(-lengths // STRETCH)
    cut = np.full(parts.sum(), STRETCH)
    cut[np.cumsum(parts) - 1] = lengths - STRETCH * (parts - 1)
    return cut


def _improved(chunks: DataFrame, model: Model, shares: np.ndarray) -> Model:
    """One pass of Baum-Welch over all chunks."""
    classes, states = model.emit.shape
    names = [f"s{i}" for i in range(states)]

    def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((classes + states + 1, states))
        for batch in batches:
            for codes, of_word, lengths, held in zip(batch["codes"], batch["classes"], batch["lengths"], batch["held_out"], strict=True):
                mine = ~np.asarray(held, bool)
                emitted = np.asarray(of_word)[np.frombuffer(codes, np.uint32)][np.repeat(mine, lengths)]
                if len(emitted):
                    found = expected_counts(model, emitted, _stretches(np.asarray(lengths, np.int64)[mine]))
                    total += np.vstack([found.emit, found.follow, found.first])
        used = np.flatnonzero(total.any(1))
        yield pd.DataFrame(total[used], columns=names).assign(row=used)

    sums = chunks.select("codes", "classes", "lengths", "held_out").mapInPandas(expect, ", ".join(f"{n} double" for n in names) + ", row long")
    found = sums.groupBy("row").agg(*(F.sum(n).alias(n) for n in names)).toPandas()
    total = np.zeros((classes + states + 1, states))
    total[found["row"].to_numpy(np.int64)] = found[names]
    emit = total[:classes] + SMOOTHING * shares[:, None]
    follow, first = total[classes:-1] + 1, total[-1] + 1
    return Model(first / first.sum(), follow / follow.sum(1, keepdims=True), emit / emit.sum(0))


def score_texts(
    spark: SparkSession, docs: DataFrame, held_out: Column, states: int = STATES, classes: int = CLASSES, passes: int = PASSES
) -> DataFrame:
    """Log10 chances of all texts under a single-word and a hidden Markov model.

    Both learn from the documents for which ``held_out`` is not true. Tokens are
    the words between ASCII white space, A-Z lower-cased, and one end per text;
    a null text has only the end. Returns ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens that training texts hold), ``train_tokens``,
    ``base_score`` (single words, with one added to every count and one count
    for all unknown words) and ``score`` for every row, repeated ones included.
    With nothing to learn from, every word is as likely as any other.
    """
    folder = new_run_dir(spark, "language-model")
    texts = docs.select(F.col("doc_id").cast("string"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    class_of = F.transform("words", lambda word: F.pmod(F.xxhash64(word), F.lit(classes)).cast("int"))
    coded = code_texts(texts).withColumn("chunk", F.monotonically_increasing_id()).withColumn("classes", class_of)
    chunks = write_and_read(spark, coded, f"{folder}/chunks")

    listed = chunks.select("chunk", F.posexplode(F.arrays_zip("words", "learned", "classes")).alias("at", "word"))
    # A word has one row per chunk, so even the most common ones are a small part of all rows.
    everywhere = Window.partitionBy("word.words")
    counted = listed.select(
        "chunk", "at", F.col("word.classes").alias("class"), F.sum("word.learned").over(everywhere).alias("n"),
        F.col("word.learned").alias("here"), (F.min("chunk").over(everywhere) == F.col("chunk")).alias("first"),
    )
    vocabulary = write_and_read(spark, counted, f"{folder}/vocabulary")
    of_class = vocabulary.groupBy("class").agg(F.sum("here").alias("tokens"), F.count_if(F.col("first") & (F.col("n") > 0)).alias("words")).toPandas()
    tokens, words = np.zeros((2, classes), np.int64)
    tokens[of_class["class"]], words[of_class["class"]] = of_class["tokens"], of_class["words"]
    room = tokens + words + 1  # one more for the class's unknown words
    shares = room / room.sum()

    model = starting_model(shares, states)
    for _ in range(passes):
        model = _improved(chunks, model, shares)

    every, distinct = int(tokens.sum()), int(words.sum())

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                codes, lengths = np.frombuffer(row.codes, np.uint32), np.asarray(row.lengths, np.int64)
                seen, of_word, starts = np.asarray(row.counts), np.asarray(row.classes), np.cumsum(lengths) - lengths
                alone = np.log10((seen + 1) / (every + distinct + 1))
                in_class = np.log10((seen + 1) / room[of_word])
                chain = log_likelihoods(model, of_word[codes], lengths) / np.log(10)
                yield pd.DataFrame({
                    "doc_id": row.doc_ids, "held_out": row.held_out, "n_tokens": lengths,
                    "n_known": np.add.reduceat((seen > 0)[codes].astype(np.int64), starts), "train_tokens": every,
                    "base_score": np.add.reduceat(alone[codes], starts), "score": chain + np.add.reduceat(in_class[codes], starts),
                })

    looked_up = vocabulary.groupBy("chunk").agg(F.array_sort(F.collect_list(F.struct("at", "n")))["n"].alias("counts"))
    scored = chunks.drop("words", "learned").join(looked_up, "chunk").mapInPandas(
        score, "doc_id string, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
    return scored.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
