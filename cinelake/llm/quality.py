"""Reject low-quality documents with fixed rules and gradient-boosted trees.

Both look at statistics of the whole text: repeated lines and phrases, symbol
noise, capitals, word lengths. The trees are trained here, on labelled
documents, and are stored as flat numpy arrays so that a batch of documents is
scored one tree level at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Labelled documents used for training at most; more change the trees very little.
MAX_LABELLED = 20_000
# A document goes only if the trees give it less than this chance of being good.
MIN_GOOD = 0.2
SYMBOLS = "#*$%&|<>"
_SPACE = " \t\n\r\x0b\x0c"

STATISTICS = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_distinct_words long, n_capitals long, n_digits long, n_marks long"
)

# Model inputs, with the direction in which each may move the score (0: either).
FEATURES = {
    "n_symbols / (n_words + 1)": -1,
    "n_dup_lines / (n_lines + 1)": -1,
    "n_repeat_words / (n_words + 1)": -1,
    "n_capitals / (word_chars + 1)": -1,
    "n_digits / (word_chars + 1)": 0,
    "n_marks / (n_words + 1)": 0,
    "n_distinct_words / (n_words + 1)": 0,
    "word_chars / (n_words + 1)": 0,
    "ln(n_words + 1)": 0,
}


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """How many words lie in a ``width``-word window that occurs at least twice."""
    windows = list(zip(*(words[i:] for i in range(width)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    found = Counter(windows)
    starts = np.flatnonzero([found[w] > 1 for w in windows])
    return len(np.unique(starts[:, None] + np.arange(width)))


def _statistics_of(text: str) -> tuple[int, ...]:
    raw = text.encode()
    words = raw.split()  # on the six ASCII white-space characters
    chars = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    lines = [line for line in text.split("\n") if line.strip(_SPACE)]
    return (
        len(words),
        len(text) - int(chars[[ord(c) for c in _SPACE]].sum()),
        int(chars[[ord(c) for c in SYMBOLS]].sum()),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(set(words)),
        int(chars[65:91].sum()),
        int(chars[48:58].sum()),
        int(chars[33:48].sum() + chars[58:65].sum() + chars[91:97].sum() + chars[123:127].sum()),
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """One row of ``STATISTICS`` per document, over its whole text (null: no words)."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in STATISTICS.split(", ")]
        for batch in batches:
            rows = [(doc, *_statistics_of(text or "")) for doc, text in zip(batch["doc_id"], batch["text"], strict=True)]
            yield pd.DataFrame(rows, columns=names)

    return docs.select("doc_id", "text").mapInPandas(measure, STATISTICS)


@dataclass
class Trees:
    """Complete binary trees of equal depth; node ``i`` has children ``2i + 1`` and ``2i + 2``."""

    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes)
    value: np.ndarray  # (trees, leaves)
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Chance of the positive class for each row of ``x``."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(inner.bit_length()):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def train_trees(
    x: np.ndarray, y: np.ndarray, directions: list[int], trees: int = 40, depth: int = 3, rate: float = 0.3, bins: int = 64
) -> Trees:
    """Boost trees on the logistic loss.

    A feature with direction 1 can only raise the score as it grows, one with
    -1 only lower it: splits against the direction are not taken, and both
    sides of a split are kept apart by bounds on all leaves below them.
    """
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T, strict=True)], axis=1)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base, inner = float(np.log(share / (1 - share))), 2**depth - 1
    total = np.full(len(y), base)
    out = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), base)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = y - p, p * (1 - p)
        node, bounds = np.zeros(len(y), np.int64), {0: (-np.inf, np.inf)}
        for at in range(inner):
            low, high = bounds[at]
            mine = np.flatnonzero(node == at)
            best = (1e-6, 0, np.inf, 0.0)
            for f, direction in enumerate(directions):
                g = np.bincount(binned[mine, f], slope[mine], minlength=len(cuts[f]) + 1).cumsum()
                h = np.bincount(binned[mine, f], bend[mine], minlength=len(cuts[f]) + 1).cumsum()
                left, right = (np.clip(a / (b + 1), low, high) for a, b in ((g[:-1], h[:-1]), (g[-1] - g[:-1], h[-1] - h[:-1])))
                gain = g[:-1] * left - (h[:-1] + 1) * left**2 / 2 + (g[-1] - g[:-1]) * right - (h[-1] - h[:-1] + 1) * right**2 / 2
                whole = np.clip(g[-1] / (h[-1] + 1), low, high)
                gain -= g[-1] * whole - (h[-1] + 1) * whole**2 / 2
                gain[(direction * (right - left) < 0) | (np.minimum(h[:-1], h[-1] - h[:-1]) < 1)] = 0
                if len(gain) and gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = (gain[k], f, cuts[f][k], direction * (left[k] + right[k]) / 2)
            _, f, cut, middle = best
            out.feature[tree, at], out.threshold[tree, at] = f, cut
            node[mine] = 2 * at + 1 + (x[mine, f] > cut)
            sides = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((-middle, high), (low, -middle))}
            bounds[2 * at + 1], bounds[2 * at + 2] = sides[directions[f] if np.isfinite(cut) else 0]
        for leaf in range(inner + 1):
            mine = node == leaf + inner
            value = slope[mine].sum() / (bend[mine].sum() + 1)
            out.value[tree, leaf] = rate * np.clip(value, *bounds[leaf + inner])
        total += out.value[tree, node - inner]
    return out


def features(statistics: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns and the model inputs as the array ``x``."""
    return statistics.select(*keep, F.array(*(F.expr(f).cast("double") for f in FEATURES)).alias("x"))


def train_quality_model(statistics: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> Trees | None:
    """Trees that tell good (``quality`` 1) from bad documents, or None without both kinds.

    Learns from at most ``most`` labelled documents, chosen by a hash of ``doc_id``.
    """
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    # The smallest hashes are wanted. All rows above a bound that leaves half as many again go before the
    # sort, so tasks don't each send their own smallest ones to the driver.
    labelled = statistics.join(known, "doc_id")
    share = min(1.0, 1.5 * most / max(labelled.count(), 1))
    near = labelled.where(F.xxhash64("doc_id") <= int(share * (2**64 - 1)) - 2**63) if share < 1 else labelled
    sample = features(near, "doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).toPandas()
    if sample["quality"].nunique() < 2:
        return None
    return train_trees(np.stack(sample["x"].to_list()), sample["quality"].to_numpy(float), list(FEATURES.values()))


def judge_quality(statistics: DataFrame, model: Trees | None) -> DataFrame:
    """``statistics`` with ``base_failed``, ``good`` (the model's chance) and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of the words in
    repeated three-word windows. Without a model only these rules decide.
    """

    @F.pandas_udf("double")
    def chance(x: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(x.to_list())) if len(x) else [], dtype=float)

    x = F.array(*(F.expr(f).cast("double") for f in FEATURES))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    judged = statistics.withColumn("base_failed", failed).withColumn("good", chance(x) if model else F.lit(1.0))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("good") >= MIN_GOOD))
