"""Find stretches of a text whose words repeat with a fixed period, and cut the repeats.

A run is a stretch of at least two periods that no neighbouring word extends.
For every period p, places 0, p, 2p, ... of a text are compared with the places
p words later; a run of period p covers one of them, and over all periods there
are only n log n places. How far two places agree is answered in constant time:
a few words are compared until both places reach a sampled one, and the sampled
suffixes are sorted once. Only texts in which a comparison gets that far are
sorted at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.words import in_pieces

SHORTEST = 12
# Every difference modulo PERIOD is one between two members of COVER, so any two places
# reach sampled places after the same number of steps, fewer than PERIOD.
PERIOD = 31
COVER = np.array([1, 5, 11, 24, 25, 27])
# Bytes of text searched together, and pairs of places compared together.
PIECE = 1 << 20
PAIRS = 1 << 21


def _steps_to_sample() -> np.ndarray:
    """For two places (modulo PERIOD), the fewest steps after which both are sampled."""
    sampled = np.isin(np.arange(2 * PERIOD) % PERIOD, COVER)
    ahead = np.stack([sampled[r : r + PERIOD] for r in range(PERIOD)])
    return np.argmax(ahead[:, None, :] & ahead[None, :, :], axis=2)


_STEPS = _steps_to_sample()


class CommonLengths:
    """How many words from place ``i`` on equal those from place ``j`` on.

    The numbers in ``words`` must be positive but for numbers that occur once,
    which no comparison passes.
    """

    def __init__(self, words: np.ndarray):
        self.size = len(words)
        self.words = np.concatenate([words, words.min(initial=0) - 1 - np.arange(3 * PERIOD)])

    @cached_property
    def _suffixes(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """The order of the sampled suffixes, as each place's rank and minima of neighbours' common lengths."""
        places = np.flatnonzero(np.isin(np.arange(self.size + PERIOD) % PERIOD, COVER))
        opening = self._openings(places)
        order = np.lexsort(opening.T[::-1])
        ranks, width = [self._named(places[order], (opening[order[1:]] != opening[order[:-1]]).any(1))], PERIOD
        while ranks[-1].max() + 1 < len(places):  # two names side by side name twice the width
            first, second = ranks[-1][places], ranks[-1][np.minimum(places + width, len(self.words) - 1)]
            order = np.lexsort((second, first))
            ranks.append(self._named(places[order], (np.diff(first[order]) != 0) | (np.diff(second[order]) != 0)))
            width *= 2
        left, right = places[order[:-1]].copy(), places[order[1:]].copy()
        common = np.zeros(len(left), np.int64)
        for rank in ranks[-2::-1]:
            width //= 2
            same = rank[left] == rank[right]
            for counter in (left, right, common):
                counter[same] += width
        for _ in range(PERIOD):
            same = self.words[left] == self.words[right]
            for counter in (left, right, common):
                counter[same] += 1
        table = [common]
        while 2 ** len(table) <= len(common):
            half = 2 ** (len(table) - 1)
            table.append(np.minimum(table[-1][:-half], table[-1][half:]))
        return ranks[-1], table

    def _openings(self, places: np.ndarray) -> np.ndarray:
        """The first PERIOD words from each place on, as many to a number as fit."""
        numbers = self.words - self.words.min()
        bits = int(numbers.max()).bit_length()
        columns = []
        for first in range(0, PERIOD, 63 // bits):
            columns.append(np.zeros(len(places), np.int64))
            for step in range(first, min(first + 63 // bits, PERIOD)):
                columns[-1] = (columns[-1] << bits) | numbers[places + step]
        return np.stack(columns, axis=1)

    def _named(self, ordered: np.ndarray, differs: np.ndarray) -> np.ndarray:
        """Names of ``ordered`` places, counted up wherever one ``differs`` from the place before."""
        rank = np.zeros(len(self.words), np.int64)
        rank[ordered] = np.cumsum(np.append(0, differs))
        return rank

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        steps, found = _STEPS[i % PERIOD, j % PERIOD], np.zeros(len(i), np.int64)
        equal, sampled = np.arange(len(i)), []
        for step in range(PERIOD):
            there = steps[equal] == step
            sampled.append(equal[there])
            equal = equal[~there]
            equal = equal[self.words[i[equal] + step] == self.words[j[equal] + step]]
            found[equal] = step + 1
        deep = np.concatenate(sampled)
        if len(deep):
            rank, table = self._suffixes
            places = np.sort(rank[np.stack([i[deep], j[deep]]) + steps[deep]], axis=0)
            level = np.frexp(places[1] - places[0])[1] - 1
            for k in np.unique(level):
                mine = level == k
                low, high = places[:, mine]
                found[deep[mine]] += np.minimum(table[k][low], table[k][high - 2**k])
        return found


def find_runs(texts: list[np.ndarray], shortest: int = SHORTEST) -> tuple[np.ndarray, ...]:
    """All runs in texts of positive word numbers: text, start, length and period, in this order.

    A run is at least ``shortest`` words and two periods long, and its period is
    the smallest that it has.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    # A number that occurs once stands before, between and after the texts.
    walled = [np.array([-1])]
    for at, text in enumerate(texts):
        walled += [text, np.array([-2 - at])]
    words = np.concatenate(walled)
    starts = np.cumsum(sizes + 1) - sizes
    ahead, back = CommonLengths(words), CommonLengths(words[::-1])
    halves = sizes // 2
    text = np.repeat(np.arange(len(texts)), halves)
    period = np.arange(len(text)) - np.repeat(np.cumsum(halves) - halves, halves) + 1
    places = (sizes[text] - 1) // period
    found = [np.zeros((4, 0), np.int64)]
    for rows in np.split(np.arange(len(text)), np.flatnonzero(np.diff(np.cumsum(places) // PAIRS)) + 1):
        row, n = np.repeat(rows, places[rows]), places[rows]
        i = starts[text[row]] + (np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)) * period[row]
        same = words[i] == words[i + period[row]]
        i, row = i[same], row[same]
        p = period[row]
        right, left = ahead(i, i + p), back(len(words) - i - p, len(words) - i)
        long = left + right + p >= np.maximum(shortest, 2 * p)
        found.append(np.stack([text[row], i - left - starts[text[row]], left + right + p, p])[:, long])
    runs = np.concatenate(found, axis=1)
    # The same stretch is also found with every multiple of its smallest period.
    runs = runs[:, np.lexsort(runs[[3, 2, 1, 0]])]
    runs = runs[:, np.append(True, (np.diff(runs[:3]) != 0).any(0))[: runs.shape[1]]]
    return tuple(runs[:, np.lexsort(runs[[3, 1, 0]])])


def collapse_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` (start, length and period in words) and ``collapsed`` text of every document.

    Words stand between ASCII white space, case counts, and whole texts are
    searched. ``collapsed`` is the text without the words that any run repeats
    after its first period, joined by single spaces. Null and empty texts have
    no words, no runs and an empty ``collapsed``; every row gives one row.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in in_pieces(batches, "text", PIECE):
            texts = [(text or b"").split() for text in rows["text"]]
            number = {word: at for at, word in enumerate(set().union(*texts), 1)}
            text, start, length, period = find_runs([np.fromiter(map(number.__getitem__, t), np.int64, len(t)) for t in texts], shortest)
            cuts = np.searchsorted(text, np.arange(len(texts) + 1))
            collapsed, runs = [], []
            for at, words in enumerate(texts):
                mine = slice(cuts[at], cuts[at + 1])
                runs.append([x[mine] for x in (start, length, period)])
                if cuts[at] < cuts[at + 1]:
                    first, many, p = runs[-1]
                    ends = np.bincount(first + p, minlength=len(words) + 1) - np.bincount(first + many, minlength=len(words) + 1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(ends[:-1]) == 0)]
                collapsed.append(b" ".join(words))
            columns = dict(zip(("start", "length", "period"), zip(*runs, strict=True), strict=True))
            yield pd.DataFrame({"doc_id": rows["doc_id"], "n_words": [*map(len, texts)], **columns, "collapsed": collapsed})

    schema = "doc_id long, n_words long, start array<long>, length array<long>, period array<long>, collapsed binary"
    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInPandas(search, schema)
    return found.select("doc_id", "n_words", F.arrays_zip("start", "length", "period").alias("runs"), F.col("collapsed").cast("string"))


def describe_runs(collapsed: DataFrame) -> DataFrame:
    """Per document the number of runs, its longest run, and checksums of all runs and of the ``collapsed`` text.

    Of equally long runs the first counts, then the one with the smaller
    period. Runs are written as ``start,length,period`` lines.
    """
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run["length"].alias("length"), -run["start"], -run["period"])))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return collapsed.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest")["col2"]).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest")["col3"]).alias("period"), F.floor(1000 * F.col("longest.length") / -F.col("longest")["col3"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
