"""Group documents whose sets of word n-grams are similar, without missing a pair.

Two sets link when their Jaccard similarity is at least 75 %. Then at most a
quarter of either set is missing from the other, which is used twice:

1. Half of all n-grams (by hash) are counted over the corpus. A set with more
   than a quarter of its n-grams found nowhere else has no partner.
2. The others put their n-grams in one global order, rarest first. Partners
   share one of the first quarter (plus one), so only sets that meet there are
   compared. An n-gram's place in the order bounds how much the rest of the
   two sets can share, which rules out most sets without looking at pairs.
   Each set is compared with the most central set it meets.
3. Sets that could still link with one of another group are ordered anew among
   themselves, by all of their n-grams and without those that only one group
   has. The bounds are at their tightest then, and few pairs are left.

Equal sets are one set throughout, and large groups of near copies collapse
in the first comparison instead of being paired with each other.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.components import connected_components
from cinelake.plans.store import write_and_read
from cinelake.session import new_run_dir

NGRAM = 5
PERCENT = 75
# Sets up to this size are compared by all of their n-grams, larger ones by the
# half with even hashes, of which they surely hold more than a quarter.
SMALL = 512
# N-grams per counting group, which one task holds at a time.
GROUP_NGRAMS = 2_000_000
# Bytes of text that are hashed at once, up to the next white space.
PIECE = 1 << 18
_SPACE = re.compile(rb"\s")
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.cache
def _letters() -> np.ndarray:
    """A random number for every byte, A-Z as a-z; 0 for ASCII white space."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _ODD[0]) | np.uint64(1)
    values[65:91] = values[97:123]
    values[[32, *range(9, 14)]] = 0
    return values


@functools.cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of an odd base and of its inverse modulo 2**64."""
    base = int(_ODD[1])
    found = np.full((2, size), 1, np.uint64)
    found[0, 1:], found[1, 1:] = base, pow(base, -1, 1 << 64)
    return tuple(np.cumprod(found, axis=1, dtype=np.uint64))


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of the words between ASCII white space, A-Z lower-cased, in order.

    A word's hash is a polynomial in its bytes, taken from running sums over
    the text. Texts are cut into pieces of about ``PIECE`` bytes for that.
    """
    found, start = [], 0
    while start < len(text):
        cut = _SPACE.search(text, start + PIECE)
        end = cut.start() if cut else len(text)
        value = _letters()[np.frombuffer(text, np.uint8, end - start, start)]
        edges = np.flatnonzero(np.diff(value != 0, prepend=False, append=False))
        power, inverse = _powers(1 << max(13, (end - start).bit_length()))
        total = np.zeros(end - start + 1, np.uint64)
        np.cumsum(value * power[: end - start], out=total[1:])
        found.append(mix((total[edges[1::2]] - total[edges[::2]]) * inverse[edges[::2]]))
        start = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def ngram_hashes(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's n-grams; fewer than ``NGRAM`` words make one."""
    hashes = word_hashes((text or "").encode())
    if not len(hashes):
        return hashes
    if len(hashes) < NGRAM:
        hashes = np.concatenate([hashes, np.full(NGRAM - len(hashes), len(hashes), np.uint64)])
    count = len(hashes) - NGRAM + 1
    found = np.sort(mix(sum(hashes[k : k + count] * _ODD[k] for k in range(NGRAM))))
    return found[np.append(True, found[1:] != found[:-1])]


def _compared(hashes: np.ndarray, half: int) -> np.ndarray:
    """The n-grams that take part in a comparison; ``half`` 1: only even hashes."""
    return hashes[hashes % np.uint64(2) == 0] if half else hashes


def _halves(size: int) -> tuple[int, ...]:
    """Ways of comparison for a set of ``size``; sets that can link always share one."""
    return tuple(half for half in (0, 1) if (size <= SMALL * 4 // 3 if half == 0 else size > SMALL))


def ngram_sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``signature`` (equal for equal sets) of each document."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [ngram_hashes(t) for t in batch["text"]]
            signature = [int(mix(s).sum(dtype=np.uint64)) - (1 << 63) for s in sets]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets], "signature": signature})

    return docs.select("doc_id", "text").mapInPandas(measure, "doc_id long, n_shingles long, signature long")


def _unshared(docs: DataFrame, groups: int) -> DataFrame:
    """How many compared n-grams of each set (``signature``) are ``alone``: found in no other set.

    N-grams are counted in ``groups`` by hash. The answers go back packed, one
    row for each lot of texts that asked, so that a text's n-grams may lie in
    any number of groups.
    """

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 2000):
                sets = [s for s in (ngram_hashes(t) for t in batch["text"][at : at + 2000]) if len(s)]
                if not sets:
                    continue
                names = np.array([mix(s).sum(dtype=np.uint64) for s in sets])
                names, first = np.unique(names, return_index=True)
                lot = int(mix(names).sum(dtype=np.uint64)) - (1 << 63)
                for half in (0, 1):
                    mine = [(name, _compared(sets[i], half)) for name, i in zip(names, first, strict=True) if half in _halves(len(sets[i]))]
                    if not mine:
                        continue
                    hashes = np.concatenate([x for _, x in mine])
                    owner = np.repeat(np.array([name for name, _ in mine], np.uint64), [len(x) for _, x in mine])
                    group = ((hashes >> np.uint64(8)) % np.uint64(groups)).astype(np.int64)
                    order = np.argsort(group, kind="stable")
                    cuts = np.flatnonzero(np.diff(group[order], prepend=-1))
                    yield pd.DataFrame({
                        "half": half,
                        "group": group[order][cuts],
                        "lot": lot,
                        "hashes": [x.tobytes() for x in np.split(hashes[order], cuts[1:])],
                        "owners": [x.tobytes() for x in np.split(owner[order], cuts[1:])],
                    })

    def count(found: pd.DataFrame) -> pd.DataFrame:
        hashes, owners = (np.frombuffer(b"".join(found[c]), np.uint64) for c in ("hashes", "owners"))
        asked = np.repeat(found["lot"].to_numpy(), found["hashes"].map(len) // 8)
        order = np.lexsort((owners, hashes))
        hashes, owners, asked = hashes[order], owners[order], asked[order]
        new = np.diff(hashes, prepend=~hashes[:1]) != 0
        fresh = new | (np.diff(owners, prepend=~owners[:1]) != 0)  # once per n-gram and set
        owners, asked, new = owners[fresh], asked[fresh], new[fresh]
        alone = new & np.append(new[1:], True)
        _, first, nth = np.unique(owners ^ mix(asked.view(np.uint64)), return_index=True, return_inverse=True)
        order = np.argsort(asked[first], kind="stable")
        names, lots, counts = owners[first][order], asked[first][order], np.bincount(nth, alone).astype(np.int64)[order]
        cuts = np.flatnonzero(np.append(True, lots[1:] != lots[:-1]))
        return pd.DataFrame({
            "lot": lots[cuts],
            "half": found["half"].iloc[0],
            "names": [x.tobytes() for x in np.split(names, cuts[1:])],
            "counts": [x.tobytes() for x in np.split(counts, cuts[1:])],
        })

    def add(answers: pd.DataFrame) -> pd.DataFrame:
        names, nth = np.unique(np.frombuffer(b"".join(answers["names"]), np.uint64), return_inverse=True)
        total = np.bincount(nth, np.frombuffer(b"".join(answers["counts"]), np.int64)).astype(np.int64)
        return pd.DataFrame({"signature": (names ^ np.uint64(1 << 63)).view(np.int64), "half": answers["half"].iloc[0], "alone": total})

    dealt = docs.select("text").mapInPandas(deal, "half int, group long, lot long, hashes binary, owners binary")
    answers = dealt.groupBy("half", "group").applyInPandas(count, "lot long, half int, names binary, counts binary")
    # Equal texts of several lots have their n-grams counted for one of them.
    counted = answers.groupBy("lot", "half").applyInPandas(add, "signature long, half int, alone long")
    return counted.groupBy("signature", "half").agg(F.sum("alone").alias("alone"))


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose sets link."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(left, right, strict=True):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            shared = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * shared >= PERCENT * (len(x) + len(y) - shared))
        return pd.Series(out, dtype=bool)

    left, right = (sets.select(F.col("node").alias(c), F.col("hashes").alias(f"{c}_hashes")) for c in ("a", "b"))
    return pairs.join(left, "a").join(right, "b").where(similar("a_hashes", "b_hashes")).select("a", "b")


def _meeting_points(sets: DataFrame, halves: Callable[[int], tuple[int, ...]] = _halves) -> DataFrame:
    """``ngram``, ``node`` and ``size`` for the rarest quarter (plus one) of every set's n-grams.

    With a column ``component``, only n-grams of several components count as
    shared, since links inside a component are not looked for.

    ``at`` counts the set's n-grams that come before this one in the order.
    ``central`` is the mean number of sets that hold the node's n-grams. In a
    family of edited copies it is highest for the text they were made from.
    """

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for node, size, raw in zip(batch["node"], batch["size"], batch["hashes"], strict=True):
                for half in halves(size):
                    found = _compared(np.frombuffer(raw, np.uint64), half)
                    yield pd.DataFrame({"half": half, "ngram": found.view(np.int64), "node": node, "size": size, "total": len(found)})

    each = sets.select("node", "size", "hashes").mapInPandas(compared, "half int, ngram long, node long, size long, total long")
    holders, several = [F.count(F.lit(1)).alias("sets")], F.col("sets") > 1
    if "component" in sets.columns:
        each = each.join(sets.select("node", "component"), "node")
        holders += [F.min("component").alias("low"), F.max("component").alias("high")]
        several = F.col("low") < F.col("high")
    counts = each.groupBy("half", "ngram").agg(*holders).where(several).select("half", "ngram", "sets")
    shared = each.join(counts, ["half", "ngram"])
    # N-grams of one set only come first in the order and meet nobody.
    mine = shared.groupBy("half", "node").agg(
        F.array_sort(F.collect_list(F.struct("sets", "ngram"))).alias("ordered"), F.first("size").alias("size"), F.first("total").alias("total"),
        (F.sum("sets") / F.first("total")).alias("central"),
    )
    alone = F.col("total") - F.size("ordered")
    first = F.floor(F.col("size") * (100 - PERCENT) / 100) + 1 - alone
    placed = mine.where(first > 0).select(
        "half", "node", "size", "central", alone.alias("alone"), F.posexplode(F.slice("ordered", 1, first.cast("int"))["ngram"]).alias("nth", "ngram")
    )
    return placed.withColumn("at", F.col("alone") + F.col("nth")).drop("alone", "nth")


def _spare(size: str, at: str) -> Column:
    """What a set adds to a pair's chance to link; the two values must not sum to less than 0.

    At the first n-gram that two sets share, each has ``at`` n-grams that the
    other lacks. That bounds the similarity of the pair from above.
    """
    return (100 - PERCENT) * F.col(size) - (100 + PERCENT) * F.col(at)


def _can_reach(size: str, at: str, other_size: Column) -> Column:
    """Whether the n-grams from ``at`` on are enough to link with a set of ``other_size``."""
    return (100 + PERCENT) * (F.col(size) - F.col(at)) >= PERCENT * (F.col(size) + other_size)


def _with_partner(meet: DataFrame) -> DataFrame:
    """The rows of ``meet`` that could link with some set at the same n-gram, by the best values there.

    With a column ``component``, n-grams that only one component has go too.
    """
    key = ["half", "ngram"]
    bounds = [F.max(_spare("size", "at")).alias("most"), F.min("size").alias("least"), F.count(F.lit(1)).alias("rows")]
    several = F.col("rows") > 1
    if "component" in meet.columns:
        bounds += [F.min("component").alias("low"), F.max("component").alias("high")]
        several = F.col("low") < F.col("high")
    best = meet.groupBy(*key).agg(*bounds).where(several).select(*key, "most", "least")
    possible = (_spare("size", "at") + F.col("most") >= 0) & _can_reach("size", "at", F.col("least"))
    return meet.join(best, key).where(possible).select(*meet.columns)


def similar_groups(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    The component is the smallest ``doc_id`` that can be reached over links,
    itself included. Texts without words (null, empty) link with nothing.
    Equal texts and repeated rows always share a component.
    """
    folder = new_run_dir(spark, "similar")
    members = write_and_read(spark, ngram_sets(docs), f"{folder}/members")
    classes = members.where("n_shingles > 0").groupBy("signature").agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("size"))
    total = members.agg(F.sum("n_shingles")).first()[0] or 0
    counted = _unshared(docs, total // GROUP_NGRAMS + 1)
    few_alone = F.col("alone") * 100 <= F.col("size") * (100 - PERCENT)
    possible = classes.join(counted, "signature").where(few_alone).select("node", "size").distinct()

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"node": batch["node"], "size": batch["size"], "hashes": [ngram_hashes(t).tobytes() for t in batch["text"]]})

    chosen = docs.select("doc_id", "text").join(possible, F.col("doc_id") == F.col("node")).dropDuplicates(["node"])
    sets = write_and_read(spark, chosen.select("node", "size", "text").mapInPandas(collect, "node long, size long, hashes binary"), f"{folder}/sets")
    meet = write_and_read(spark, _with_partner(_meeting_points(sets)), f"{folder}/meet")

    centre = F.struct("central", (-F.col("node")).alias("minus"))
    best = meet.groupBy("half", "ngram").agg(F.max(centre).alias("best"))
    nearest = meet.join(best, ["half", "ngram"]).groupBy("node").agg((-F.max("best")["minus"]).alias("to")).where("to <> node")
    links = write_and_read(spark, _linked(nearest.toDF("a", "b"), sets), f"{folder}/near")

    # Sets that already share a component need no further comparison.
    known = connected_components(links)
    placed = meet.join(known, "node", "left").withColumn("component", F.coalesce("component", "node"))
    # What the first pass removes can leave others without a partner.
    unsettled = _with_partner(_with_partner(placed)).select("node", "component").distinct()
    among = write_and_read(spark, sets.join(unsettled, "node"), f"{folder}/unsettled")
    again = _meeting_points(among, lambda size: (0,)).join(among.select("node", "component"), "node")
    open_ = _with_partner(_with_partner(again))
    other = open_.select(
        "half", "ngram", F.col("node").alias("b"), F.col("size").alias("b_size"), F.col("at").alias("b_at"), F.col("component").alias("b_component")
    )
    fits = (
        (F.col("component") != F.col("b_component"))
        & (F.col("node") < F.col("b"))
        & (_spare("size", "at") + _spare("b_size", "b_at") >= 0)
        & _can_reach("size", "at", F.col("b_size"))
        & _can_reach("b_size", "b_at", F.col("size"))
    )
    rest = open_.join(other, ["half", "ngram"]).where(fits).select(F.col("node").alias("a"), "b").distinct()
    found = connected_components(links.union(_linked(rest, sets))).withColumnRenamed("node", "_node")

    named = members.join(classes.select(F.col("signature").alias("_signature"), "node"), (F.col("signature") == F.col("_signature")) & (F.col("n_shingles") > 0), "left")
    return named.join(found, F.col("node") == F.col("_node"), "left").select("doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id"))
