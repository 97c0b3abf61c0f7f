"""Remove long byte strings that occur more than once in a corpus.

A byte goes when some ``length``-byte string that covers it also starts
anywhere else. Deciding this needs all equal suffix beginnings side by side,
which is done in blocks. A sparse cover sample of positions is chosen by
content, so that equal strings hold a sampled position at the same offset.
Suffixes are then dealt into buckets by what stands at their sampled position,
and each bucket is resolved on its own:

* a sampled position whose surroundings occur once settles all suffixes that
  rely on it as unrepeated;
* one whose whole stretch of suffixes occurs again settles them as repeated;
* only the suffixes in between, near the ends of repeated passages, are compared
  one by one.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.jaccard import mix
from cinelake.plans.store import write_and_read
from cinelake.session import new_run_dir

LENGTH = 400
# Longer texts are fingerprinted piece by piece.
PIECE = 1 << 20
# Text bytes per bucket, which one task holds at a time (about 1 % as entries).
BUCKET_BYTES = 64 << 20
_BASE = 0x9E3779B97F4A7C15
_LOW = np.uint64(0xFFFFFFFF)
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


@functools.lru_cache(maxsize=1)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    bases = (_BASE, pow(_BASE, -1, 1 << 64))
    return tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(count, b, np.uint64)]), dtype=np.uint64) for b in bases)


class Fingerprints:
    """Fingerprints of all substrings of a piece of text."""

    def __init__(self, raw: bytes) -> None:
        size = 1 << max(16, len(raw).bit_length())
        power, self.inverse = _powers(size)
        steps = _BYTES[np.frombuffer(raw, np.uint8)] * power[: len(raw)]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(steps, dtype=np.uint64)])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def windows(self, length: int) -> np.ndarray:
        """Fingerprint of the ``length`` bytes from each start."""
        sums = self.sums
        return mix((sums[length:] - sums[:-length]) * self.inverse[: len(sums) - length])


def _pieces(raw: bytes, length: int) -> Iterator[tuple[int, bytes]]:
    """Cut a text so that every ``length``-byte string starts in exactly one piece."""
    for at in range(0, len(raw) - length + 1, PIECE):
        yield at, raw[at : at + PIECE + length - 1]


def cover_sample(raw: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Stretches of suffix starts that rely on the same sampled position.

    Returns first and last start, a fingerprint of the text at the sampled
    position, and one of everything that the stretch covers. The sampled
    position is where, within each ``length``-byte string, the substring of half
    that length has the smallest fingerprint (leftmost on ties).
    """
    prints, half = Fingerprints(raw), (length + 1) // 2
    each = prints.windows(half)
    span, width = 1, length - half + 1
    least = (each & ~_LOW) | np.arange(len(each), dtype=np.uint64)
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    count = len(raw) - length + 1
    at = (np.minimum(least[:count], least[width - span : width - span + count]) & _LOW).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    last = np.append(first[1:], count) - 1
    whole = prints.of(first, last + length) + (last - first).astype(np.uint64) * np.uint64(_BASE)
    return first, last, each[at[first]], mix(whole + (at[first] - first).astype(np.uint64))


def _in_buckets(bucket: np.ndarray, columns: dict[str, np.ndarray]) -> pd.DataFrame:
    """One row per bucket with each column's values as bytes."""
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    packed = {name: [x.tobytes() for x in np.split(values[order], cuts[1:])] for name, values in columns.items()}
    return pd.DataFrame({"bucket": bucket[order][cuts], **packed})


def _stretches(docs: DataFrame, length: int, buckets: int) -> DataFrame:
    """``doc_id``, ``first``, ``last``, ``bucket`` of suffix stretches that repeat.

    ``repeated``: all of them do. ``open``: their suffixes must be compared, or
    serve as the other side of such a comparison.
    """

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                found = []
                for doc, text in zip(batch["doc_id"][at : at + 1000], batch["text"][at : at + 1000], strict=True):
                    for offset, raw in _pieces((text or "").encode(), length):
                        first, last, sample, whole = cover_sample(raw, length)
                        found.append((np.full(len(first), doc, np.int64), first + offset, last + offset, sample, whole))
                if not found:
                    continue
                doc, first, last, sample, whole = (np.concatenate(c) for c in zip(*found, strict=True))
                # Of stretches that repeat within these texts one stands for all, so that
                # a very common passage doesn't fill its bucket; the others are settled.
                _, one, nth, count = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
                state = np.where(count[nth] > 1, 2, 0).astype(np.uint8)
                state[one] = np.where(count > 1, 1, 0)
                bucket = (np.where(state == 2, mix(doc.view(np.uint64)), sample) >> np.uint64(8)) % np.uint64(buckets)
                columns = {"doc": doc, "first": first, "last": last, "sample": sample, "whole": whole, "state": state}
                yield _in_buckets(bucket.astype(np.int64), columns)

    kinds = {"doc": np.int64, "first": np.int64, "last": np.int64, "sample": np.uint64, "whole": np.uint64, "state": np.uint8}

    def resolve(found: pd.DataFrame) -> pd.DataFrame:
        doc, first, last, sample, whole, state = (np.frombuffer(b"".join(found[c]), kind) for c, kind in kinds.items())
        settled, mine = state == 2, np.flatnonzero(state < 2)
        _, one, nth, count = np.unique(whole[mine], return_index=True, return_inverse=True, return_counts=True)
        again = (count[nth] > 1) | (state[mine] == 1)
        _, place, total = np.unique(sample[mine], return_inverse=True, return_counts=True)
        unsure = ~again & (total[place] > 1)
        wanted = np.bincount(place, unsure, minlength=len(total))[place] > 0
        stands = np.zeros(len(mine), bool)
        stands[one] = True
        repeated, open_ = settled.copy(), np.zeros(len(doc), bool)
        repeated[mine], open_[mine] = again, wanted & (stands | unsure)
        keep = repeated | open_
        bucket = np.full(keep.sum(), found["bucket"].iloc[0])
        return pd.DataFrame({"doc_id": doc[keep], "first": first[keep], "last": last[keep], "bucket": bucket, "repeated": repeated[keep], "open": open_[keep]})

    blobs = ", ".join(f"{name} binary" for name in kinds)
    dealt = docs.select("doc_id", "text").mapInPandas(deal, f"bucket long, {blobs}")
    return dealt.groupBy("bucket").applyInPandas(resolve, "doc_id long, first long, last long, bucket long, repeated boolean, open boolean")


def _compared(docs: DataFrame, stretches: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``first``, ``last`` of the runs of repeated suffixes within open stretches."""
    wanted = stretches.where("open").groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct("first", "last", "bucket")).alias("spans"))

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"], strict=True):
                spans = sorted((s["first"], s["last"], s["bucket"]) for s in spans)
                for offset, raw in _pieces(text.encode(), length):
                    prints = Fingerprints(raw).windows(length)
                    here = [s for s in spans if offset <= s[0] < offset + PIECE]
                    rows += [(bucket, doc, first, prints[first - offset : last - offset + 1].tobytes()) for first, last, bucket in here]
            yield pd.DataFrame(rows, columns=["bucket", "doc_id", "first", "prints"])

    def compare(found: pd.DataFrame) -> pd.DataFrame:
        sizes = found["prints"].str.len().to_numpy() // 8
        prints = np.frombuffer(b"".join(found["prints"]), np.uint64)
        order = np.argsort(prints, kind="stable")
        same = np.diff(prints[order]) == 0
        again = np.zeros(len(prints), bool)
        again[order] = np.append(same, False) | np.insert(same, 0, False)
        starts = np.cumsum(sizes) - sizes
        edge = np.zeros(len(prints) + 1, bool)
        edge[starts] = True
        edge[-1] = True
        before, after = np.insert(again[:-1], 0, False), np.append(again[1:], False)
        first, last = np.flatnonzero(again & (~before | edge[:-1])), np.flatnonzero(again & (~after | edge[1:]))
        row = np.searchsorted(starts, first, side="right") - 1
        shift = found["first"].to_numpy()[row] - starts[row]
        return pd.DataFrame({"doc_id": found["doc_id"].to_numpy()[row], "first": first + shift, "last": last + shift})

    texts = docs.select("doc_id", "text").join(wanted, F.col("doc_id") == F.col("_id")).select("doc_id", "text", "spans")
    spelled = texts.mapInPandas(spell, "bucket long, doc_id long, first long, prints binary")
    return spelled.groupBy("bucket").applyInPandas(compare, "doc_id long, first long, last long")


def remove_repeats(spark: SparkSession, docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut every byte that a repeated ``length``-byte string covers.

    Returns ``doc_id``, ``n_bytes``, ``removed`` (start and end of each maximal
    removed run, in bytes of the UTF-8 text) and ``kept`` (the remaining bytes;
    a cut may fall inside a character). Strings are judged on the input texts,
    overlaps and repeats within one document included, and never cross
    documents. A null text is empty. ``doc_id`` must identify a text; a copied
    row repeats the other and both are cut.
    """
    folder = new_run_dir(spark, "repeats")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    stretches = write_and_read(spark, _stretches(docs, length, size // BUCKET_BYTES + 1), f"{folder}/stretches")
    runs = stretches.where("repeated").select("doc_id", "first", "last").union(_compared(docs, stretches, length))
    cuts = runs.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct("first", "last")).alias("runs"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, runs in zip(batch["doc_id"], batch["text"], batch["runs"], strict=True):
                raw, removed = (text or "").encode(), []
                for first, last in sorted((r["first"], r["last"]) for r in (runs if runs is not None else ())):
                    if removed and first <= removed[-1]["end"]:
                        removed[-1]["end"] = max(removed[-1]["end"], last + length)
                    else:
                        removed.append({"start": first, "end": last + length})
                borders = [0, *(x for r in removed for x in (r["start"], r["end"])), len(raw)]
                kept = b"".join(raw[a:b] for a, b in zip(borders[::2], borders[1::2], strict=True))
                rows.append((doc, len(raw), removed, kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "removed", "kept"])

    whole = docs.select("doc_id", "text").join(cuts, F.col("doc_id") == F.col("_id"), "left").select("doc_id", "text", "runs")
    return whole.mapInPandas(cut, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
