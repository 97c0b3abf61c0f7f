"""Deal documents into shards: equal bytes, equal row counts, or a stable key.

For equal bytes, documents with the same text form an indivisible group and
groups are packed best-fit decreasing: the largest first, each into the shard
with the least room that still holds it. Groups of one size are packed together, so
that the packing depends on the number of sizes and shards, not of groups.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.numbering import number_rows


class RoomTree:
    """Shards by remaining room, in a binary tree over room values.

    The path to a shard is the binary form of its room, so the depth stays at
    the number of bits of the capacity whatever is added or taken.
    """

    def __init__(self, capacity: int) -> None:
        self.top = max(capacity, 1).bit_length() - 1
        self.count: dict[tuple[int, int], int] = {}
        self.shards: dict[int, list[int]] = {}

    def _change(self, room: int, by: int) -> None:
        for level in range(self.top + 1):
            node = (level, room >> level)
            self.count[node] = self.count.get(node, 0) + by

    def add(self, room: int, shard: int) -> None:
        self.shards.setdefault(room, []).append(shard)
        self._change(room, 1)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return ``(room, shard)`` with the least room of at least ``size``."""
        if size >= 2 << self.top:
            return None
        level, node = 0, size
        if not self.count.get((0, size)):
            # Climb until a subtree to the right holds a shard, then descend to its smallest room.
            while level <= self.top and not (node % 2 == 0 and self.count.get((level, node + 1))):
                level, node = level + 1, node >> 1
            if level > self.top:
                return None
            node += 1
            while level:
                level, node = level - 1, node * 2
                if not self.count.get((level, node)):
                    node += 1
        self._change(node, -1)
        return node, self.shards[node].pop()


def pack_runs(counts: Iterable[tuple[int, int]], capacity: int, shards: int | None = None) -> list[tuple[int, int, int, int]]:
    """Best-fit decreasing for ``(size, how many)`` pairs: runs of ``(size, first, how many, shard)``.

    A shard that was the tightest for a size stays so until it has no room for
    another, so it takes a whole run at once. Without ``shards`` a new shard
    opens whenever no open one has room, and a size above ``capacity`` gets a
    shard to itself. With ``shards`` the number is fixed and a size that fits
    nowhere goes to the shard with the most room.
    """
    tree, load, runs = RoomTree(capacity), [0] * (shards or 0), []
    for shard in range(shards or 0):
        tree.add(capacity, shard)
    for size, count in sorted(counts, reverse=True):
        first = 0
        while first < count:
            found = tree.take_tightest(size)
            if found:
                shard = found[1]
            elif shards:
                shard = min(range(shards), key=load.__getitem__)
                room = capacity - load[shard]
                if room >= 0:
                    tree.shards[room].remove(shard)
                    tree._change(room, -1)
            else:
                shard = len(load)
                load.append(0)
            taken = min(count - first, max(1, (capacity - load[shard]) // size)) if size else count - first
            load[shard] += taken * size
            if capacity - load[shard] >= 0:
                tree.add(capacity - load[shard], shard)
            runs.append((size, first, taken, shard))
            first += taken
    return runs


def best_fit_decreasing(sizes: Iterable[int], capacity: int, shards: int | None = None) -> list[int]:
    """Shard number of each size, in the given order, as ``pack_runs`` packs them."""
    places: dict[int, list[int]] = {}
    sizes = list(sizes)
    for i, size in enumerate(sizes):
        places.setdefault(size, []).append(i)
    out = [0] * len(sizes)
    for size, first, taken, shard in pack_runs([(size, len(at)) for size, at in places.items()], capacity, shards):
        for i in places[size][first : first + taken]:
            out[i] = shard
    return out


def _sized(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("_same"),
    )


def shard_by_bytes(docs: DataFrame, shards: int | None = None, capacity: int | None = None) -> DataFrame:
    """Shards of nearly equal bytes, or as few shards of ``capacity`` bytes as best fit finds.

    Give ``shards`` or ``capacity``. A document weighs the UTF-8 bytes of its
    text plus one (null text: one). Equal texts stay together, and null texts
    do. Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``
    (0, 1, ... within the shard).
    """
    if (shards is None) == (capacity is None):
        raise ValueError("give either shards or capacity")
    rows = _sized(docs)
    groups = number_rows(rows.groupBy("_same").agg(F.sum("size").alias("_bytes")), "_bytes", "_same", "_place")

    def pack(found: pd.DataFrame) -> pd.DataFrame:
        counts = list(zip(found["size"].tolist(), found["groups"].tolist()))
        room = capacity or -(-sum(size * count for size, count in counts) // shards)
        return pd.DataFrame(pack_runs(counts, room, shards), columns=["size", "first", "taken", "shard"])

    # Different sizes are few: n of them need at least n * n / 2 bytes of text. One task packs them all.
    counts = groups.groupBy(F.col("_bytes").alias("size")).agg(F.count(F.lit(1)).alias("groups"))
    runs = counts.groupBy().applyInPandas(pack, "size long, first long, taken long, shard int")
    places = runs.select(
        F.col("size").alias("_size"), "shard", F.explode(F.sequence("first", F.col("first") + F.col("taken") - 1)).alias("_at")
    )
    homes = groups.join(places, (F.col("_bytes") == F.col("_size")) & (F.col("_place") == F.col("_at"))).select(
        F.col("_same").alias("_home"), "shard"
    )
    dealt = rows.join(homes, F.col("_same") == F.col("_home")).select("doc_id", "size", "text_crc32", "shard")
    return number_rows(dealt, "shard", "doc_id", "slot")
