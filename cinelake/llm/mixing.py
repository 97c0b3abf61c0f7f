"""Interleave document sources so that every stretch of the mix meets target weights.

Documents are grouped into blocks per source. With integer weights summing to
``W``, block ``j`` of a source with weight ``w`` may not start before slot
``floor(j * W / w)`` and must be placed before slot ``ceil((j + 1) * W / w)``.
Serving the earliest deadline among the released blocks keeps every source
within one block of its target share after any number of slots. The schedule
repeats after ``W`` slots, so it is worked out for one cycle only and each
document's place follows from it by arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.numbering import number_rows

# Documents that are placed together.
BLOCK_ROWS = 16
# Slots that the weights of all sources share out (plus one per tiny source).
CYCLE_SLOTS = 1000


def tempered_weights(docs: DataFrame, power: float = 0.7, slots: int = CYCLE_SLOTS) -> DataFrame:
    """Integer weights ``(source, weight)`` proportional to ``rows ** power``, at least 1.

    A power below 1 gives small sources more than their share of the rows.
    """
    sizes = docs.groupBy("source").agg(F.pow(F.count(F.lit(1)), F.lit(power)).alias("size"))
    share = F.col("size") / sizes.agg(F.sum("size")).scalar()
    return sizes.select("source", F.greatest(F.lit(1), F.round(share * slots)).cast("long").alias("weight"))


# One cycle of the schedule. `sources` is an array of (source, rows, weight);
# the state holds how many blocks each source has placed and the slots so far.
_CYCLE = """
aggregate(
  sequence(0L, slots - 1),
  named_struct('placed', array_repeat(0L, size(sources)),
               'order', cast(array() as array<struct<pick:int, placed:array<bigint>>>)),
  (state, slot) -> element_at(transform(
    array(array_min(transform(
      filter(sequence(0, size(sources) - 1),
             i -> state.placed[i] * slots < (slot + 1) * sources[i].weight),
      i -> named_struct('deadline', ceil((state.placed[i] + 1) * slots / sources[i].weight), 'i', i))).i),
    pick -> named_struct(
      'placed', transform(state.placed, (n, i) -> if(i = pick, n + 1, n)),
      'order', array_append(state.order, named_struct('pick', pick, 'placed', state.placed)))), 1),
  state -> state.order)
"""


def mixing_schedule(sizes: DataFrame) -> DataFrame:
    """One cycle of slots for ``sizes`` (``source``, ``rows``, ``weight``).

    Returns a row per slot: its ``source`` and the source's ``weight``, the
    ``nth`` block of the source in the cycle, ``ahead`` (blocks placed before
    it, per source) and the aligned ``sources`` array. The number of rows is the
    sum of the weights, whatever the number of documents.
    """
    packed = sizes.agg(
        F.sort_array(F.collect_list(F.struct("source", "rows", "weight"))).alias("sources"),
        F.sum("weight").alias("slots"),
    ).where("slots > 0")
    return packed.selectExpr("sources", f"explode({_CYCLE}) as at").selectExpr(
        "sources[at.pick].source as source",
        "sources[at.pick].weight as weight",
        "at.placed[at.pick] as nth",
        "at.placed as ahead",
        "sources",
    )


def mix_sources(docs: DataFrame, weights: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Give every document a ``position`` in a mix that follows ``weights``.

    Returns ``doc_id``, ``source``, ``block`` (within the source) and
    ``position`` (0, 1, 2, ... without gaps). While all sources last, each one
    stays within one block of its share of any prefix; when a source runs out
    its slots close up and the others keep their proportions. Every document
    is placed exactly once. Documents without a source form a source of their
    own; a source that has no positive weight gets weight 1. Within a source
    documents are shuffled repeatably. An empty table gives an empty mix.
    """
    sizes = (
        docs.groupBy("source")
        .agg(F.count(F.lit(1)).alias("rows"))
        .join(
            weights.groupBy(F.col("source").alias("_source")).agg(F.max("weight").alias("weight")),
            F.col("source").eqNullSafe(F.col("_source")),
            "left",
        )
        .select("source", "rows", F.greatest(F.lit(1), F.coalesce("weight", F.lit(1))).cast("long").alias("weight"))
    )
    # As many rows as sources, and as slots in a cycle.
    lookup = F.broadcast(sizes.select(F.col("source").alias("_of"), F.col("weight").alias("_weight")))
    plan = F.broadcast(mixing_schedule(sizes).select(F.col("source").alias("_source"), "nth", "ahead", "sources"))
    numbered = number_rows(docs.select("doc_id", "source"), "source", "doc_id", "_seq").withColumn("block", F.floor(F.col("_seq") / block_rows))
    placed = numbered.join(lookup, F.col("source").eqNullSafe(F.col("_of"))).join(
        plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") % F.col("_weight") == F.col("nth"))
    )
    cycle = F.floor(F.col("block") / F.col("_weight"))
    earlier = F.aggregate(
        F.zip_with(
            "sources", "ahead", lambda s, n: F.least((cycle * s["weight"] + n) * F.lit(block_rows), s["rows"])
        ),
        F.lit(0).cast("long"),
        lambda total, rows: total + rows,
    )
    return placed.select("doc_id", "source", "block", (earlier + F.col("_seq") % block_rows).alias("position"))


def in_mixed_order(docs: DataFrame, positions: DataFrame) -> DataFrame:
    """``docs`` with its own columns, laid out over its partitions in the order of ``positions``."""
    names = docs.columns
    placed = docs.join(positions.select(F.col("doc_id").alias("_id"), F.col("position").alias("_at")), F.col("doc_id") == F.col("_id"))
    return placed.repartitionByRange("_at").sortWithinPartitions("_at").select(*names)
