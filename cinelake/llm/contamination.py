"""Find benchmark passages in documents with a positional inverted index.

Every benchmark item is cut into windows of ``WINDOW`` consecutive words (a
shorter item is one window). A window can only occur where its rarest word
occurs, so the index stores postings for those words alone. A posting carries
its position and its neighbours, against which the other words of the window
are checked at their own offsets, in order (exact phrase) or in any order
(proximity).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.words import ascii_lower, split_words

WINDOW = 10
# Cells of the fixed-size filter that drops other words before they become rows.
# Words share cells when there are many; that costs time but loses nothing.
FILTER_CELLS = 1 << 17


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of all items: ``window`` (its words) and ``items`` (their ids)."""
    words = benchmark.select("item_id", split_words(ascii_lower(F.col("text"))).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    cut = words.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, window))).alias("window"))
    return cut.groupBy("window").agg(F.collect_set("item_id").alias("items"))


def _filter_of(terms: DataFrame) -> Callable[[Column], Column]:
    """A test for membership in ``terms`` that is never wrong about a member."""
    cells = lambda word: [F.pmod(F.xxhash64(F.lit(seed), word), F.lit(FILTER_CELLS)).cast("int") for seed in (1, 2)]
    bits = bytearray(FILTER_CELLS)
    for (cell,) in terms.select(F.explode(F.array(*cells(F.col("term"))))).distinct().collect():  # at most FILTER_CELLS rows
        bits[cell] = 1
    table, one = F.lit(bytes(bits)), F.lit(b"\x01")

    def test(word: Column) -> Column:
        first, second = (F.substring(table, cell + 1, F.lit(1)) == one for cell in cells(word))
        return first & second

    return test


def rarest_terms(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``windows`` with the ``term`` that is rarest in ``docs`` (ties: by name) and its offset ``at``."""
    terms = windows.select(F.explode("window").alias("term")).distinct()
    known = _filter_of(terms)
    found = docs.select(F.explode(F.filter(split_words(ascii_lower(F.col("text"))), known)).alias("term")).groupBy("term").count()
    each = windows.select("window", "items", F.posexplode("window").alias("at", "term"))
    counted = each.join(found, "term", "left").fillna(0, ["count"])
    best = counted.groupBy("window").agg(F.min(F.struct("count", "term", "at")).alias("best"), F.first("items").alias("items"))
    return best.select("window", "items", F.col("best.term").alias("term"), F.col("best.at").alias("at"))


def postings(docs: DataFrame, terms: DataFrame, window: int = WINDOW) -> DataFrame:
    """Occurrences of ``terms`` in ``docs``: ``doc_id``, ``n_words``, ``term``, ``position``.

    ``near`` holds the words from ``near_start`` on, up to ``window - 1`` on
    each side. Words sharing filter cells with a term may appear too. A
    document without any occurrence has one row with a null term.
    """
    known = _filter_of(terms)
    words = F.col("words")
    places = F.filter(F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0))), lambda i: F.coalesce(known(F.get(words, i)), F.lit(False)))

    def posting(i: Column) -> Column:
        start = F.greatest(i - (window - 1), F.lit(0))
        return F.struct(
            F.get(words, i).alias("term"), i.alias("position"), start.alias("near_start"), F.slice(words, start + 1, i - start + window).alias("near")
        )

    text = docs.select("doc_id", split_words(ascii_lower(F.col("text"))).alias("words"))
    listed = text.select("doc_id", F.size(words).cast("long").alias("n_words"), F.transform(places, posting).alias("found"))
    return listed.select("doc_id", "n_words", F.explode_outer("found").alias("p")).select("doc_id", "n_words", "p.*")


def find_windows(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every place in ``docs`` that holds all words of a benchmark window.

    One row per place: ``doc_id``, ``n_words``, ``items``, ``length``, and
    ``start`` of an exact phrase, or null where the words only stand within
    ``window - 1`` words of the rarest one. A document without such a place has
    one row with null ``items``.
    """
    # The windows are read by several jobs, each small: they follow the benchmark's size.
    rarest = rarest_terms(docs, benchmark_windows(benchmark, window)).checkpoint()
    found = postings(docs, rarest.select("term"), window).alias("p")
    start = F.col("position") - F.col("at")
    exact = F.slice("near", F.greatest(start - F.col("near_start"), F.lit(0)) + 1, F.size("window")) == F.col("window")
    together = (F.col("p.term") == F.col("w.term")) & (F.size(F.array_except("window", "near")) == 0)
    return found.join(rarest.alias("w"), together, "left").select(
        "doc_id", "n_words", "items", F.size("window").alias("length"), F.when((start >= F.col("near_start")) & exact, start).alias("start")
    )


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much of each document is benchmark text.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside exact windows),
    ``item_ids`` of those windows, and ``near_ids`` of items whose words stand
    close together in any order. Null and empty texts have no words; an empty
    benchmark hits nothing. ``doc_id`` identifies a document: copies of a row
    are reported once. Items without an id hit words but are not listed.
    """
    exact = F.col("start").isNotNull()
    spans = F.collect_set(F.when(exact, F.struct("start", "length")))
    covered = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))))
    ids = lambda items: F.array_distinct(F.flatten(items))
    return (
        find_windows(docs, benchmark, window)
        .groupBy("doc_id")
        .agg(
            F.max("n_words").alias("n_words"),
            spans.alias("spans"),
            F.collect_set(F.when(exact, F.col("items"))).alias("exact_items"),
            F.collect_set("items").alias("all_items"),
        )
        .select("doc_id", "n_words", F.size(covered).cast("long").alias("n_hit"), ids("exact_items").alias("item_ids"), ids("all_items").alias("near_ids"))
    )
