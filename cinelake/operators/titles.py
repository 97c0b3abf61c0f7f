"""Cleaning, deduplication and merging of title-dump lines.

A dump line is kept for the titles table when it is a feature movie of the
current year with an id, a title, a start year and a genre list. Filters run
before deduplication, and within one dump the first surviving line per title
id wins. Later dumps replace whole rows by title id; nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions.text import is_missing, whole_number

TITLE_COLUMNS = ["tconst", "titleType", "primaryTitle", "startYear", "genres"]


def with_start_year(lines: DataFrame, src: str = "startYear", out: str = "start_year") -> DataFrame:
    """Add the start year as an int (null when the text is not a whole number)."""
    return lines.withColumn(out, whole_number(F.col(src)))


def type_year_condition(year: int | None, kind: str = "movie") -> Column:
    """Title type is exactly ``kind`` and the start year equals ``year`` (``None``: any whole number)."""
    start = whole_number(F.col("startYear"))
    return (F.col("titleType") == F.lit(kind)) & (start.isNotNull() if year is None else start == F.lit(year))


def complete_condition() -> Column:
    """Id, title and genres are present and the start year is a whole number."""
    return (
        ~is_missing(F.col("tconst"))
        & ~is_missing(F.col("primaryTitle"))
        & ~is_missing(F.col("genres"))
        & whole_number(F.col("startYear")).isNotNull()
    )


def filter_type_year(dump: DataFrame, year: int | None, kind: str = "movie") -> DataFrame:
    """Raw dump lines that are ``kind`` titles starting in ``year``."""
    return dump.filter(type_year_condition(year, kind))


def drop_incomplete(dump: DataFrame) -> DataFrame:
    """Raw dump lines with an id, a title, a whole start year and a genre list.

    Empty text is not missing; only the missing token (or a null) is.
    """
    return dump.filter(complete_condition())


def first_per_key(df: DataFrame, keys: list[str], order: list[str], keep: list[str]) -> DataFrame:
    """Keep, per ``keys``, the row with the smallest ``order`` tuple.

    Written as a grouped ``min`` over a struct, so the work is partially
    aggregated before the shuffle and a hot key does not land whole in one task.
    """
    packed = F.struct(*[F.col(c) for c in order + [k for k in keep if k not in order]])
    agg = df.groupBy(*keys).agg(F.min(packed).alias("_row"))
    return agg.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in keep])


def dedup_first(dump: DataFrame, year: int, kind: str = "movie") -> DataFrame:
    """Per dump and title id, the first line (by ``source_file, line_no``) that passes the filters."""
    kept = drop_incomplete(filter_type_year(dump, year, kind))
    return first_per_key(
        kept,
        ["dump_date", "tconst"],
        ["source_file", "line_no"],
        ["source_file", "line_no"],
    )


def clean_titles(dump: DataFrame, year: int, kind: str = "movie", lineage: tuple[str, ...] = ()) -> DataFrame:
    """The cleaned batch of each dump: one row per ``(dump_date, tconst)``.

    Text stays verbatim; ``startYear`` becomes an int. ``lineage`` names
    further columns to keep, such as ``source_file`` and ``line_no``.
    """
    kept = drop_incomplete(filter_type_year(dump, year, kind)).withColumn(
        "startYear", whole_number(F.col("startYear"))
    )
    return first_per_key(
        kept,
        ["dump_date", "tconst"],
        ["source_file", "line_no"],
        ["titleType", "primaryTitle", "startYear", "genres", *lineage],
    )


def invalid_title_rows(batch: DataFrame) -> DataFrame:
    """Rows of a cleaned batch that must abort its load (null id or title)."""
    return batch.filter(F.col("tconst").isNull() | F.col("primaryTitle").isNull())


def latest_titles(cleaned: DataFrame) -> DataFrame:
    """Fold cleaned batches, oldest dump first, into one row per title id.

    Equivalent to upserting each dump in ``dump_date`` order: the row of the
    latest dump holding a title id replaces earlier ones whole.
    """
    packed = F.struct(F.col("dump_date"), *[F.col(c) for c in TITLE_COLUMNS[1:]])
    agg = cleaned.groupBy("tconst").agg(F.max(packed).alias("_row"))
    return agg.select(
        "tconst",
        *[F.col(f"_row.{c}").alias(c) for c in TITLE_COLUMNS[1:]],
        F.col("_row.dump_date").alias("loaded_from"),
    )


def fold_titles(dump: DataFrame, year: int | None, kind: str = "movie") -> DataFrame:
    """Clean every dump and fold them oldest first, in a single aggregation.

    Per title id the winner is the first surviving line (by ``source_file,
    line_no``) of the latest dump holding it: a grouped ``min`` over
    ``(-days(dump_date), source_file, line_no, values...)``.
    """
    kept = drop_incomplete(filter_type_year(dump, year, kind)).withColumn(
        "startYear", whole_number(F.col("startYear"))
    )
    packed = F.struct(
        (-F.unix_date(F.col("dump_date"))).alias("_neg_day"),
        "source_file",
        "line_no",
        *[F.col(c) for c in TITLE_COLUMNS[1:]],
        "dump_date",
    )
    agg = kept.groupBy("tconst").agg(F.min(packed).alias("_row"))
    return agg.select(
        "tconst",
        *[F.col(f"_row.{c}").alias(c) for c in TITLE_COLUMNS[1:]],
        F.col("_row.dump_date").alias("loaded_from"),
    )


def compare_batches(earlier: DataFrame, later: DataFrame, cols: list[str]) -> DataFrame:
    """Full outer match of two keyed title batches with a per-row difference flag."""
    e = earlier.select("tconst", F.struct(*cols).alias("e"))
    lt = later.select("tconst", F.struct(*cols).alias("l"))
    joined = e.join(lt, "tconst", "full_outer")
    differs = F.lit(False)
    for c in cols:
        differs = differs | ~F.col(f"e.{c}").eqNullSafe(F.col(f"l.{c}"))
    return joined.withColumn("_differs", differs)


def upsert_titles(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Merge a later cleaned batch into a table loaded from an earlier one.

    A match replaces the whole row, a miss inserts, nothing is deleted.
    ``action`` tells what the later merge did to each row: ``inserted``,
    ``updated`` (matched and some column differs), ``rewritten`` (matched and
    equal) or ``kept`` (not in the later batch).
    """
    cols = ["titleType", "primaryTitle", "startYear", "genres"]
    j = compare_batches(
        earlier.select("tconst", *cols, F.col("dump_date").alias("loaded_from")),
        later.select("tconst", *cols, F.col("dump_date").alias("loaded_from")),
        cols + ["loaded_from"],
    )
    differs = F.lit(False)
    for c in cols:
        differs = differs | ~F.col(f"e.{c}").eqNullSafe(F.col(f"l.{c}"))
    action = (
        F.when(F.col("e").isNull(), F.lit("inserted"))
        .when(F.col("l").isNull(), F.lit("kept"))
        .when(differs, F.lit("updated"))
        .otherwise(F.lit("rewritten"))
    )
    src = F.when(F.col("l").isNotNull(), F.col("l")).otherwise(F.col("e"))
    return j.select(
        "tconst",
        *[src[c].alias(c) for c in cols],
        src["loaded_from"].alias("loaded_from"),
        action.alias("action"),
    )


def diff_batches(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Classify each title id of two cleaned batches: added, dropped, changed or same."""
    cols = ["titleType", "primaryTitle", "startYear", "genres"]
    j = compare_batches(earlier, later, cols)
    change = (
        F.when(F.col("e").isNull(), F.lit("added"))
        .when(F.col("l").isNull(), F.lit("dropped"))
        .when(F.col("_differs"), F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    return j.select("tconst", change.alias("change"))
