"""Feed records: date parsing, pull validation, the keep rule, cleaning and the fold.

A weekly pull is *complete* when its distinct pages are exactly
``1..total_pages``, agree on ``total_pages`` and all have status 200. It is
*valid* when it is complete, no record has a non-empty malformed date, and no
kept record lacks an id or a title. Invalid pulls load nothing.

A record is *kept* when its release date parses and its midnight is at or
after the pull's run time minus seven days (no upper bound).

Valid pulls load in the order of their latest fetch time, then pull id; inside
a pull by page, then position. Per movie id the last kept record wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.dates import (
    STATUS_MALFORMED,
    STATUS_OK,
    midnight_at_or_after,
    parse_release_date,
    release_date_status,
)
from cinelake.functions.imputation import METRIC_RANGES, bounded_int, needs_fill

RECENT_DAYS = 7

RELEASE_COLUMNS = [
    "movie_id",
    "title",
    "release_date",
    "original_language",
    "popularity",
    "vote_average",
    "vote_count",
    "genre_ids",
]

# Text written for a null element of a genre-id list.
NULL_ELEMENT_TEXT = "None"


def with_date_status(records: DataFrame) -> DataFrame:
    """Add ``release_date_text``, ``date_status`` and ``release_day`` (parsed date)."""
    text = F.col("release_date")
    return records.select(
        "*",
        text.alias("release_date_text"),
        release_date_status(text).alias("date_status"),
        parse_release_date(text).alias("release_day"),
    )


def kept_condition(days: int = RECENT_DAYS) -> Column:
    """The recency rule on a frame that has ``date_status``, ``release_day`` and ``run_at``."""
    return (F.col("date_status") == STATUS_OK) & midnight_at_or_after(
        F.col("release_day"), F.col("run_at"), days
    )


def pull_pages_summary(pages: DataFrame) -> DataFrame:
    """Per pull: page counts, failures, record count and completeness (distinct pages in)."""
    n_results = F.when(F.col("results").isNull(), F.lit(0)).otherwise(F.size("results"))
    agg = pages.groupBy("pull_id").agg(
        F.min("run_at").alias("run_at"),
        F.min("window_start").alias("window_start"),
        F.max("window_end").alias("window_end"),
        F.max("total_pages").alias("expected_pages"),
        F.min("total_pages").alias("_min_total"),
        F.countDistinct("page").alias("pages_seen"),
        F.count(F.lit(1)).alias("_pages"),
        F.min("page").alias("_min_page"),
        F.max("page").alias("_max_page"),
        F.sum(F.when(F.col("status") != 200, 1).otherwise(0)).cast("long").alias("failed_pages"),
        F.sum(n_results).cast("long").alias("records"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    exact_pages = (
        (F.col("_min_total") == F.col("expected_pages"))
        & (F.col("pages_seen") == F.col("expected_pages"))
        & (F.col("_pages") == F.col("expected_pages"))
        & (F.col("_min_page") == 1)
        & (F.col("_max_page") == F.col("expected_pages"))
    )
    return agg.select(
        "pull_id",
        "run_at",
        "window_start",
        "window_end",
        "expected_pages",
        "pages_seen",
        "failed_pages",
        "records",
        "first_fetch",
        "last_fetch",
        exact_pages.alias("pages_exact"),
        (exact_pages & (F.col("failed_pages") == 0)).alias("complete"),
    )


def record_flags(records: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Records with date status, the keep flag and the rule-breaking flags."""
    r = with_date_status(records)
    kept = kept_condition(days)
    return r.select(
        "*",
        kept.alias("kept"),
        (F.col("date_status") == STATUS_MALFORMED).alias("bad_date"),
        (kept & F.col("movie_id").isNull()).alias("bad_id"),
        (kept & F.col("title").isNull()).alias("bad_title"),
    )


def invalid_records(flagged: DataFrame) -> DataFrame:
    """One row per record and broken rule: ``malformed_date``, ``null_id``, ``null_title``."""
    reasons = F.filter(
        F.array(
            F.when(F.col("bad_date"), F.lit("malformed_date")),
            F.when(F.col("bad_id"), F.lit("null_id")),
            F.when(F.col("bad_title"), F.lit("null_title")),
        ),
        lambda x: x.isNotNull(),
    )
    return flagged.filter(F.col("bad_date") | F.col("bad_id") | F.col("bad_title")).select(
        "pull_id", "page_id", "pos", "movie_id", F.explode(reasons).alias("reason")
    )


def pull_status(pages: DataFrame, flagged: DataFrame) -> DataFrame:
    """Per pull: the page summary, record-rule counts, kept count and validity.

    ``loaded_at`` (the latest fetch time) orders the loads.
    """
    rules = flagged.groupBy("pull_id").agg(
        F.sum(F.col("bad_date").cast("long")).alias("malformed_date"),
        F.sum(F.col("bad_id").cast("long")).alias("null_id"),
        F.sum(F.col("bad_title").cast("long")).alias("null_title"),
        F.sum(F.col("kept").cast("long")).alias("kept"),
    )
    summary = pull_pages_summary(pages)
    s = summary.join(rules, "pull_id", "left").fillna(
        0, subset=["malformed_date", "null_id", "null_title", "kept"]
    )
    valid = (
        F.col("complete")
        & (F.col("malformed_date") == 0)
        & (F.col("null_id") == 0)
        & (F.col("null_title") == 0)
    )
    return s.withColumn("valid", valid).withColumn("loaded_at", F.col("last_fetch"))


def broken_rules() -> Column:
    """Why a pull cannot load, as ``(reason, bad_records)`` per broken rule; empty for a valid pull."""
    found = {
        "failed_page": (F.col("failed_pages") > 0, F.lit(0)),
        "missing_page": (~F.col("pages_exact"), F.lit(0)),
        **{rule: (F.col(rule) > 0, F.col(rule)) for rule in ("malformed_date", "null_id", "null_title")},
    }
    return F.array_compact(F.array(*(
        F.when(broken, F.struct(F.lit(reason).alias("reason"), n.cast("long").alias("bad_records")))
        for reason, (broken, n) in found.items()
    )))


def rejection_reasons(status: DataFrame) -> DataFrame:
    """One row per invalid pull and reason, with the number of bad records."""
    return status.filter(~F.col("valid")).select("pull_id", F.inline(broken_rules()))


def decode_genre_lists(lists: DataFrame, codes: DataFrame) -> DataFrame:
    """``genre_ids`` and its ``genre_text`` for every distinct non-empty list.

    Names follow the order of the ids and repeats stay. An unknown id becomes
    its digits, a null element the text ``None``.
    """
    distinct = lists.select("genre_ids").where(F.size("genre_ids") > 0).distinct()
    each = distinct.select("genre_ids", F.posexplode("genre_ids").alias("_at", "_id"))
    names = codes.select(F.col("genre_id").alias("_id"), "genre_name")
    text = F.coalesce("genre_name", F.col("_id").cast("string"), F.lit(NULL_ELEMENT_TEXT))
    named = each.join(names, "_id", "left").select("genre_ids", F.struct("_at", text.alias("name")).alias("_name"))
    ordered = named.groupBy("genre_ids").agg(F.array_sort(F.collect_list("_name")).alias("_names"))
    return ordered.select("genre_ids", F.array_join("_names.name", ",").alias("genre_text"))


def imputed_metrics(seed: int = 0) -> list[Column]:
    """Metric columns with fills, plus one ``<field>_imputed`` flag per metric.

    A null movie id leaves the metrics as given.
    """
    out: list[Column] = []
    flags: list[Column] = []
    for field, (lo, hi) in METRIC_RANGES.items():
        c = F.col(field)
        fill = needs_fill(c) & F.col("movie_id").isNotNull()
        value = bounded_int(seed, F.col("movie_id"), field, lo, hi)
        typed = value.cast("long") if field == "vote_count" else value.cast("double")
        out.append(F.when(fill, typed).otherwise(c).alias(field))
        flags.append(fill.alias(f"{field}_imputed"))
    return out + flags


def with_genre_text(records: DataFrame, codes: DataFrame, out: str = "genre_text") -> DataFrame:
    """Add the decoded genre text; each distinct list is decoded once. Null or empty lists give ``''``."""
    texts = decode_genre_lists(records, codes).toDF("_genre_list", "_decoded")
    joined = records.join(texts, F.col("genre_ids") == F.col("_genre_list"), "left")
    return joined.withColumn(out, F.coalesce("_decoded", F.lit(""))).drop("_genre_list", "_decoded")


def clean_records(flagged: DataFrame, codes: DataFrame, seed: int = 0) -> DataFrame:
    """Kept records turned into release rows, with lineage and imputation flags.

    Language null becomes the text ``None``; metrics are imputed; genre ids
    become comma-joined names. Nothing is deduplicated.
    """
    kept = with_genre_text(flagged.filter("kept"), codes, "_genre_text")
    return kept.select(
        "page_id",
        "pull_id",
        "page",
        "pos",
        "movie_id",
        "title",
        F.col("release_day").alias("release_date"),
        F.coalesce(F.col("original_language"), F.lit("None")).alias("original_language"),
        *imputed_metrics(seed),
        F.col("_genre_text").alias("genre_ids"),
    )


def loadable_records(cleaned: DataFrame, status: DataFrame) -> DataFrame:
    """Cleaned records of valid pulls, with the pull's load-order columns."""
    valid = status.filter("valid").select("pull_id", "loaded_at")
    return cleaned.join(valid, "pull_id", "inner")


def last_per_pull(loadable: DataFrame) -> DataFrame:
    """Per valid pull and movie id, the last kept record (largest ``page, pos``).

    Also keeps the number of copies and the latest release date over all of
    them (the pull's high-water mark counts every kept record).
    """
    cols = [c for c in RELEASE_COLUMNS if c != "movie_id"]
    packed = F.struct("page", "pos", *cols)
    agg = loadable.groupBy("pull_id", "movie_id").agg(
        F.max(packed).alias("_r"),
        F.count(F.lit(1)).alias("copies"),
        F.max("loaded_at").alias("loaded_at"),
        F.max("release_date").alias("max_release_date"),
    )
    return agg.select(
        "pull_id",
        "movie_id",
        "loaded_at",
        F.col("_r.page").alias("page"),
        F.col("_r.pos").alias("pos"),
        "copies",
        *[F.col(f"_r.{c}").alias(c) for c in cols],
        "max_release_date",
    )


def release_lineage(batches: DataFrame) -> DataFrame:
    """Per movie id: the last and the first pull that loaded it, and how many did.

    ``batches`` holds one row per pull and movie, as :func:`last_per_pull` returns.
    """
    order = F.struct("loaded_at", "pull_id")
    return batches.groupBy("movie_id").agg(
        F.max(order)["pull_id"].alias("last_pull_id"),
        F.min(order)["pull_id"].alias("first_pull_id"),
        F.count(F.lit(1)).alias("loads"),
    )


def fold_releases(loadable: DataFrame) -> DataFrame:
    """Fold valid pulls in load order: per movie id the last kept record wins.

    A grouped ``max`` over ``(loaded_at, pull_id, page, pos, values...)`` is the
    same as merging every pull one after the other (each pull's last duplicate
    winning), but runs as one partial-plus-final aggregation, so a release that
    recurs in many pulls is combined map-side. Also accepts per-pull batches.
    """
    cols = [c for c in RELEASE_COLUMNS if c != "movie_id"]
    packed = F.struct("loaded_at", "pull_id", "page", "pos", *cols)
    agg = loadable.groupBy("movie_id").agg(F.max(packed).alias("_r"))
    return agg.select("movie_id", *[F.col(f"_r.{c}").alias(c) for c in cols])


def release_versions(batches: DataFrame) -> DataFrame:
    """Each movie's batch rows in load order with the previous and next load time.

    ``prev_*`` hold the release row as it stood just before the batch merged;
    the window is per movie and holds at most one row per pull.
    """
    cols = [c for c in RELEASE_COLUMNS if c != "movie_id"]
    w = Window.partitionBy("movie_id").orderBy("loaded_at", "pull_id")
    prev = F.lag(F.struct(*cols)).over(w)
    return batches.select(
        "*",
        prev.alias("_prev"),
        F.lead("loaded_at").over(w).alias("next_loaded_at"),
    )


def load_sequence(status: DataFrame) -> DataFrame:
    """Valid pulls with their 1-based position in load order.

    The window runs over the pull-level summary (one row per weekly pull).
    """
    w = Window.orderBy("loaded_at", "pull_id")
    return status.filter("valid").withColumn("load_seq", F.row_number().over(w).cast("int"))
