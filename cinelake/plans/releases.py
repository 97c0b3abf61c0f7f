"""Release-feed jobs: reading pages, validating pulls, cleaning and folding releases."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.functions.dates import STATUS_OK
from cinelake.functions.stats import exact_mean
from cinelake.operators import feed as fd
from cinelake.operators.merge import last_per_key
from cinelake.plans.model import DEFAULT, FeedModel, Landed, Params
from cinelake.plans.store import write_and_read, write_table
from cinelake.session import new_run_dir


def _feed(spark: SparkSession, sf_dir: str, params: Params = DEFAULT,
          landed_by: datetime | None = None) -> FeedModel:
    """The feed model; over all landed pages it reads the materialised loaded tables."""
    if landed_by is None:
        from cinelake.plans.model import Pipeline

        return Pipeline(spark, sf_dir, params).feed
    landed = Landed(spark, sf_dir)
    return FeedModel(landed.feed_pages, landed.genre_codes, params, landed_by)


def read_feed_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Landed pages flattened to one row per release record, in arrival order."""
    m = _feed(spark, sf_dir)
    return m.records.select(
        "page_id", "pos", "pull_id", "page", "run_at", "fetched_at", *fd.RELEASE_COLUMNS
    )


def complete_pulls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per pull: whether its distinct pages form a complete, successful read."""
    m = _feed(spark, sf_dir)
    return fd.pull_pages_summary(m.pages).select(
        "pull_id", "run_at", "expected_pages", "pages_seen", "failed_pages", "records", "complete"
    )


def parse_release_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each record's date text, its status (ok, missing, malformed) and the parsed date."""
    m = _feed(spark, sf_dir)
    return fd.with_date_status(m.records).select(
        "page_id", "pos", "release_date_text", F.col("date_status").alias("status"),
        F.col("release_day").alias("release_date"),
    )


def invalid_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records that make their pull fail validation, one row per broken rule."""
    return fd.invalid_records(_feed(spark, sf_dir).flagged)


def rejected_pulls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine list: every reason each rejected pull loads nothing."""
    return fd.rejection_reasons(_feed(spark, sf_dir).status)


def filter_release_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records dated inside the window their pull requested (both ends inclusive)."""
    r = _feed(spark, sf_dir).flagged
    inside = (F.col("date_status") == STATUS_OK) & F.col("release_day").between(
        F.col("window_start"), F.col("window_end")
    )
    return r.filter(inside).select(
        "page_id", "pos", "pull_id", "movie_id", F.col("release_day").alias("release_date")
    )


def filter_recent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records released no earlier than seven days before their pull ran."""
    r = _feed(spark, sf_dir).flagged
    return r.filter("kept").select(
        "page_id", "pos", "pull_id", "movie_id", F.col("release_day").alias("release_date")
    )


def impute_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records with an id, metrics filled with repeatable whole numbers, and fill flags."""
    r = _feed(spark, sf_dir).records.filter(F.col("movie_id").isNotNull())
    return r.select("page_id", "pos", "movie_id", *fd.imputed_metrics(DEFAULT.seed))


def decode_genre_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each record's genre ids as comma-joined genre names."""
    m = _feed(spark, sf_dir)
    return fd.with_genre_text(m.records, m.codes).select("page_id", "pos", "genre_text")


def clean_releases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Kept records of every pull as release rows: renamed, imputed, decoded, not deduplicated."""
    return _feed(spark, sf_dir).cleaned.select(
        "page_id", "pull_id", "page", "pos", *fd.RELEASE_COLUMNS
    )


def dedup_last_releases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per valid pull and movie id, the last kept record and how many copies it had."""
    return _feed(spark, sf_dir).batches.select("pull_id", "movie_id", "page", "pos", "copies")


def releases_table(m: FeedModel) -> DataFrame:
    return m.releases.select(*fd.RELEASE_COLUMNS)


def mark_table(m: FeedModel) -> DataFrame:
    """Per valid pull with kept records: the batch maximum and the monotonic mark."""
    seq = fd.load_sequence(m.status).filter(F.col("kept") > 0).select("pull_id", "load_seq")
    bmax = m.batches.groupBy("pull_id").agg(F.max("max_release_date").alias("batch_max"))
    j = seq.join(bmax, "pull_id")
    w = Window.orderBy("load_seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return j.select(
        "pull_id", "load_seq", "batch_max", F.col("batch_max").alias("mark"),
        F.max("batch_max").over(w).alias("monotonic_mark"),
    )


def current_mark_of(marks: DataFrame) -> DataFrame:
    """Exactly one row: the mark of the last loaded pull, or null."""
    last = marks.agg(F.max_by("mark", "load_seq").alias("last_processed_date"))
    return last.select(F.col("last_processed_date").cast("date"))


def ingest_releases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fold every weekly pull into the keyed releases table (in the warehouse) and return it.

    The mark history, current mark and quarantine list are written beside it.
    """
    from cinelake.plans.model import Pipeline

    from pyspark import StorageLevel

    p = Pipeline(spark, sf_dir)
    wh = p.warehouse
    m = p.feed
    flagged = m.flagged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        releases = p.releases
        marks = wh.table("mark_history", lambda: mark_table(m).select(
            "pull_id", "load_seq", "batch_max", "mark", "monotonic_mark"))
        wh.table("last_processed_date", lambda: current_mark_of(marks))
        wh.table("rejected_pulls", lambda: fd.rejection_reasons(m.status))
    finally:
        flagged.unpersist()
    return releases


def upsert_releases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The releases table with each row's lineage: last and first loading pull, and number of loads.

    Each call writes a new version in full; earlier versions stay readable.
    """
    m = _feed(spark, sf_dir)
    merged = releases_table(m).join(fd.release_lineage(m.batches), "movie_id")
    return write_and_read(spark, merged, f"{new_run_dir(spark, 'releases')}/releases")


def release_merge_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per loaded pull: releases inserted, updated and left unchanged by its merge."""
    m = _feed(spark, sf_dir)
    cols = [c for c in fd.RELEASE_COLUMNS if c != "movie_id"]
    v = fd.release_versions(m.batches)
    differs = F.lit(False)
    for c in cols:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_prev.{c}"))
    per_pull = v.groupBy("pull_id").agg(
        F.sum(F.col("_prev").isNull().cast("long")).alias("inserted"),
        F.sum((F.col("_prev").isNotNull() & differs).cast("long")).alias("updated"),
        F.sum((F.col("_prev").isNotNull() & ~differs).cast("long")).alias("unchanged"),
    )
    seq = fd.load_sequence(m.status).select("pull_id", "load_seq")
    return seq.join(per_pull, "pull_id", "left").select(
        "pull_id", "load_seq",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("inserted", "updated", "unchanged")],
    )


def mark_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """High-water release date after each loaded pull, as stored and as a monotonic mark."""
    return mark_table(_feed(spark, sf_dir))


def current_mark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored high-water release date after all loads (one row, null if none)."""
    return current_mark_of(mark_table(_feed(spark, sf_dir)))


def releases_as_of(spark: SparkSession, sf_dir: str, at: datetime = DEFAULT.releases_as_of) -> DataFrame:
    """The releases table as it stood at ``at``, from the pulls fully landed by then."""
    m = _feed(spark, sf_dir, landed_by=at)
    return releases_table(m)


def pull_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per pull: records extracted, kept by the recency filter, loaded, and distinct movies."""
    m = _feed(spark, sf_dir)
    per = m.flagged.groupBy("pull_id").agg(
        F.count(F.lit(1)).alias("extracted"),
        F.sum(F.col("kept").cast("long")).alias("kept"),
        F.count_distinct(F.when(F.col("kept"), F.col("movie_id"))).alias("_distinct"),
    )
    st = m.status.select("pull_id", "valid")
    j = st.join(per, "pull_id", "left")
    kept = F.coalesce(F.col("kept"), F.lit(0)).cast("long")
    return j.select(
        "pull_id",
        F.coalesce(F.col("extracted"), F.lit(0)).cast("long").alias("extracted"),
        kept.alias("kept"),
        F.when(F.col("valid"), kept).otherwise(F.lit(0)).cast("long").alias("loaded"),
        F.when(F.col("valid"), F.coalesce(F.col("_distinct"), F.lit(0))).otherwise(F.lit(0)).cast("long").alias("distinct_movies"),
    )


def pull_lateness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per pull: fetch span, seconds from run to last fetch, early and future records."""
    m = _feed(spark, sf_dir)
    per = m.flagged.groupBy("pull_id").agg(
        F.sum((F.col("release_day") < F.col("window_start")).cast("long")).alias("early_records"),
        F.sum((F.col("release_day") > F.col("window_end")).cast("long")).alias("future_records"),
    )
    s = fd.pull_pages_summary(m.pages)
    lag = F.floor(F.timestamp_diff("MICROSECOND", F.col("run_at"), F.col("last_fetch")) / F.lit(1_000_000))
    return s.join(per, "pull_id", "left").select(
        "pull_id", "run_at",
        F.col("first_fetch"), F.col("last_fetch"),
        lag.cast("long").alias("lag_seconds"),
        F.coalesce("early_records", F.lit(0)).cast("long").alias("early_records"),
        F.coalesce("future_records", F.lit(0)).cast("long").alias("future_records"),
    )


def imputed_share_by_pull(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per valid pull: kept records and how many had each metric imputed."""
    m = _feed(spark, sf_dir)
    flags = ["popularity_imputed", "vote_average_imputed", "vote_count_imputed"]
    per = m.cleaned.groupBy("pull_id").agg(
        F.count(F.lit(1)).alias("kept"),
        *[F.sum(F.col(f).cast("long")).alias(f) for f in flags],
    )
    valid = m.status.filter("valid").select("pull_id")
    return valid.join(per, "pull_id", "left").select(
        "pull_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["kept", *flags]]
    )


def learned_popularity_imputation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A learned popularity for every kept record of a valid pull, with its train/holdout/impute role."""
    from cinelake.operators.imputation_model import learned_popularity

    m = _feed(spark, sf_dir)
    return learned_popularity(m.loadable)


def repaired_releases(m: FeedModel) -> DataFrame:
    """The releases table from the usable records of all pulls, with the ``pull_id`` each row came from.

    A record is usable when it is recent and has an id and a title, whatever
    else is wrong with its page's pull; only pages fetched successfully count.
    """
    fetched = m.pages.where("status = 200").select("page_id", "fetched_at")
    usable = m.cleaned.where("movie_id is not null and title is not null").join(fetched, "page_id")
    ordered = usable.join(m.status.select("pull_id", "loaded_at"), "pull_id").select(
        "loaded_at", "pull_id", "page", "fetched_at", "page_id", "pos", *fd.RELEASE_COLUMNS
    )
    last = last_per_key(ordered, ["movie_id"], ["loaded_at", "pull_id", "page", "fetched_at", "page_id", "pos"])
    return last.select("pull_id", *fd.RELEASE_COLUMNS)


def salvage_rejected_pulls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the usable records of rejected pulls add to or change in the releases table.

    Writes the repaired releases table and, beside it, every record that breaks
    a rule with its reason, so one bad record no longer costs a week.
    """
    m = _feed(spark, sf_dir)
    folder = new_run_dir(spark, "salvage")
    write_table(fd.invalid_records(m.flagged), f"{folder}/quarantine")
    repaired = write_and_read(spark, repaired_releases(m), f"{folder}/releases")
    values = [c for c in fd.RELEASE_COLUMNS if c != "movie_id"]
    loaded = releases_table(m).select("movie_id", F.struct(*values).alias("loaded"))
    differs = ~F.struct(*values).eqNullSafe(F.col("loaded"))
    return repaired.join(loaded, "movie_id", "left").where(differs).select(
        "movie_id", F.when(F.col("loaded").isNull(), "inserted").otherwise("updated").alias("change"), "pull_id", *values
    )


def release_metric_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per release loaded by two or more pulls: how its popularity and votes moved between loads.

    Reads the per-pull batches (one row per valid pull and movie) in load
    order: ``loads``, first and last popularity, the exact mean and the
    largest absolute popularity step between consecutive loads, and the vote
    count change from the first to the last load.
    """
    b = _feed(spark, sf_dir).batches
    w = Window.partitionBy("movie_id").orderBy("loaded_at", "pull_id")
    step = F.abs(F.col("popularity") - F.lag("popularity").over(w))
    steps = b.select("movie_id", "loaded_at", "pull_id", "popularity", "vote_count", step.alias("_step"))
    order = F.struct("loaded_at", "pull_id")
    agg = steps.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("loads"),
        F.min_by("popularity", order).alias("first_popularity"),
        F.max_by("popularity", order).alias("last_popularity"),
        exact_mean(F.col("_step")).alias("mean_abs_step"),
        F.max("_step").alias("max_abs_step"),
        (F.max_by("vote_count", order) - F.min_by("vote_count", order)).alias("vote_count_change"),
    )
    return agg.filter(F.col("loads") >= 2)
