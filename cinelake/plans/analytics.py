"""Analytics refresh: staging, the six marts, the data checks and the gated histories."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.genres import split_genres
from cinelake.operators import history as hist
from cinelake.operators import marts as mt
from cinelake.operators import quality as qc
from cinelake.operators.staging import STAGING_COLUMNS, explode_genres as _explode
from cinelake.operators.staging import stage_movies as _stage
from cinelake.operators.staging import titles_per_text
from cinelake.plans.model import DEFAULT, Params, Pipeline
from cinelake.plans.store import load_or_empty, run_all, write_and_read, write_table
from cinelake.session import new_run_dir

STAGING_VIEW = "staging_movies"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` as a temporary view without storing it, and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


# The six marts: name -> (builder over staging, ordering applied when read).
MARTS: dict[str, tuple[Callable[[DataFrame], DataFrame], Callable[[DataFrame], DataFrame] | None]] = {
    "avg_popularity_by_language": (mt.avg_popularity_by_language, mt.order_language_mart),
    "avg_vote_count_by_genre": (mt.avg_vote_count_by_genre, None),
    "most_popular_genres": (mt.most_popular_genres, mt.order_genre_mart),
    "movies_by_genre": (mt.movies_by_genre, None),
    "movies_by_release_year": (mt.movies_by_release_year, mt.order_year_mart),
    "top_10_most_popular_movies": (lambda s: mt.top_movies(s).drop("rank"), None),
}


@dataclass(frozen=True)
class HistorySpec:
    """One change history: how staging gives its input, key, checked columns, and the mart equal to its input."""

    name: str
    build: Callable[..., DataFrame]
    key: str
    check_cols: tuple[str, ...]
    mart: str | None = None


def _top_distinct(staging: DataFrame, keys=None) -> DataFrame:
    return mt.top_movies_distinct(staging, keys=keys).drop("rank")


# The seven histories, in the order the refresh applies them.
HISTORIES = [
    HistorySpec("movie", mt.latest_per_movie, "movie_id",
                ("movie_title", "release_date", "original_language", "vote_count", "vote_average", "popularity")),
    HistorySpec("language_popularity", mt.avg_popularity_by_language, "original_language",
                ("avg_popularity", "movie_count"), "avg_popularity_by_language"),
    HistorySpec("genre_votes", mt.avg_vote_count_by_genre, "genre", ("avg_vote_count",), "avg_vote_count_by_genre"),
    HistorySpec("genre_popularity", mt.most_popular_genres, "genre_name", ("movie_count", "avg_popularity"), "most_popular_genres"),
    HistorySpec("genre_count", mt.movies_by_genre, "genre", ("movie_count",), "movies_by_genre"),
    HistorySpec("release_year", mt.movies_by_release_year, "release_year", ("total_movies", "avg_popularity"), "movies_by_release_year"),
    HistorySpec("top_movies", _top_distinct, "movie_id", ("popularity",)),
]


def _pipeline(spark: SparkSession, sf_dir: str, params: Params = DEFAULT) -> Pipeline:
    return Pipeline(spark, sf_dir, params)


def stage_movies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Releases joined to titles on exact title text, published as a view."""
    p = _pipeline(spark, sf_dir)
    return publish_view(p.staging.select(*STAGING_COLUMNS), STAGING_VIEW)


def explode_genres(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each staging row spread over the genres of its matched title."""
    return _explode(_pipeline(spark, sf_dir).staging)


def _write_mart(spark: SparkSession, name: str, sf_dir: str) -> DataFrame:
    """Rebuild mart ``name`` from staging as a new full version of its table, and read it back."""
    build, order = MARTS[name]
    p = _pipeline(spark, sf_dir)
    written = write_and_read(spark, build(p.counted_staging), p.warehouse.new_version(f"marts/{name}"))
    return order(written) if order else written


def avg_popularity_by_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean popularity and row count per original language, highest mean first (mart rewritten)."""
    return _write_mart(spark, "avg_popularity_by_language", sf_dir)


def avg_vote_count_by_genre(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean vote count per genre of matched titles (mart rewritten)."""
    return _write_mart(spark, "avg_vote_count_by_genre", sf_dir)


def most_popular_genres(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row count and mean popularity per genre, most popular first, no limit (mart rewritten)."""
    return _write_mart(spark, "most_popular_genres", sf_dir)


def movies_by_genre(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of staging rows per genre (mart rewritten)."""
    return _write_mart(spark, "movies_by_genre", sf_dir)


def movies_by_release_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row count and mean popularity per release year, newest first (mart rewritten)."""
    return _write_mart(spark, "movies_by_release_year", sf_dir)


def top_movies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten most popular staging rows with their rank (mart rewritten)."""
    p = _pipeline(spark, sf_dir)
    path = p.warehouse.new_version("marts/top_10_most_popular_movies_ranked")
    return write_and_read(spark, mt.top_movies(p.counted_staging), path).orderBy("rank")


def top_movies_distinct(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten most popular distinct movies with their rank."""
    return mt.top_movies_distinct(_pipeline(spark, sf_dir).counted_staging)


def latest_per_movie(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per staged movie with its release columns (fan-out undone)."""
    return mt.latest_per_movie(_pipeline(spark, sf_dir).counted_staging)


def genre_language_popularity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row count and mean popularity per (genre, original language)."""
    return mt.genre_language_popularity(_pipeline(spark, sf_dir).counted_staging)


def language_year_popularity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row count and mean popularity per (original language, release year)."""
    return mt.language_year_popularity(_pipeline(spark, sf_dir).counted_staging)


def _checked_marts(staging: DataFrame) -> dict[str, DataFrame]:
    return {
        "top_10_most_popular_movies": mt.top_movies(staging),
        "most_popular_genres": mt.most_popular_genres(staging),
        "avg_popularity_by_language": mt.avg_popularity_by_language(staging),
    }


def not_null_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Null counts of the three mart columns the checks require to be filled."""
    return qc.not_null_checks(_checked_marts(_pipeline(spark, sf_dir).counted_staging))


def unique_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Movie ids that fill more than one rank of the top-ten mart."""
    return qc.unique(mt.top_movies(_pipeline(spark, sf_dir).counted_staging), "movie_id")


def check_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One pass-or-fail row for each of the four checks that gate the histories."""
    return qc.check_report(_checked_marts(_pipeline(spark, sf_dir).counted_staging))


def write_marts(spark: SparkSession, staging: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Build the six marts from ``staging``, write each under ``out_dir/marts`` and return the written tables."""
    return run_all({
        name: (lambda name=name, build=build: write_and_read(spark, build(staging), f"{out_dir}/marts/{name}"))
        for name, (build, _) in MARTS.items()
    })


def run_refresh(spark: SparkSession, releases: DataFrame, titles: DataFrame, out_dir: str,
                at: datetime, history_dir: str | Callable[[], str | None] | None = None) -> DataFrame:
    """Rebuild staging and the marts, check them, then update the histories if all pass.

    Staging is published as a view (not stored). The six marts read it with
    titles counted per text, which is written once under ``out_dir``. Each mart is rewritten in full under ``out_dir``; the
    checks read the written marts. Histories are read from ``history_dir``
    (empty when absent) and each updated one is written as a new table under
    ``out_dir/histories``. ``history_dir`` may be a function, which is called once
    the checks have passed. Returns the written check report.
    """
    publish_view(_stage(releases, titles).select(*STAGING_COLUMNS), STAGING_VIEW)
    # As files it takes few tasks; a cached table would keep the many partitions of its shuffle.
    staging = write_and_read(spark, _stage(releases, titles_per_text(titles)), f"{out_dir}/counted_staging")
    written = write_marts(spark, staging, out_dir)
    report = write_and_read(spark, qc.check_report(written), f"{out_dir}/check_report")
    if qc.all_passed(report):
        stored = history_dir() if callable(history_dir) else history_dir

        def update(spec: HistorySpec) -> None:
            current = written[spec.mart] if spec.mart else spec.build(staging)
            prior = (
                load_or_empty(spark, f"{stored}/{spec.name}", hist.empty_history(current).schema)
                if stored
                else hist.empty_history(current)
            )
            updated = hist.snapshot(prior, current, spec.key, list(spec.check_cols), at, validate=False)
            write_table(updated, f"{out_dir}/histories/{spec.name}")

        run_all({spec.name: (lambda spec=spec: update(spec)) for spec in HISTORIES})
    return report


def refresh_analytics(spark: SparkSession, sf_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Refresh staging, marts, checks and histories at the final refresh time; return the report."""
    p = _pipeline(spark, sf_dir, params)
    return run_refresh(spark, p.releases, p.titles, new_run_dir(spark, "refresh"), params.refresh_at)


def title_fanout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Releases whose title matches two or more titles rows exactly.

    Title texts are reduced to their match count and distinct genre count
    first, so a hot text is one row before it meets the releases.
    """
    p = _pipeline(spark, sf_dir)
    per_text = p.titles.groupBy(F.col("primaryTitle").alias("title")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_distinct("genres").alias("distinct_genres"),
    )
    return (
        p.releases.select("movie_id", "title")
        .join(per_text.filter(F.col("matches") >= 2), "title")
        .select("movie_id", "title", "matches", "distinct_genres")
    )


def _loose(c):
    return F.lower(F.trim(c))


def unmatched_releases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Releases matching no title exactly, flagged when a trimmed, lower-cased match exists."""
    p = _pipeline(spark, sf_dir)
    exact = p.titles.select(F.col("primaryTitle").alias("title")).distinct()
    loose = p.titles.select(_loose(F.col("primaryTitle")).alias("_loose")).distinct().withColumn("near_match", F.lit(True))
    un = p.releases.select("movie_id", "title").join(exact, "title", "left_anti")
    return un.withColumn("_loose", _loose(F.col("title"))).join(loose, "_loose", "left").select(
        "movie_id", "title", F.coalesce("near_match", F.lit(False)).alias("near_match")
    )


def fuzzy_title_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per release: exact, normalised, fuzzy (one edit) or no match to the titles, with the best match."""
    from cinelake.operators.fuzzy import fuzzy_match

    p = _pipeline(spark, sf_dir)
    return fuzzy_match(p.releases, p.titles)


def title_match_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per valid pull: its releases matched to the titles exactly, only after normalising,
    only within one edit, or not at all (against the final titles table)."""
    from cinelake.operators.fuzzy import fuzzy_match

    p = _pipeline(spark, sf_dir)
    rows = p.release_batches.select("pull_id", "movie_id", "title")
    kinds = fuzzy_match(rows, p.titles, keys=["pull_id", "movie_id"])
    counts = kinds.groupBy("pull_id").agg(
        F.count(F.lit(1)).alias("releases"),
        *[F.sum((F.col("match_kind") == k).cast("long")).alias(k) for k in ("exact", "normalized", "fuzzy", "none")],
    )
    return counts.select("pull_id", "releases", "exact", "normalized", "fuzzy", "none")


def genre_crosswalk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often matched movies carry a feed genre and a title-dump genre together.

    ``confidence`` is the share of a feed genre's matches that have the dump
    genre; ``lift`` compares it with the dump genre's share of all matches.
    """
    p = Pipeline(spark, sf_dir)
    releases = p.releases.select("title", F.col("genre_ids").alias("feed"))
    titles = p.titles.select(F.col("primaryTitle").alias("title"), F.col("genres").alias("dump"))
    # Matches with the same two texts are counted together before any list is spread.
    texts = releases.join(titles, "title").groupBy("feed", "dump").agg(F.count(F.lit(1)).alias("n"))

    def names(text: str) -> Column:
        return F.array_distinct(F.array_remove(split_genres(F.coalesce(F.col(text), F.lit(""))), ""))

    lists = texts.select(names("feed").alias("feed"), names("dump").alias("dump"), "n")
    by_feed = lists.select(F.explode("feed").alias("feed_genre"), "dump", "n")
    feed_total = by_feed.groupBy("feed_genre").agg(F.sum("n").alias("of_feed"))
    dump_total = lists.select(F.explode("dump").alias("dump_genre"), "n").groupBy("dump_genre").agg(F.sum("n").alias("of_dump"))
    both = by_feed.select("feed_genre", F.explode("dump").alias("dump_genre"), "n")
    both = both.groupBy("feed_genre", "dump_genre").agg(F.sum("n").alias("matches"))
    confidence = F.col("matches") / F.col("of_feed")
    total = lists.agg(F.sum("n")).scalar()
    return both.join(feed_total, "feed_genre").join(dump_total, "dump_genre").select(
        "feed_genre", "dump_genre", "matches", confidence.alias("confidence"),
        (confidence / (F.col("of_dump") / total)).alias("lift"),
    )
