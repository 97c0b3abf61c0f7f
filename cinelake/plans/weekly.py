"""The year's weekly refreshes, replayed at once.

Refresh ``k`` (``k = 0..n_weeks-1``) runs on Sunday ``first_week + 7k`` at
``00:30`` on the pulls landed by then and the dumps dated on or before that
day. :class:`cinelake.plans.model.WeeklyModel` stages every refresh in one
plan whose rows hold for a stretch of refreshes. Marts follow from the changes
between refreshes (:mod:`cinelake.operators.over_time`), and each change
history is the set-based replay of the values that changed
(:func:`cinelake.operators.history.replay`), which equals applying the
refreshes one after the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.operators import history as hist
from cinelake.operators import marts as mt
from cinelake.operators import over_time
from cinelake.operators import quality as qc
from cinelake.plans.analytics import HISTORIES, HistorySpec
from cinelake.plans.model import DEFAULT, Params, Pipeline, WeeklyModel
from cinelake.plans.store import run_all, write_and_read, write_table
from cinelake.session import new_run_dir

# Five of the six marts over all refreshes; the sixth is the top ten.
MARTS_OVER_TIME = {
    "avg_popularity_by_language": over_time.avg_popularity_by_language,
    "avg_vote_count_by_genre": over_time.avg_vote_count_by_genre,
    "most_popular_genres": over_time.most_popular_genres,
    "movies_by_genre": over_time.movies_by_genre,
    "movies_by_release_year": over_time.movies_by_release_year,
}


def _weekly(spark: SparkSession, sf_dir: str, params: Params = DEFAULT) -> WeeklyModel:
    return Pipeline(spark, sf_dir, params).weekly


def history_input(wm: WeeklyModel, spec: HistorySpec) -> DataFrame:
    """Each value of a history's input with the stretch of refreshes that it held for.

    Staging keeps every release, so a movie's latest staging row is its release row.
    """
    if spec.mart in MARTS_OVER_TIME:
        return MARTS_OVER_TIME[spec.mart](wm.staging)
    movies = wm.releases.withColumnRenamed("title", "movie_title")
    if spec.name == "movie":
        return movies.select(*mt.MOVIE_COLUMNS, *over_time.STRETCH)
    top = over_time.top_movies(movies, wm.params.n_weeks).drop("rank")
    return top.withColumns({"since": F.col("week"), "until": F.col("week") + 1}).drop("week")


def weekly_checks(wm: WeeklyModel) -> DataFrame:
    """Per refresh: the four check failure counts and whether all passed."""
    top = over_time.top_movies(wm.staging, wm.params.n_weeks)

    def count(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("week").agg(F.count(F.lit(1)).alias(name))

    genres, languages = over_time.most_popular_genres(wm.staging), over_time.avg_popularity_by_language(wm.staging)
    failures = {
        "f_top_null": top.where("movie_id is null"),
        "f_genre_null": over_time.at_each_refresh(genres.where("genre_name is null")),
        "f_lang_null": over_time.at_each_refresh(languages.where("original_language is null")),
        "f_unique": qc.unique(top, "movie_id", keys=["week"]),
    }
    out, passed = wm.weeks, F.lit(True)
    for name, rows in failures.items():
        out, passed = out.join(count(rows, name), "week", "left"), passed & (F.col(name) == 0)
    return out.fillna(0, subset=list(failures)).withColumn("checks_passed", passed)


def weekly_check_report(checks: DataFrame) -> DataFrame:
    """The weekly checks in report form: one row per week and check."""
    rows = F.array(
        *[
            F.struct(F.lit(chk).alias("check"), F.lit(rel).alias("relation"), F.lit(col).alias("column"),
                     F.col(f).cast("long").alias("failures"))
            for chk, rel, col, f in [
                ("not_null", "top_10_most_popular_movies", "movie_id", "f_top_null"),
                ("not_null", "most_popular_genres", "genre_name", "f_genre_null"),
                ("not_null", "avg_popularity_by_language", "original_language", "f_lang_null"),
                ("unique", "top_10_most_popular_movies", "movie_id", "f_unique"),
            ]
        ]
    )
    return checks.select(F.col("week_day").alias("week"), F.inline(rows)).withColumn(
        "passed", F.col("failures") == 0
    )


def history_of(wm: WeeklyModel, spec: HistorySpec, gate: DataFrame | None = None) -> DataFrame:
    """The history after every weekly refresh; with ``gate``, only passed weeks apply.

    A value enters the history at the first refresh that applies in its stretch.
    """
    values = history_input(wm, spec)
    data_cols = [c for c in values.columns if c not in over_time.STRETCH]
    if gate is None:
        runs = values.withColumn("week", F.col("since"))
    else:
        onward = Window.orderBy("week").rowsBetween(Window.currentRow, Window.unboundedFollowing)  # one row per refresh
        applied = gate.select(F.col("week").alias("since"), F.min(F.when(F.col("checks_passed"), F.col("week"))).over(onward).alias("week"))
        runs = values.join(applied, "since").where("week < until")
    return hist.replay(runs.select(*data_cols, wm.refresh_time().alias("run_time")), spec.key, list(spec.check_cols), data_cols, run_col="run_time")


def _spec(name: str) -> HistorySpec:
    return next(s for s in HISTORIES if s.name == name)


def _write_history(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write a history table (a new folder per run) and read it back."""
    return write_and_read(spark, df, f"{new_run_dir(spark, 'history')}/{name}_history")


def movie_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Change history of each movie's release columns over the weekly refreshes."""
    return _write_history(spark, "movie", history_of(_weekly(spark, sf_dir), _spec("movie")))


def language_popularity_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Change history of the per-language popularity mart over the weekly refreshes."""
    return _write_history(spark, "language_popularity",
                          history_of(_weekly(spark, sf_dir), _spec("language_popularity")))


def genre_votes_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Change history of the per-genre mean vote count over the weekly refreshes."""
    return _write_history(spark, "genre_votes", history_of(_weekly(spark, sf_dir), _spec("genre_votes")))


def genre_popularity_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Change history of the per-genre count and mean popularity over the weekly refreshes."""
    return _write_history(spark, "genre_popularity",
                          history_of(_weekly(spark, sf_dir), _spec("genre_popularity")))


def genre_count_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Change history of the per-genre row count over the weekly refreshes."""
    return _write_history(spark, "genre_count", history_of(_weekly(spark, sf_dir), _spec("genre_count")))


def release_year_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Change history of the per-year count and mean popularity over the weekly refreshes."""
    return _write_history(spark, "release_year", history_of(_weekly(spark, sf_dir), _spec("release_year")))


def top_movies_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Change history of the weekly top-ten distinct movies, versioned on popularity alone."""
    return _write_history(spark, "top_movies", history_of(_weekly(spark, sf_dir), _spec("top_movies")))


def history_as_of(spark: SparkSession, sf_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Each movie's release columns as the movie history held them at a past moment."""
    h = history_of(_weekly(spark, sf_dir, params), _spec("movie"))
    cols = ["movie_id", "movie_title", "release_date", "original_language", "vote_count",
            "vote_average", "popularity"]
    return hist.as_of(h, params.history_as_of, cols)


def weekly_language_popularity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The per-language popularity mart as each weekly refresh built it."""
    wm = _weekly(spark, sf_dir)
    m = over_time.at_each_refresh(over_time.avg_popularity_by_language(wm.staging))
    return m.select(wm.refresh_day().alias("week"), "original_language", "avg_popularity", "movie_count")


def weekly_genre_popularity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The per-genre count and popularity mart as each weekly refresh built it."""
    wm = _weekly(spark, sf_dir)
    m = over_time.at_each_refresh(over_time.most_popular_genres(wm.staging))
    return m.select(wm.refresh_day().alias("week"), "genre_name", "movie_count", "avg_popularity")


def weekly_top_movies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The top-ten staging rows of each weekly refresh (a movie may fill several ranks)."""
    wm = _weekly(spark, sf_dir)
    t = over_time.top_movies(wm.staging, wm.params.n_weeks, cols=["movie_id", "movie_title", "popularity"])
    return t.select(wm.refresh_day().alias("week"), "rank", "movie_id", "movie_title", "popularity")


def weekly_release_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per weekly refresh: releases, newly seen releases, staging rows and unmatched releases."""
    wm = _weekly(spark, sf_dir)
    rel = over_time.at_each_refresh(over_time.totals(wm.releases, []).withColumnRenamed("rows", "releases"))
    first = wm.releases.groupBy("movie_id").agg(F.min("since").alias("week"))
    new = first.groupBy("week").agg(F.count(F.lit(1)).alias("new_releases"))
    staged = over_time.totals(wm.staging, [], unmatched=F.col("primary_title").isNull().cast("long"))
    stg = over_time.at_each_refresh(staged.withColumnRenamed("rows", "staging_rows"))
    out = wm.weeks.join(rel, "week", "left").join(new, "week", "left").join(stg, "week", "left")
    cols = ["releases", "new_releases", "staging_rows", "unmatched"]
    return out.select(F.col("week_day").alias("week"),
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def weekly_unmatched_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per weekly refresh, the release titles without an exact title match, most frequent first."""
    wm = _weekly(spark, sf_dir)
    unmatched = over_time.totals(wm.staging.where("primary_title is null"), ["movie_title"])
    counts = over_time.at_each_refresh(unmatched.withColumnsRenamed({"movie_title": "title", "rows": "releases"}))
    # Ranks depend on the counts alone, and few different counts occur in a week.
    sizes = counts.groupBy("week", "releases").agg(F.count(F.lit(1)).alias("titles"))
    larger = Window.partitionBy("week").orderBy(F.desc("releases")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = sizes.select("week", "releases", (F.coalesce(F.sum("titles").over(larger), F.lit(0)) + 1).alias("rank"))
    return counts.join(ranks, ["week", "releases"]).join(wm.weeks, "week").select(
        F.col("week_day").alias("week"), "title", "releases", "rank"
    )


def run_weekly_replay(spark: SparkSession, wm: WeeklyModel, out_dir: str) -> DataFrame:
    """Replay the weekly refreshes with gating; write marts, reports and final histories.

    Each week's marts are written partitioned by week, each week's check
    report is kept, and the seven histories as of the last week are written.
    Returns, per history and week, whether the checks passed and how many
    versions the week opened and closed.
    """
    wm.persist()
    try:
        return _replay(spark, wm, out_dir)
    finally:
        wm.unpersist()


def _replay(spark: SparkSession, wm: WeeklyModel, out_dir: str) -> DataFrame:
    checks = write_and_read(spark, weekly_checks(wm), f"{out_dir}/weekly_checks")
    write_table(weekly_check_report(checks), f"{out_dir}/check_reports")
    weekly_marts = {name: over_time.at_each_refresh(build(wm.staging)) for name, build in MARTS_OVER_TIME.items()}
    weekly_marts["top_10_most_popular_movies"] = over_time.top_movies(wm.staging, wm.params.n_weeks)

    def write_mart(name):
        weekly_marts[name].write.mode("errorifexists").partitionBy("week").parquet(f"{out_dir}/marts/{name}")

    run_all({name: (lambda name=name: write_mart(name)) for name in weekly_marts})
    histories = run_all({
        spec.name: (lambda spec=spec: write_and_read(
            spark, history_of(wm, spec, gate=checks), f"{out_dir}/histories/{spec.name}"))
        for spec in HISTORIES
    })
    parts = []
    for spec in HISTORIES:
        h = histories[spec.name]
        opened = h.groupBy(F.col("valid_from").alias("run_time")).agg(F.count(F.lit(1)).alias("versions_opened"))
        closed = h.filter(F.col("valid_to").isNotNull()).groupBy(F.col("valid_to").alias("run_time")).agg(
            F.count(F.lit(1)).alias("versions_closed"))
        per = (
            checks.select("week_day", "run_time", "checks_passed")
            .join(opened, "run_time", "left")
            .join(closed, "run_time", "left")
            .select(
                F.lit(spec.name).alias("history"),
                F.col("week_day").alias("week"),
                "checks_passed",
                F.coalesce("versions_opened", F.lit(0)).cast("long").alias("versions_opened"),
                F.coalesce("versions_closed", F.lit(0)).cast("long").alias("versions_closed"),
            )
        )
        parts.append(per)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return write_and_read(spark, out, f"{out_dir}/replay_summary")


def weekly_refresh_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the year's weekly refreshes in order, gating and carrying all seven histories."""
    return run_weekly_replay(spark, _weekly(spark, sf_dir), new_run_dir(spark, "replay"))


def weekly_language_year_popularity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language-by-release-year mart as each weekly refresh built it (seasonal release mix)."""
    wm = _weekly(spark, sf_dir)
    m = over_time.at_each_refresh(over_time.language_year_popularity(wm.staging))
    return m.select(wm.refresh_day().alias("week"), "original_language", "release_year", "total_movies",
                    "avg_popularity")


def weekly_genre_fanout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per weekly refresh: releases whose title matches two or more titles, and the extra
    staging rows they add (matches beyond the first), to watch the join fan-out grow."""
    wm = _weekly(spark, sf_dir)
    matches = over_time.totals(wm.staging.where("primary_title is not null"), ["movie_id"]).where("rows >= 2")
    found = over_time.totals(matches.withColumn("extra", F.col("rows") - 1), [], extra_rows=F.col("extra"))
    per = over_time.at_each_refresh(found.withColumnRenamed("rows", "fanout_releases"))
    return wm.weeks.join(per, "week", "left").select(
        F.col("week_day").alias("week"),
        F.coalesce("fanout_releases", F.lit(0)).cast("long").alias("fanout_releases"),
        F.coalesce("extra_rows", F.lit(0)).cast("long").alias("extra_rows"),
    )
