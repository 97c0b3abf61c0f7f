"""Every query with reference SQL returns the same rows as that SQL on the landed tables."""

import os

import pytest

from cinelake.plans import (
    analytics,
    analytics_sql,
    catalogue,
    catalogue_sql,
    corrections,
    releases,
    releases_sql,
    titles,
    titles_sql,
    weekly,
    weekly_sql,
)
from sqlcompare import assert_same, duck

CASES = [
    (titles.read_title_dump, titles_sql.READ_TITLE_DUMP),
    (titles.coerce_start_year, titles_sql.COERCE_START_YEAR),
    (titles.filter_type_year, titles_sql.FILTER_TYPE_YEAR),
    (titles.drop_incomplete_titles, titles_sql.DROP_INCOMPLETE_TITLES),
    (titles.dedup_first_titles, titles_sql.DEDUP_FIRST_TITLES),
    (titles.clean_titles, titles_sql.CLEAN_TITLES),
    (titles.load_titles, titles_sql.LOAD_TITLES),
    (titles.title_load_report, titles_sql.TITLE_LOAD_REPORT),
    (titles.upsert_titles, titles_sql.UPSERT_TITLES),
    (titles.title_dump_diff, titles_sql.TITLE_DUMP_DIFF),
    (titles.dump_quality_profile, titles_sql.DUMP_QUALITY_PROFILE),
    (titles.title_frequency_top, titles_sql.TITLE_FREQUENCY_TOP),
    (titles.catalogue_genre_trends, titles_sql.CATALOGUE_GENRE_TRENDS),
    (releases.read_feed_pages, releases_sql.READ_FEED_PAGES),
    (releases.complete_pulls, releases_sql.COMPLETE_PULLS),
    (releases.parse_release_dates, releases_sql.PARSE_RELEASE_DATES),
    (releases.invalid_records, releases_sql.INVALID_RECORDS),
    (releases.rejected_pulls, releases_sql.REJECTED_PULLS),
    (releases.filter_release_range, releases_sql.FILTER_RELEASE_RANGE),
    (releases.filter_recent, releases_sql.FILTER_RECENT),
    (releases.impute_metrics, releases_sql.IMPUTE_METRICS),
    (releases.decode_genre_ids, releases_sql.DECODE_GENRE_IDS),
    (releases.clean_releases, releases_sql.CLEAN_RELEASES),
    (releases.dedup_last_releases, releases_sql.DEDUP_LAST_RELEASES),
    (releases.ingest_releases, releases_sql.INGEST_RELEASES),
    (releases.upsert_releases, releases_sql.UPSERT_RELEASES),
    (releases.release_merge_stats, releases_sql.RELEASE_MERGE_STATS),
    (releases.mark_history, releases_sql.MARK_HISTORY),
    (releases.current_mark, releases_sql.CURRENT_MARK),
    (releases.releases_as_of, releases_sql.RELEASES_AS_OF),
    (releases.pull_row_counts, releases_sql.PULL_ROW_COUNTS),
    (releases.pull_lateness, releases_sql.PULL_LATENESS),
    (releases.imputed_share_by_pull, releases_sql.IMPUTED_SHARE_BY_PULL),
    (corrections.keep_measured_metrics, releases_sql.KEEP_MEASURED_METRICS),
    (corrections.withdraw_pulls, releases_sql.WITHDRAW_PULLS),
    (releases.salvage_rejected_pulls, releases_sql.SALVAGE_REJECTED_PULLS),
    (releases.release_metric_drift, releases_sql.RELEASE_METRIC_DRIFT),
    (analytics.stage_movies, analytics_sql.STAGE_MOVIES),
    (analytics.explode_genres, analytics_sql.EXPLODE_GENRES),
    (analytics.avg_popularity_by_language, analytics_sql.AVG_POPULARITY_BY_LANGUAGE),
    (analytics.avg_vote_count_by_genre, analytics_sql.AVG_VOTE_COUNT_BY_GENRE),
    (analytics.most_popular_genres, analytics_sql.MOST_POPULAR_GENRES),
    (analytics.movies_by_genre, analytics_sql.MOVIES_BY_GENRE),
    (analytics.movies_by_release_year, analytics_sql.MOVIES_BY_RELEASE_YEAR),
    (analytics.latest_per_movie, analytics_sql.LATEST_PER_MOVIE),
    (analytics.top_movies, analytics_sql.TOP_MOVIES),
    (analytics.top_movies_distinct, analytics_sql.TOP_MOVIES_DISTINCT),
    (analytics.genre_language_popularity, analytics_sql.GENRE_LANGUAGE_POPULARITY),
    (analytics.language_year_popularity, analytics_sql.LANGUAGE_YEAR_POPULARITY),
    (analytics.not_null_checks, analytics_sql.NOT_NULL_CHECKS),
    (analytics.unique_check, analytics_sql.UNIQUE_CHECK),
    (analytics.check_report, analytics_sql.CHECK_REPORT),
    (analytics.refresh_analytics, analytics_sql.REFRESH_ANALYTICS),
    (analytics.title_fanout, analytics_sql.TITLE_FANOUT),
    (analytics.unmatched_releases, analytics_sql.UNMATCHED_RELEASES),
    (analytics.genre_crosswalk, analytics_sql.GENRE_CROSSWALK),
    (catalogue.unified_catalogue, catalogue_sql.UNIFIED_CATALOGUE),
    (catalogue.release_competition, catalogue_sql.RELEASE_COMPETITION),
    (weekly.movie_history, weekly_sql.MOVIE_HISTORY),
    (weekly.language_popularity_history, weekly_sql.LANGUAGE_POPULARITY_HISTORY),
    (weekly.genre_votes_history, weekly_sql.GENRE_VOTES_HISTORY),
    (weekly.genre_popularity_history, weekly_sql.GENRE_POPULARITY_HISTORY),
    (weekly.genre_count_history, weekly_sql.GENRE_COUNT_HISTORY),
    (weekly.release_year_history, weekly_sql.RELEASE_YEAR_HISTORY),
    (weekly.top_movies_history, weekly_sql.TOP_MOVIES_HISTORY),
    (weekly.history_as_of, weekly_sql.HISTORY_AS_OF),
    (weekly.weekly_language_popularity, weekly_sql.WEEKLY_LANGUAGE_POPULARITY),
    (weekly.weekly_genre_popularity, weekly_sql.WEEKLY_GENRE_POPULARITY),
    (weekly.weekly_top_movies, weekly_sql.WEEKLY_TOP_MOVIES),
    (weekly.weekly_release_growth, weekly_sql.WEEKLY_RELEASE_GROWTH),
    (weekly.weekly_language_year_popularity, weekly_sql.WEEKLY_LANGUAGE_YEAR_POPULARITY),
    (weekly.weekly_genre_fanout, weekly_sql.WEEKLY_GENRE_FANOUT),
    (weekly.weekly_unmatched_titles, weekly_sql.WEEKLY_UNMATCHED_TITLES),
    (weekly.weekly_refresh_replay, weekly_sql.WEEKLY_REFRESH_REPLAY),
]


def _folders(root):
    out = [f"{root}/sf0.001"]
    odd = os.path.join(os.path.dirname(root), "odd") if not os.path.isdir(f"{root}/odd") else f"{root}/odd"
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    for folder in _folders(data_dir):
        assert_same(query(spark, folder), duck(folder), sql)


def test_ordered_marts_come_back_in_order(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    lang = analytics.avg_popularity_by_language(spark, folder).collect()
    keys = [(-r.avg_popularity, r.original_language) for r in lang]
    assert keys == sorted(keys)
    years = [r.release_year for r in analytics.movies_by_release_year(spark, folder).collect()]
    assert years == sorted(years, reverse=True)
    ranks = [r.rank for r in analytics.top_movies(spark, folder).collect()]
    assert ranks == list(range(1, len(ranks) + 1))
