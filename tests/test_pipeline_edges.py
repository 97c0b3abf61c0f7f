"""The pipeline on a handful of edge-case rows (titles and releases invented for the tests)."""

from datetime import datetime

import pytest

from builders import NA, RUN_AT, codes_df, dump_df, page, pages_df, record
from cinelake.operators import marts as mt
from cinelake.operators import quality as qc
from cinelake.operators.staging import stage_movies
from cinelake.plans.model import FeedModel, Params, TitleModel
from cinelake.plans.releases import current_mark_of, mark_table

PARAMS = Params(year=2024)

DUMP_ROWS = [
    ("tt01", "movie", "Alder", "2024", "Drama,Comedy"),
    ("tt02", "movie", "Birch", "2024", "Drama"),
    ("tt03", "movie", "Birch", "2024", "Horror"),
    ("tt04", "short", "Cedar", "2024", "Drama"),
    ("tt05", "movie", "Dogwood", "2023", "Drama"),
    ("tt06", "movie", "Elm", NA, "Drama"),
    ("tt07", "movie", "Fir", "2024", NA),
    ("tt01", "movie", "Alder II", "2024", "War"),
    ("tt08", "movie", "NA", "2024", "Comedy"),
    ("tt09", "movie", '"Gum\'s" Tale', "2024", "Comedy"),
]

FEED_ROWS = [
    record(1, "Alder", "2024-12-02", "en", 10.0, 7.0, 100, [18, 35]),
    record(2, "Birch", "2024-12-08", "en", 30.0, 6.0, 10, [27]),
    record(3, "Cedar", "2024-12-05", "ja", 0.0, None, -1, []),
    record(4, "alder", "2024-12-03", "ja", 15.0, 5.0, 4, [999, 28]),
    record(5, "Elm", "2024-12-01", "en", 50.0, 5.0, 5, [18]),
    record(6, "Fir", "", "en", 50.0, 5.0, 5, [18]),
    record(7, "NA", "2025-01-02", "fr", 12.0, 8.0, 2, None),
    record(1, "Alder", "2024-12-02", "en", 20.0, 7.5, 120, [18, 35]),
]


@pytest.fixture(scope="module")
def model(spark):
    pages = pages_df(spark, [page(11, 1, RUN_AT, 1, 1, FEED_ROWS)])
    feed = FeedModel(pages, codes_df(spark), PARAMS)
    title = TitleModel(dump_df(spark, DUMP_ROWS), PARAMS)
    staging = stage_movies(feed.releases, title.titles)
    return feed, title, staging


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_titles(model):
    _, title, _ = model
    got = _rows(title.titles, "tconst", "primaryTitle", "genres")
    assert got == [
        ("tt01", "Alder", "Drama,Comedy"), ("tt02", "Birch", "Drama"), ("tt03", "Birch", "Horror"),
        ("tt08", "NA", "Comedy"), ("tt09", '"Gum\'s" Tale', "Comedy"),
    ]


def test_releases_and_imputation(model):
    feed, _, _ = model
    rel = {r.movie_id: r for r in feed.releases.collect()}
    assert sorted(rel) == [1, 2, 3, 4, 7]
    assert (rel[1].popularity, rel[1].vote_average, rel[1].vote_count) == (20.0, 7.5, 120)
    assert (rel[3].popularity, rel[3].vote_average, rel[3].vote_count) == (2.0, 10.0, 18)
    assert rel[3].genre_ids == "" and rel[7].genre_ids == "" and rel[4].genre_ids == "999,Action"


def test_marts(model):
    _, _, s = model
    assert s.count() == 6
    lang = {r.original_language: (round(r.avg_popularity, 4), r.movie_count)
            for r in mt.avg_popularity_by_language(s).collect()}
    assert lang == {"en": (26.6667, 3), "fr": (12.0, 1), "ja": (8.5, 2)}
    votes = {r.genre: r.avg_vote_count for r in mt.avg_vote_count_by_genre(s).collect()}
    assert votes == {"Comedy": 61.0, "Drama": 65.0, "Horror": 10.0}
    pop = [(r.genre_name, r.movie_count, r.avg_popularity)
           for r in mt.order_genre_mart(mt.most_popular_genres(s)).collect()]
    assert pop == [("Horror", 1, 30.0), ("Drama", 2, 25.0), ("Comedy", 2, 16.0)]
    assert {r.genre: r.movie_count for r in mt.movies_by_genre(s).collect()} == {
        "Comedy": 2, "Drama": 2, "Horror": 1}
    years = [(r.release_year, r.total_movies, round(r.avg_popularity, 4))
             for r in mt.order_year_mart(mt.movies_by_release_year(s)).collect()]
    assert years == [(2025, 1, 12.0), (2024, 5, 19.4)]
    assert [r.movie_id for r in mt.top_movies(s).orderBy("rank").collect()] == [2, 2, 1, 4, 7, 3]
    assert sorted(r.movie_id for r in mt.latest_per_movie(s).collect()) == [1, 2, 3, 4, 7]
    assert [r.movie_id for r in mt.top_movies_distinct(s).orderBy("rank").collect()] == [2, 1, 4, 7, 3]


def test_check_report_fails_on_fanout(model):
    _, _, s = model
    marts = {
        "top_10_most_popular_movies": mt.top_movies(s),
        "most_popular_genres": mt.most_popular_genres(s),
        "avg_popularity_by_language": mt.avg_popularity_by_language(s),
    }
    rep = {(r.check, r.relation): (r.failures, r.passed) for r in qc.check_report(marts).collect()}
    assert rep[("unique", "top_10_most_popular_movies")] == (1, False)
    assert all(v == (0, True) for k, v in rep.items() if k[0] == "not_null")
    assert not qc.all_passed(qc.check_report(marts))


def test_mark(model):
    feed, _, _ = model
    marks = mark_table(feed)
    assert [r.mark.isoformat() for r in marks.collect()] == ["2025-01-02"]
    assert current_mark_of(marks).first().last_processed_date.isoformat() == "2025-01-02"


def _single_pull(spark, rows, **kw):
    pages = pages_df(spark, [page(21, 9, RUN_AT, 1, 1, rows, **kw)])
    return FeedModel(pages, codes_df(spark), PARAMS)


def test_bad_records_reject_the_pull(spark):
    good = record(10, "Oak", "2024-12-05", "en", 1.0, 1.0, 1, [18])
    for bad, reason in [
        (record(11, "Ash", "soon", "en", 1.0, 1.0, 1, [18]), "malformed_date"),
        (record(None, "Ash", "2024-12-05", "en", 1.0, 1.0, 1, [18]), "null_id"),
        (record(12, None, "2024-12-05", "en", 1.0, 1.0, 1, [18]), "null_title"),
    ]:
        m = _single_pull(spark, [good, bad])
        assert m.releases.count() == 0
        st = m.status.first()
        assert not st.valid and st[reason] == 1


def test_null_language_loads_and_is_text_none(spark):
    m = _single_pull(spark, [record(10, "Oak", "2024-12-05", None, float("nan"), 1.0, 1, [18])])
    r = m.releases.first()
    assert r.original_language == "None"
    assert 1.0 <= r.popularity <= 10.0 and r.popularity == int(r.popularity)


def test_failed_or_missing_pages_reject(spark):
    rows = [record(10, "Oak", "2024-12-05", "en", 1.0, 1.0, 1, [18])]
    failed = pages_df(spark, [page(31, 5, RUN_AT, 1, 1, None, status=503)])
    assert not FeedModel(failed, codes_df(spark), PARAMS).status.first().valid
    gap = pages_df(spark, [page(32, 6, RUN_AT, 1, 3, rows), page(33, 6, RUN_AT, 3, 3, rows)])
    st = FeedModel(gap, codes_df(spark), PARAMS).status.first()
    assert not st.complete and st.pages_seen == 2 and st.expected_pages == 3


def test_redelivered_page_counts_once(spark):
    rows = [record(10, "Oak", "2024-12-05", "en", 1.0, 1.0, 1, [18])]
    p = page(41, 7, RUN_AT, 1, 1, rows)
    m = FeedModel(pages_df(spark, [p, p]), codes_df(spark), PARAMS)
    assert m.records.count() == 1 and m.status.first().complete


def test_empty_pull_changes_nothing(spark):
    m = FeedModel(pages_df(spark, [page(51, 8, RUN_AT, 1, 1, [])]), codes_df(spark), PARAMS)
    assert m.status.first().valid
    assert m.releases.count() == 0
    assert mark_table(m).count() == 0
    assert current_mark_of(mark_table(m)).first().last_processed_date is None


def test_last_record_wins_across_pulls(spark):
    early = datetime(2024, 12, 8, 0, 0, 5)
    late = datetime(2024, 12, 9, 0, 0, 0)
    p1 = page(61, 1, early, 1, 1, [record(1, "Oak", "2024-12-05", "en", 5.0, 1.0, 1, [18])],
              fetched_at=late)
    p2 = page(62, 2, early, 1, 1, [record(1, "Oak", "2024-12-05", "en", 9.0, 1.0, 1, [18])],
              fetched_at=early)
    m = FeedModel(pages_df(spark, [p1, p2]), codes_df(spark), PARAMS)
    # Pull 1 landed later, so it loads last and its record wins.
    assert m.releases.first().popularity == 5.0
