"""Results built from stretches of refreshes equal those built from a copy of the tables per refresh."""

import random
from datetime import date

import pytest

from cinelake.operators import marts as mt
from cinelake.operators import over_time
from cinelake.operators import staging as st

WEEK = ["week"]
RELEASES = (
    "movie_id long, title string, release_date date, original_language string, popularity double, "
    "vote_average double, vote_count long, since int, until int"
)
MARTS = ["avg_popularity_by_language", "avg_vote_count_by_genre", "most_popular_genres", "movies_by_genre", "movies_by_release_year", "language_year_popularity"]


def _stretches(rng, refreshes):
    """Made-up consecutive versions, at times with pauses between them."""
    cuts = sorted(rng.sample(range(refreshes + 1), min(refreshes + 1, 4)))
    return [pair for pair in zip(cuts, cuts[1:], strict=False) if rng.random() < 0.8]


@pytest.fixture(scope="module", params=[1, 11, 52])
def tables(request, spark):
    refreshes, rng = request.param, random.Random(request.param)
    texts, genres = ["Pilot", "a", "b", "", "alone"], ["Drama", "Drama,Drama", "", None, "War, Drama"]
    releases = [
        (i, rng.choice(texts), date(2025 + rng.randrange(3), 1, 1), rng.choice(["en", "fr", None]),
         rng.choice([None, 0.1, 2.5, 7.123456]), 5.0, rng.choice([None, 3, 10]), *stretch)
        for i in range(40) for stretch in _stretches(rng, refreshes)
    ]
    titles = [(rng.choice(texts[:-1]), rng.choice(genres), *stretch) for _ in range(12) for stretch in _stretches(rng, refreshes)]
    return (
        refreshes,
        spark.createDataFrame(releases, RELEASES).cache(),
        spark.createDataFrame(titles, "primaryTitle string, genres string, since int, until int").cache(),
    )


def _same(found, expected):
    columns = sorted(expected.columns)
    assert sorted(columns) == sorted(found.columns)
    rows = sorted(map(str, found.select(*columns).collect()))
    assert rows == sorted(map(str, expected.select(*columns).collect()))
    return rows


def test_staging_and_marts(tables):
    refreshes, releases, titles = tables
    staged = over_time.stage_movies(releases, titles, refreshes).cache()
    copies = st.stage_movies(over_time.at_each_refresh(releases), over_time.at_each_refresh(titles), WEEK).cache()
    assert _same(over_time.at_each_refresh(staged), copies)
    for name in MARTS:
        _same(over_time.at_each_refresh(getattr(over_time, name)(staged)), getattr(mt, name)(copies, WEEK))
    for k in (1, 10):
        _same(over_time.top_movies(staged, refreshes, k), mt.top_movies(copies, k, WEEK))


def test_titles_counted_per_text_give_the_same_marts(tables):
    refreshes, releases, titles = tables
    full = over_time.stage_movies(releases, titles, refreshes).cache()
    counted = over_time.stage_movies(releases, st.titles_per_text(titles, over_time.STRETCH), refreshes).cache()
    once = releases.where("since = 0"), titles.where("since = 0")
    staged, per_release = st.stage_movies(*once).cache(), st.stage_movies(once[0], st.titles_per_text(once[1])).cache()
    assert per_release.count() == once[0].count()
    for name in MARTS:
        _same(over_time.at_each_refresh(getattr(over_time, name)(counted)), over_time.at_each_refresh(getattr(over_time, name)(full)))
        _same(getattr(mt, name)(per_release), getattr(mt, name)(staged))
    for k in (1, 10, 200):
        _same(over_time.top_movies(counted, refreshes, k), over_time.top_movies(full, refreshes, k))
        _same(mt.top_movies(per_release, k), mt.top_movies(staged, k))
    _same(mt.latest_per_movie(per_release), mt.latest_per_movie(staged))


def test_many_releases_and_titles_of_one_text_stay_one_row_per_release(spark):
    releases = spark.range(300).selectExpr(
        "id AS movie_id", "'Pilot' AS title", "DATE'2026-01-01' AS release_date", "'en' AS original_language",
        "0.1D AS popularity", "5D AS vote_average", "3L AS vote_count", "0 AS since", "9 AS until")
    titles = spark.range(300).selectExpr("'Pilot' AS primaryTitle", "'Drama,War' AS genres", "CAST(id % 3 AS int) AS since", "9 AS until")
    staged = over_time.stage_movies(releases, st.titles_per_text(titles, over_time.STRETCH), 9)
    assert staged.count() == 3 * 300
    assert over_time.movies_by_genre(staged).where("until = 9").select("genre", "movie_count").sort("genre").collect() == [("Drama", 90000), ("War", 90000)]


def test_blocks_cover_each_stretch_once(spark):
    pairs = [(a, b, f"{a}-{b}") for a in range(14) for b in range(a + 1, 14)]
    blocks = over_time.in_aligned_blocks(spark.createDataFrame(pairs, "since int, until int, name string"), 13).collect()
    covered = {}
    for block in blocks:
        covered.setdefault(block.name, []).extend(range(block.since, block.until))
    assert {name: sorted(weeks) for name, weeks in covered.items()} == {name: list(range(a, b)) for a, b, name in pairs}
    assert len({(b.since, b.until) for b in blocks}) < 2 * 13


def test_nothing_staged(tables):
    refreshes, releases, titles = tables
    none = over_time.stage_movies(releases.limit(0), titles, refreshes)
    assert over_time.most_popular_genres(none).isEmpty() and over_time.top_movies(none, refreshes).isEmpty()
    alone = over_time.stage_movies(releases, titles.limit(0), refreshes)
    assert alone.count() == releases.count() and alone.where("primary_title is not null").isEmpty()
