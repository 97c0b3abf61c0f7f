"""Fuzzy title matching against an all-pairs brute force, and the learned popularity fill."""

import re

import pytest
from pyspark.sql import functions as F

from cinelake.operators.fuzzy import MAX_DISTANCE, fuzzy_match
from cinelake.operators.imputation_model import holdout_quality
from cinelake.plans.model import Pipeline
from cinelake.plans.releases import learned_popularity_imputation

# Invented titles: case, spacing, punctuation and one-letter changes.
TITLES = ["Alien", "???", "Harbor of Glass", "Tidewalker", "Pilot", "Pilot", "The Long Night", "Oak", "Ember Fall",
          "Réunion", "Star-Gazer"]
RELEASES = [(1, "Harbor of Glass"), (2, "harbor  of glass"), (3, "Tidewalkr"), (4, "Pilot"), (5, "pilot!"),
            (6, "The Long Nights"), (7, "Oaks"), (8, "Ember  Fall."), (9, "Reunion"), (10, "Star Gazer"),
            (11, "Nothing Alike"), (12, "Alie"), (13, "!!!"), (14, None)]


def _norm(t):
    return re.sub(r"[\s!-/:-@\[-`{-~]+", " ", t.lower()).strip() if t else t


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _expected():
    out = {}
    for mid, title in RELEASES:
        if title in TITLES:
            out[mid] = "exact"
            continue
        n = _norm(title)
        dists = [_lev(n, _norm(t)) for t in TITLES if n and _norm(t)]
        best = min(dists) if dists else None
        out[mid] = ("normalized" if best == 0 else "fuzzy" if best is not None and best <= MAX_DISTANCE
                    else "none")
    return out


def test_fuzzy_match_equals_all_pairs(spark):
    titles = spark.createDataFrame([(t,) for t in TITLES], "primaryTitle string")
    releases = spark.createDataFrame(RELEASES, "movie_id long, title string")
    got = {r.movie_id: r.match_kind for r in fuzzy_match(releases, titles).collect()}
    assert got == _expected()
    pilot = fuzzy_match(releases, titles).filter(F.col("movie_id") == 5).first()
    assert pilot.matched_title == "Pilot" and pilot.matched_titles == 2


def test_fuzzy_match_broadcasts_no_texts(spark):
    titles = spark.createDataFrame([(t,) for t in TITLES], "primaryTitle string")
    releases = spark.createDataFrame(RELEASES, "movie_id long, title string")
    found = fuzzy_match(releases.coalesce(1), titles.coalesce(1))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def learned(spark, data_dir):
    return learned_popularity_imputation(spark, f"{data_dir}/sf0.001")


def test_learned_fill_is_positive_and_repeatable(spark, data_dir, learned):
    rows = learned.collect()
    assert rows and all(r.predicted_popularity > 0 for r in rows)
    assert {r.role for r in rows} <= {"train", "holdout", "impute"}
    assert all((r.role == "holdout") == (r.page_id % 5 == 0) for r in rows if r.role != "impute")
    again = {(r.page_id, r.pos): r.predicted_popularity
             for r in learned_popularity_imputation(spark, f"{data_dir}/sf0.001").collect()}
    assert all(again[(r.page_id, r.pos)] == r.predicted_popularity for r in rows)


def test_learned_fill_beats_the_median(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    records = Pipeline(spark, folder).feed.loadable
    found = holdout_quality(records, learned_popularity_imputation(spark, folder)).first()
    assert found.model_mae < 0.9 * found.median_mae


def test_title_match_quality_adds_up(spark, data_dir):
    from cinelake.plans.analytics import title_match_quality
    from cinelake.plans.releases_sql import FEED_CTES
    from cinelake.plans.titles_sql import TITLE_CTES
    from sqlcompare import duck

    folder = f"{data_dir}/sf0.001"
    got = {r.pull_id: r for r in title_match_quality(spark, folder).collect()}
    sql = f"""WITH {FEED_CTES}, {TITLE_CTES},
    b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pull_id, movie_id ORDER BY page DESC, pos DESC)
          AS rn FROM loadable) WHERE rn = 1)
    SELECT pull_id, count(*), count(*) FILTER (WHERE title IN (SELECT primaryTitle FROM titles)) FROM b
    GROUP BY pull_id"""
    exp = duck(folder).execute(sql).fetchall()
    assert {p for p, _, _ in exp} == set(got)
    for pull, n, exact in exp:
        r = got[pull]
        assert r.releases == n and r.exact == exact
        assert r.exact + r.normalized + r.fuzzy + r.none == n
