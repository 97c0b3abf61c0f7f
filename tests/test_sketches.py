"""Approximate reports stay within their stated error bounds of the exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from cinelake.operators import sketches as sk
from cinelake.operators.staging import explode_genres
from cinelake.plans import sketches
from cinelake.plans.model import Landed, Pipeline


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def _within(est, exact):
    return abs(est - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_distinct_movies_by_genre(spark, folder):
    exact = {r.genre: r.n for r in explode_genres(Pipeline(spark, folder).staging)
             .groupBy("genre").agg(F.count_distinct("movie_id").alias("n")).collect()}
    est = {r.genre: r.distinct_movies_est for r in sketches.approx_distinct_movies_by_genre(spark, folder).collect()}
    assert set(est) == set(exact)
    assert all(_within(est[g], exact[g]) for g in exact)


def test_distinct_titles_by_type(spark, folder):
    exact = {r.titleType: r.n for r in Landed(spark, folder).title_dump
             .groupBy("titleType").agg(F.count_distinct("tconst").alias("n")).collect()}
    est = {r.titleType: r.distinct_titles_est for r in sketches.approx_distinct_titles_by_type(spark, folder).collect()}
    assert set(est) == set(exact)
    assert all(_within(est[t], exact[t]) for t in exact)


def test_popularity_quantiles_rank_error(spark, folder):
    rel = Pipeline(spark, folder).releases.select("original_language", "popularity").toPandas()
    got = sketches.approx_popularity_quantiles(spark, folder).toPandas()
    for _, row in got.iterrows():
        vals = sorted(rel.loc[rel.original_language == row.original_language, "popularity"])
        n = len(vals)
        assert row.n == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[name]]
            assert ranks, "reported value must be a popularity of the group"
            assert min(abs(r - target) for r in ranks) <= math.ceil(0.01 * n)


def test_heavy_hitters_thresholds(spark, folder):
    d = Landed(spark, folder).title_dump.select("primaryTitle").toPandas()
    share = d.primaryTitle.value_counts() / len(d)
    got = {r.primary_title: r.share_est for r in sketches.approx_title_heavy_hitters(spark, folder).collect()}
    assert set(share[share >= 0.01].index) <= set(got)
    assert not any(share[t] < 0.009 for t in got)
    assert all(abs(got[t] - share[t]) <= 0.001 for t in got)


def test_heavy_hitters_bound_on_skewed_stream(spark):
    # One hot item holding a third of the rows, spread over many partitions.
    rows = [("hot",)] * 3000 + [(f"item{i % 1500}",) for i in range(5999)] + [(None,)]
    df = spark.createDataFrame(rows, "t string").repartition(5)
    for tracked in (200, 10_000):
        got = {r["item"]: r.share_est for r in sk.heavy_hitters(df, "t", 0.2, tracked).collect()}
        assert list(got) == ["hot"]
        assert 1 / 3 <= got["hot"] <= 1 / 3 + 3 / tracked
    assert sk.heavy_hitters(df.limit(0), "t", 0.2).count() == 0
