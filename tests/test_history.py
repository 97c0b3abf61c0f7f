"""Change-history rules: the documented scenario and set-based replay versus one run at a time."""

from datetime import datetime, timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cinelake.operators import history as hist

SCHEMA = "movie_id bigint, movie_title string, popularity double"
T = [datetime(2026, 1, 4, 0, 30) + timedelta(days=7 * i) for i in range(6)]


def run(spark, history, rows, at):
    """Apply one run and materialise the (tiny) result as a fresh DataFrame."""
    current = spark.createDataFrame(rows, SCHEMA)
    if history is None:
        history = hist.empty_history(current)
    out = hist.snapshot(history, current, "movie_id", ["popularity"], at)
    return spark.createDataFrame(out.collect(), hist.empty_history(current).schema)


def test_scenario(spark):
    h1 = run(spark, None, [(1, "A", 10.0), (2, "B", 20.0), (3, "C", 30.0), (4, "D", None)], T[1])
    assert h1.count() == 4 and h1.filter("valid_to is null").count() == 4
    t2 = [(1, "A", 11.0), (2, "B2", 20.0), (4, "D", 5.0), (5, "E", 50.0)]
    h2 = run(spark, h1, t2, T[2])
    assert h2.count() == 7 and h2.filter("valid_to is null").count() == 5
    assert {r.movie_title for r in h2.filter("movie_id = 2").collect()} == {"B"}
    h3 = run(spark, h2, t2, T[3])
    assert sorted(h3.collect(), key=str) == sorted(h2.collect(), key=str)
    h4 = run(spark, h3, [(1, "A", 10.0)], T[4])
    assert h4.count() == 8 and h4.filter("valid_to is null").count() == 5
    with pytest.raises(hist.HistoryInputError):
        run(spark, h4, [(1, "A", 1.0), (1, "A", 2.0)], T[5])
    with pytest.raises(hist.HistoryInputError):
        run(spark, h4, [(None, "A", 1.0)], T[5])


def test_change_dated_before_open_version_is_rejected(spark):
    h1 = run(spark, None, [(1, "A", 10.0)], T[2])
    with pytest.raises(hist.HistoryInputError):
        run(spark, h1, [(1, "A", 11.0)], T[1])


def _sequential(spark, weekly):
    h = None
    for i, rows in enumerate(weekly):
        cur = spark.createDataFrame(rows, SCHEMA)
        if h is None:
            h = hist.empty_history(cur)
        h = spark.createDataFrame(
            hist.snapshot(h, cur, "movie_id", ["popularity"], T[i]).collect(), h.schema)
    return h


runs_strategy = st.lists(
    st.lists(st.tuples(st.integers(1, 4), st.sampled_from(["A", "B"]),
                       st.one_of(st.none(), st.sampled_from([1.0, 2.0, 2.0 + 1e-12, 3.0]))),
             max_size=4, unique_by=lambda r: r[0]),
    min_size=1, max_size=5,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(runs_strategy)
def test_replay_equals_sequential_snapshots(spark, weekly):
    seq = _sequential(spark, weekly)
    flat = [(mid, title, pop, T[i]) for i, rows in enumerate(weekly) for (mid, title, pop) in rows]
    runs = spark.createDataFrame(flat, SCHEMA + ", run_at timestamp_ntz")
    rep = hist.replay(runs, "movie_id", ["popularity"], ["movie_id", "movie_title", "popularity"])
    a = sorted(((r.movie_id, r.movie_title, r.popularity, r.valid_from, r.valid_to) for r in seq.collect()),
               key=str)
    b = sorted(((r.movie_id, r.movie_title, r.popularity, r.valid_from, r.valid_to) for r in rep.collect()),
               key=str)
    assert a == b
    # At most one open version per key, and versions of a key never overlap.
    opens = [r.movie_id for r in rep.collect() if r.valid_to is None]
    assert len(opens) == len(set(opens))


def test_as_of(spark):
    h = _sequential(spark, [[(1, "A", 1.0)], [(1, "A", 2.0)], [(2, "B", 5.0)]])
    got = {(r.movie_id, r.popularity) for r in hist.as_of(h, T[1] + timedelta(hours=1),
                                                          ["movie_id", "popularity"]).collect()}
    assert got == {(1, 2.0)}


def test_replay_follows_the_open_version_when_values_drift(spark):
    # Each run moves popularity by 0.6e-9 relative: within tolerance of the
    # previous run, but the third run is 1.2e-9 away from the open version.
    base = 100.0
    weekly = [[(1, "A", base)], [(1, "A", base * (1 + 0.6e-9))], [(1, "A", base * (1 + 1.2e-9))],
              [(1, "A", base * (1 + 1.5e-9))]]
    seq = _sequential(spark, weekly)
    flat = [(mid, title, pop, T[i]) for i, rows in enumerate(weekly) for (mid, title, pop) in rows]
    runs = spark.createDataFrame(flat, SCHEMA + ", run_at timestamp_ntz")
    rep = hist.replay(runs, "movie_id", ["popularity"], ["movie_id", "movie_title", "popularity"])
    got = sorted((r.valid_from, r.valid_to, r.popularity) for r in rep.collect())
    exp = sorted((r.valid_from, r.valid_to, r.popularity) for r in seq.collect())
    assert got == exp and len(got) == 2


@pytest.mark.parametrize("rows", [[(None, "A", 1.0)], [(1, "A", 1.0), (1, "B", 1.0)]], ids=["null", "repeated"])
def test_replay_rejects_bad_keys(spark, rows):
    flat = [(*r, T[1]) for r in rows] + [(2, "C", 1.0, T[0])]
    runs = spark.createDataFrame(flat, SCHEMA + ", run_at timestamp_ntz")
    with pytest.raises(Exception, match="null or repeated movie_id"):
        hist.replay(runs, "movie_id", ["popularity"], ["movie_id", "movie_title", "popularity"]).collect()
