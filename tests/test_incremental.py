"""The stored warehouse against full loads and the set-based replay of the same weeks."""

import threading
from datetime import timedelta

import pytest

from cinelake.operators import titles as tt
from cinelake.operators.over_time import at_each_refresh
from cinelake.plans import incremental
from cinelake.plans.analytics import HISTORIES
from cinelake.plans.model import FeedModel, Landed, Params, TitleModel, WeeklyModel
from cinelake.plans.weekly import history_of, weekly_checks

WEEKS = 5


@pytest.fixture(scope="module")
def replayed(spark, data_dir, tmp_path_factory):
    landed, params = Landed(spark, f"{data_dir}/sf0.001"), Params(n_weeks=WEEKS)
    store = incremental.StoredWarehouse(spark, str(tmp_path_factory.mktemp("stored")), params)
    report = {(r.week, r.target): r for r in incremental.run_weekly(store, landed).collect()}
    feed = FeedModel(landed.feed_pages, landed.genre_codes, params)
    return store, landed, report, WeeklyModel(feed.batches, TitleModel(landed.title_dump, params).cleaned, params, spark)


def test_every_run_equals_a_full_load(replayed):
    store, landed, report, weekly = replayed
    assert len(report) == 2 * WEEKS
    for target, key, table in (("releases", "movie_id", at_each_refresh(weekly.releases)), ("titles", "tconst", at_each_refresh(weekly.titles))):
        weeks = {w: {} for w in range(WEEKS)}
        for row in table.collect():
            weeks[row.week][row[key]] = tuple(row)[1:]
        for week, rows in weeks.items():
            told, before = report[store.params.first_week + timedelta(days=7 * week), target], weeks.get(week - 1, {})
            assert told.total_rows == len(rows)
            assert told.inserted == len(rows.keys() - before.keys())
            assert told.updated == sum(rows[k] != before[k] for k in before)
        stored = getattr(store, target).select(*table.columns[1:]).collect()
        assert {r[key]: tuple(r) for r in stored} == weeks[WEEKS - 1]


def test_pulls_are_processed_once_with_their_reasons(replayed):
    store, landed, report, _ = replayed
    pulls = store.pulls.collect()
    assert len({p.pull_id for p in pulls}) == len(pulls) == sum(r.new_batches for (_, t), r in report.items() if t == "releases")
    assert all(bool(p.reasons) != p.valid for p in pulls)
    assert sum(not p.valid for p in pulls) == sum(r.rejected for r in report.values())


def test_histories_continue_while_checks_pass(replayed):
    store, _, _, weekly = replayed
    gate = weekly_checks(weekly)
    passed = [r.checks_passed for r in gate.orderBy("week").collect()]
    assert [run["checks_passed"] for run in store.done] == passed and any(passed)
    for spec in HISTORIES:
        columns = [c for c in history_of(weekly, spec).columns if c != "scd_id"]
        plain = history_of(weekly, spec, gate=gate).select(*columns).collect()
        assert sorted(map(str, store.history(spec.name).select(*columns).collect())) == sorted(map(str, plain)), spec.name


def test_repeated_and_failed_runs_change_nothing(spark, replayed):
    store, landed, _, _ = replayed
    again = incremental.StoredWarehouse(spark, store.root, store.params)
    assert [run["run"] for run in again.done] == [run["run"] for run in store.done]
    again.run(landed, store.done[-1]["at"])
    with pytest.raises(ValueError):
        again.run(landed, store.done[0]["at"] + timedelta(minutes=1))

    class Broken(Landed):
        @property
        def genre_codes(self):
            raise OSError("made up for the test: the lookup can't be read")

    with pytest.raises(OSError):
        again.run(Broken(spark, landed.sf_dir), store.done[-1]["at"] + timedelta(days=30))
    assert again.log().count() == WEEKS and again.releases.count() == store.releases.count()


def test_next_run_loads_while_marts_are_built(spark, tmp_path, monkeypatch):
    store, loads, second = incremental.StoredWarehouse(spark, str(tmp_path), Params(n_weeks=2)), [], threading.Event()
    refresh = incremental.run_refresh

    def load(*_):
        loads.append(len(loads))
        if len(loads) == 2:
            second.set()
        return {"new_batches": 0, "rejected": 0}

    def refresh_later(*args):
        assert second.wait(60), "the second run waits for the first one's marts"
        return refresh(*args)

    monkeypatch.setattr(store, "_load_pulls", load)
    monkeypatch.setattr(store, "_new_dumps", lambda *_: [])
    monkeypatch.setattr(incremental, "run_refresh", refresh_later)
    incremental.run_weekly(store, None)
    assert [run["at"] for run in store.done] == [store.params.first_run, store.params.first_run + timedelta(days=7)]


def test_late_batches_do_not_replace_later_rows(spark):
    def rows(*found):
        return spark.createDataFrame(found, incremental.TITLES)

    from datetime import date

    stored = rows(("t1", date(2026, 6, 1), "movie", "New", 2026, "Drama"), ("t2", date(2026, 1, 1), "movie", "Old", 2026, ""))
    late = rows(("t1", date(2026, 3, 1), "movie", "Older", 2026, "Drama"), ("t2", date(2026, 3, 1), "movie", "Old", 2026, None))
    merged, changes = incremental.merge_later(stored, late, "tconst", incremental.TITLE_ORDER)
    assert {r.tconst: (r.primaryTitle, r.genres) for r in merged.select(*tt.TITLE_COLUMNS).collect()} == {"t1": ("New", "Drama"), "t2": ("Old", None)}
    assert changes.get == {"total_rows": 2, "inserted": 0, "updated": 1}
