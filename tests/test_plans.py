"""Physical-plan properties of the core jobs."""

import pytest

from cinelake.plans import analytics, releases, titles
from cinelake.plans.model import Pipeline


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def test_core_plans_have_no_python_evaluation(spark, folder):
    p = Pipeline(spark, folder)
    for df in [p.feed.cleaned, p.feed.status, p.staging, releases.filter_recent(spark, folder),
               titles.clean_titles(spark, folder)]:
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_top_movies_is_a_sort_limit(spark, folder):
    from cinelake.operators import marts as mt

    text = plan(mt.top_movies(Pipeline(spark, folder).staging))
    assert "TakeOrderedAndProject" in text


def test_folds_aggregate_partially_before_the_shuffle(spark, folder):
    p = Pipeline(spark, folder)
    from cinelake.operators import feed as fd

    text = plan(fd.fold_releases(p.feed.loadable))
    assert text.count("partial_max") >= 1


def test_title_scan_reads_only_needed_columns(spark, folder):
    df = titles.filter_type_year(spark, folder)
    text = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "originalTitle" not in scan and "runtimeMinutes" not in scan


def test_staging_does_not_force_a_broadcast(spark, folder):
    text = analytics.stage_movies(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" not in text.lower()
