"""Merges: idempotent, last row wins, and a fold equals merging batches one by one."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cinelake.operators.merge import upsert, upsert_last_wins

SCHEMA = "k long, v string, seq long"


def _rows(df):
    return sorted((r.k, r.v) for r in df.collect())


batches = st.lists(
    st.lists(st.tuples(st.integers(1, 5), st.sampled_from(["a", "b", "c"])), max_size=5),
    min_size=1, max_size=4,
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batches)
def test_fold_equals_sequential_merges(spark, bs):
    target = spark.createDataFrame([], "k long, v string")
    seq = 0
    flat = []
    for b in bs:
        rows = []
        for k, v in b:
            seq += 1
            rows.append((k, v, seq))
        flat += rows
        batch = spark.createDataFrame(rows, SCHEMA)
        target = spark.createDataFrame(upsert_last_wins(target, batch, ["k"], ["seq"]).collect(), "k long, v string")
    expected = {}
    for k, v, _ in flat:
        expected[k] = v
    assert _rows(target) == sorted(expected.items())


def test_upsert_is_idempotent_and_empty_batch_is_identity(spark):
    t = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    b = spark.createDataFrame([(2, "B"), (3, "c")], "k long, v string")
    once = upsert(t, b, ["k"])
    twice = upsert(once, b, ["k"])
    assert _rows(once) == _rows(twice) == [(1, "a"), (2, "B"), (3, "c")]
    assert _rows(upsert(t, b.limit(0), ["k"])) == _rows(t)
