import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from cinelake.functions.dates import parse_release_date, release_date_status
from cinelake.functions.imputation import bounded_int
from cinelake.functions.stats import exact_mean, exact_times
from cinelake.functions.text import whole_number


def test_whole_number(spark):
    cases = [("2026", 2026), ("2026.0", 2026), ("2026.5", None), ("\\N", None), ("", None),
             ("unknown", None), (" 2026", None), ("2026 ", None), ("-12", -12), (None, None),
             ("99999999999", None), ("1e3", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r.y for r in df.select(whole_number(F.col("t")).alias("y")).collect()]
    assert got == [e for _, e in cases]


def test_release_dates(spark):
    cases = [("2026-1-5", "ok", "2026-01-05"), ("2026-01-05", "ok", "2026-01-05"),
             ("2026-13-40", "malformed", None), ("2026-02-30", "malformed", None),
             ("2026/05/01", "malformed", None), ("soon", "malformed", None), ("TBA", "malformed", None),
             (" 2026-01-05", "malformed", None), ("", "missing", None), (None, "missing", None)]
    df = spark.createDataFrame([(c,) for c, _, _ in cases], "t string")
    rows = df.select(release_date_status(F.col("t")).alias("s"),
                     parse_release_date(F.col("t")).cast("string").alias("d")).collect()
    assert [(r.s, r.d) for r in rows] == [(s, d) for _, s, d in cases]


def _expected_draw(seed, key, field, lo, hi):
    v = int(hashlib.md5(f"{seed}|{key}|{field}".encode()).hexdigest()[:8], 16)
    return lo + v % (hi - lo + 1)


def test_bounded_int_matches_md5_rule(spark):
    df = spark.range(0, 300).withColumnRenamed("id", "k")
    got = df.select("k", bounded_int(0, F.col("k"), "vote_count", 1, 20).alias("v")).collect()
    for r in got:
        assert r.v == _expected_draw(0, r.k, "vote_count", 1, 20)
        assert 1 <= r.v <= 20


def test_exact_mean_independent_of_partitioning(spark):
    vals = [0.1 * i + 1e-3 for i in range(1000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    a = df.repartition(1).agg(exact_mean(F.col("x")).alias("m")).first().m
    b = df.repartition(7).agg(exact_mean(F.col("x")).alias("m")).first().m
    assert a == b
    assert abs(a - sum(vals) / len(vals)) < 1e-9


def test_genre_lists_become_names_in_order(spark):
    from cinelake.operators import feed as fd

    codes = spark.createDataFrame([(18, "Drama"), (28, "Action")], "genre_id int, genre_name string")
    recs = spark.createDataFrame(
        [(1, 1, [18, 999, None, 18]), (1, 2, []), (2, 1, None), (2, 2, [28]), (3, 1, [28])],
        "page_id long, pos int, genre_ids array<int>",
    )
    got = {(r.page_id, r.pos): r.genre_text for r in fd.with_genre_text(recs, codes).collect()}
    assert got == {(1, 1): "Drama,999,None,Drama", (1, 2): "", (2, 1): "", (2, 2): "Action", (3, 1): "Action"}


def test_exact_times_keeps_all_decimals_and_large_values(spark):
    df = spark.createDataFrame([(0.123456789012,), (2e15,), (None,), (float("nan"),)], "x double")
    found = [r[0] for r in df.select(exact_times(F.col("x"), F.lit(3).cast("long"))).collect()]
    assert found == [Decimal("0.370370367036"), Decimal(6 * 10**15), None, None]
