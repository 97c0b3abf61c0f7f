"""Weekly replay versus a brute-force loop: each refresh rebuilt from scratch in DuckDB.

For each Sunday the loop reruns the reference SQL on the pages fetched by the
refresh time and the dumps dated by that day, builds the marts, and applies
the change-history rule in plain Python, one refresh after the other.
"""

import math
from datetime import date, datetime, timedelta

import pytest

from cinelake.plans import weekly
from cinelake.plans.releases_sql import feed_ctes
from cinelake.plans.titles_sql import TITLE_CTES
from sqlcompare import duck, rows_of

WEEKS = [date(2026, 1, 4) + timedelta(days=7 * k) for k in range(52)]


def _week_sql(day, run_time, select):
    titles = TITLE_CTES.replace("FROM title_dump", f"FROM title_dump WHERE dump_date <= DATE '{day}'")
    return f"""WITH {feed_ctes(f"SELECT * FROM feed_pages WHERE fetched_at <= TIMESTAMP '{run_time}'")}, {titles},
staging AS (
  SELECT t.primaryTitle AS primary_title, t.genres, r.movie_id, r.title AS movie_title, r.release_date,
         r.original_language, r.vote_count, r.vote_average, r.popularity
  FROM releases r LEFT JOIN titles t ON r.title = t.primaryTitle)
{select}"""


LANG = """SELECT original_language, CAST(sum(CAST(popularity AS DECIMAL(38,12))) AS DOUBLE) / count(popularity)
  AS avg_popularity, count(*) AS movie_count FROM staging GROUP BY 1"""
MOVIES = """SELECT movie_id, movie_title, release_date, original_language, vote_count, vote_average, popularity
  FROM (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY release_date DESC) rn FROM staging) WHERE rn = 1"""


def _differs(a, b):
    for x, y in zip(a, b):
        if x is None or y is None:
            if (x is None) != (y is None):
                return True
        elif isinstance(x, float):
            if abs(x - y) > 1e-9 * max(abs(x), abs(y)):
                return True
        elif x != y:
            return True
    return False


def _scd2(weekly_rows, key_len, n_check):
    """weekly_rows: list of (run_time, rows); a row is key + checked values + other values."""
    open_, versions = {}, []
    for t, rows in weekly_rows:
        for row in rows:
            k, checked = row[:key_len], row[key_len:key_len + n_check]
            cur = open_.get(k)
            if cur is None or _differs(cur["checked"], checked):
                if cur is not None:
                    cur["valid_to"] = t
                v = {"row": row, "checked": checked, "valid_from": t, "valid_to": None}
                versions.append(v)
                open_[k] = v
    return versions


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def _runs(con, select):
    out = []
    for day in WEEKS:
        t = datetime.combine(day, datetime.min.time()) + timedelta(minutes=30)
        out.append((t, day, con.execute(_week_sql(day, t, select)).fetchall()))
    return out


def test_weekly_language_mart_and_history(spark, folder):
    con = duck(folder)
    runs = _runs(con, LANG)
    expected = [(day, *r) for _, day, rows in runs for r in rows]
    got = weekly.weekly_language_popularity(spark, folder).collect()
    assert rows_of(got) == rows_of(
        [(d, lang, avg, n) for d, lang, avg, n in expected])
    # History keyed by language, checking (avg_popularity, movie_count).
    vers = _scd2([(t, [(r[0], r[1], r[2]) for r in rows]) for t, _, rows in runs], 1, 2)
    exp_h = [(v["row"][0], v["row"][1], v["row"][2], v["valid_from"], v["valid_to"]) for v in vers]
    h = weekly.language_popularity_history(spark, folder)
    got_h = [(r.original_language, r.avg_popularity, r.movie_count, r.valid_from, r.valid_to) for r in h.collect()]
    assert rows_of(got_h) == rows_of(exp_h)
    assert all(r.updated_at == r.valid_from for r in h.collect())


def test_movie_history(spark, folder):
    con = duck(folder)
    runs = _runs(con, MOVIES)
    vers = _scd2([(t, [(r[0], *r[1:]) for r in rows]) for t, _, rows in runs], 1, 6)
    exp = [(*v["row"], v["valid_from"], v["valid_to"]) for v in vers]
    h = weekly.movie_history(spark, folder)
    cols = ["movie_id", "movie_title", "release_date", "original_language", "vote_count", "vote_average",
            "popularity", "valid_from", "valid_to"]
    assert rows_of([tuple(r[c] for c in cols) for r in h.collect()]) == rows_of(exp)
    ids = [r.scd_id for r in h.collect()]
    assert len(ids) == len(set(ids))


def test_weekly_release_growth(spark, folder):
    con = duck(folder)
    counts = _runs(con, "SELECT (SELECT count(*) FROM releases), (SELECT count(*) FROM staging), "
                        "(SELECT count(*) FROM staging WHERE primary_title IS NULL)")
    ids = _runs(con, "SELECT movie_id FROM releases")
    seen, exp = set(), []
    for (t, day, c), (_, _, idrows) in zip(counts, ids):
        now = {r[0] for r in idrows}
        exp.append((day, c[0][0], len(now - seen), c[0][1], c[0][2]))
        seen |= now
    got = weekly.weekly_release_growth(spark, folder).collect()
    assert rows_of(got) == rows_of(exp)
    assert not any(isinstance(x, float) and math.isnan(x) for r in got for x in r)


EXPLODED = """, exploded AS (SELECT movie_id, unnest(string_split(genres, ',')) AS genre, popularity
  FROM staging WHERE genres IS NOT NULL)"""
GENRES = EXPLODED + """
SELECT genre, count(*) AS movie_count,
  CAST(sum(CAST(popularity AS DECIMAL(38,12))) AS DOUBLE) / count(popularity) AS avg_popularity
FROM exploded GROUP BY genre"""
TOP = """SELECT CAST(row_number() OVER (ORDER BY popularity DESC NULLS FIRST, movie_id) AS INTEGER) AS rank,
  movie_id, movie_title, release_date, popularity FROM staging
ORDER BY popularity DESC NULLS FIRST, movie_id LIMIT 10"""
TOP_DISTINCT = """SELECT movie_id, movie_title, release_date, popularity FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY release_date DESC) rn FROM staging) WHERE rn = 1
ORDER BY popularity DESC NULLS FIRST, movie_id LIMIT 10"""


def _runs_with_ctes(con, extra_ctes, select):
    out = []
    for day in WEEKS:
        t = datetime.combine(day, datetime.min.time()) + timedelta(minutes=30)
        sql = _week_sql(day, t, "").rstrip() + extra_ctes + "\n" + select
        out.append((t, day, con.execute(sql).fetchall()))
    return out


def test_weekly_genre_popularity_and_top_movies(spark, folder):
    con = duck(folder)
    runs = _runs_with_ctes(con, EXPLODED, "SELECT genre, count(*), CAST(sum(CAST(popularity AS DECIMAL(38,12))) "
                                          "AS DOUBLE) / count(popularity) FROM exploded GROUP BY genre")
    exp = [(day, *r) for _, day, rows in runs for r in rows]
    got = weekly.weekly_genre_popularity(spark, folder).collect()
    assert rows_of(got) == rows_of(exp)
    tops = _runs(con, TOP)
    exp_top = [(day, r[0], r[1], r[2], r[4]) for _, day, rows in tops for r in rows]
    assert rows_of(weekly.weekly_top_movies(spark, folder).collect()) == rows_of(exp_top)


def test_top_movies_history(spark, folder):
    con = duck(folder)
    runs = _runs(con, TOP_DISTINCT)
    # Key movie_id, checked popularity only; the open version keeps its title and date.
    vers = _scd2([(t, [(r[0], r[3], r[1], r[2]) for r in rows]) for t, _, rows in runs], 1, 1)
    exp = [(v["row"][0], v["row"][2], v["row"][3], v["row"][1], v["valid_from"], v["valid_to"]) for v in vers]
    h = weekly.top_movies_history(spark, folder).collect()
    got = [(r.movie_id, r.movie_title, r.release_date, r.popularity, r.valid_from, r.valid_to) for r in h]
    assert rows_of(got) == rows_of(exp)


def test_gated_replay_counts(spark, folder):
    con = duck(folder)
    checks = _runs_with_ctes(con, EXPLODED + """, top AS (""" + TOP + """)""", """SELECT
      (SELECT count(*) FROM top WHERE movie_id IS NULL),
      (SELECT count(*) FROM (SELECT genre FROM exploded GROUP BY genre) WHERE genre IS NULL),
      (SELECT count(*) FROM (SELECT original_language FROM staging GROUP BY 1) WHERE original_language IS NULL),
      (SELECT count(*) FROM (SELECT movie_id FROM top GROUP BY movie_id HAVING count(*) > 1))""")
    passed = {day: all(x == 0 for x in rows[0]) for _, day, rows in checks}
    lang = _runs(con, LANG)
    vers = _scd2([(t, [(r[0], r[1], r[2]) for r in rows]) for t, day, rows in lang if passed[day]], 1, 2)
    opened, closed = {}, {}
    for v in vers:
        opened[v["valid_from"]] = opened.get(v["valid_from"], 0) + 1
        if v["valid_to"] is not None:
            closed[v["valid_to"]] = closed.get(v["valid_to"], 0) + 1
    got = {r.week: r for r in weekly.weekly_refresh_replay(spark, folder).collect()
           if r.history == "language_popularity"}
    assert len(got) == 52
    for t, day, _ in lang:
        r = got[day]
        assert r.checks_passed == passed[day]
        assert (r.versions_opened, r.versions_closed) == (opened.get(t, 0), closed.get(t, 0))
