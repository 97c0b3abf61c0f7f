"""DuckDB reference SQL for the weekly refresh jobs of :mod:`cinelake.plans.weekly`.

Each release batch row and each cleaned title row is visible in the weekly
refreshes between its load and the next version of the same key; a range
join against the 52 refresh times gives every week's releases and titles.
"""

from __future__ import annotations

from cinelake.plans.releases_sql import FEED_CTES
from cinelake.plans.titles_sql import TITLE_CTES


def _mean(c: str) -> str:
    return f"CAST(sum(CAST({c} AS DECIMAL(38,12))) AS DOUBLE) / count({c})"


WEEKLY_CTES = f"""{FEED_CTES}, {TITLE_CTES},
weeks AS (
  SELECT CAST(i AS INTEGER) AS week, CAST(DATE '2026-01-04' + CAST(7 * i AS INTEGER) AS DATE) AS week_day,
         TIMESTAMP '2026-01-04 00:30:00' + to_days(CAST(7 * i AS INTEGER)) AS run_time
  FROM range(52) t(i)
),
batch AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pull_id, movie_id ORDER BY page DESC, pos DESC) AS rn
                 FROM loadable) WHERE rn = 1
),
rel_versions AS (
  SELECT *, lead(loaded_at) OVER (PARTITION BY movie_id ORDER BY loaded_at, pull_id) AS next_loaded_at FROM batch
),
w_releases AS (
  SELECT w.week, v.movie_id, v.title, v.release_date, v.original_language, v.popularity, v.vote_average,
         v.vote_count, v.genre_ids
  FROM rel_versions v JOIN weeks w
    ON w.run_time >= v.loaded_at AND (v.next_loaded_at IS NULL OR w.run_time < v.next_loaded_at)
),
title_versions AS (
  SELECT *, lead(dump_date) OVER (PARTITION BY tconst ORDER BY dump_date) AS next_dump FROM cleaned_titles
),
w_titles AS (
  SELECT w.week, t.primaryTitle, t.genres FROM title_versions t JOIN weeks w
    ON w.week_day >= t.dump_date AND (t.next_dump IS NULL OR w.week_day < t.next_dump)
),
w_staging AS (
  SELECT r.week, t.primaryTitle AS primary_title, t.genres, r.movie_id, r.title AS movie_title, r.release_date,
         r.original_language, r.vote_count, r.vote_average, r.popularity
  FROM w_releases r LEFT JOIN w_titles t ON r.week = t.week AND r.title = t.primaryTitle
),
w_exploded AS (
  SELECT week, movie_id, unnest(string_split(genres, ',')) AS genre, vote_count, popularity
  FROM w_staging WHERE genres IS NOT NULL
),
w_top AS (
  SELECT * FROM (
    SELECT week, CAST(row_number() OVER (PARTITION BY week ORDER BY popularity DESC NULLS FIRST, movie_id)
                      AS INTEGER) AS rank,
           movie_id, movie_title, release_date, popularity
    FROM w_staging) WHERE rank <= 10
),
in_movie AS (
  SELECT week, movie_id, title AS movie_title, release_date, original_language, vote_count, vote_average, popularity
  FROM w_releases
),
in_language_popularity AS (
  SELECT week, original_language, {_mean('popularity')} AS avg_popularity, count(*) AS movie_count
  FROM w_staging GROUP BY week, original_language
),
in_genre_votes AS (
  SELECT week, genre, {_mean('vote_count')} AS avg_vote_count FROM w_exploded GROUP BY week, genre
),
in_genre_popularity AS (
  SELECT week, genre AS genre_name, count(*) AS movie_count, {_mean('popularity')} AS avg_popularity
  FROM w_exploded GROUP BY week, genre
),
in_genre_count AS (
  SELECT week, genre, count(movie_id) AS movie_count FROM w_exploded GROUP BY week, genre
),
in_release_year AS (
  SELECT week, CAST(year(release_date) AS INTEGER) AS release_year, count(*) AS total_movies,
         {_mean('popularity')} AS avg_popularity
  FROM w_staging GROUP BY week, 2
),
in_top_movies AS (
  SELECT week, movie_id, movie_title, release_date, popularity FROM (
    SELECT *, row_number() OVER (PARTITION BY week ORDER BY popularity DESC NULLS FIRST, movie_id) AS rk
    FROM (SELECT week, movie_id, title AS movie_title, release_date, popularity FROM w_releases)) WHERE rk <= 10
),
w_checks AS (
  SELECT w.week, w.week_day, w.run_time,
    coalesce((SELECT count(*) FROM w_top t WHERE t.week = w.week AND t.movie_id IS NULL), 0) = 0
    AND coalesce((SELECT count(*) FROM in_genre_popularity g WHERE g.week = w.week AND g.genre_name IS NULL), 0) = 0
    AND coalesce((SELECT count(*) FROM in_language_popularity l
                  WHERE l.week = w.week AND l.original_language IS NULL), 0) = 0
    AND coalesce((SELECT count(*) FROM (SELECT movie_id FROM w_top t WHERE t.week = w.week AND movie_id IS NOT NULL
                  GROUP BY movie_id HAVING count(*) > 1)), 0) = 0 AS checks_passed
  FROM weeks w
)"""

# name -> (input CTE, key, checked columns, data columns in output order, double columns)
HISTORY_SPECS = {
    "movie": ("in_movie", "movie_id",
              ["movie_title", "release_date", "original_language", "vote_count", "vote_average", "popularity"],
              ["movie_id", "movie_title", "release_date", "original_language", "vote_count", "vote_average",
               "popularity"], ["vote_average", "popularity"]),
    "language_popularity": ("in_language_popularity", "original_language", ["avg_popularity", "movie_count"],
                            ["original_language", "avg_popularity", "movie_count"], ["avg_popularity"]),
    "genre_votes": ("in_genre_votes", "genre", ["avg_vote_count"], ["genre", "avg_vote_count"], ["avg_vote_count"]),
    "genre_popularity": ("in_genre_popularity", "genre_name", ["movie_count", "avg_popularity"],
                         ["genre_name", "movie_count", "avg_popularity"], ["avg_popularity"]),
    "genre_count": ("in_genre_count", "genre", ["movie_count"], ["genre", "movie_count"], []),
    "release_year": ("in_release_year", "release_year", ["total_movies", "avg_popularity"],
                     ["release_year", "total_movies", "avg_popularity"], ["avg_popularity"]),
    "top_movies": ("in_top_movies", "movie_id", ["popularity"],
                   ["movie_id", "movie_title", "release_date", "popularity"], ["popularity"]),
}


def _differs(cols: list[str], doubles: list[str]) -> str:
    parts = []
    for c in cols:
        if c in doubles:
            parts.append(f"(CASE WHEN p_{c} IS NULL OR {c} IS NULL THEN (p_{c} IS NULL) <> ({c} IS NULL) "
                         f"ELSE abs(p_{c} - {c}) > 1e-9 * greatest(abs(p_{c}), abs({c})) END)")
        else:
            parts.append(f"(p_{c} IS DISTINCT FROM {c})")
    return " OR ".join(parts)


def history_sql(name: str, gated: bool) -> str:
    """SELECT of one history's versions over the weekly runs (optionally only weeks whose checks passed)."""
    src, key, check, data, doubles = HISTORY_SPECS[name]
    gate = "JOIN w_checks c ON c.week = i.week AND c.checks_passed" if gated else ""
    lags = ", ".join(f"lag({c}) OVER (PARTITION BY {key} ORDER BY w.run_time) AS p_{c}" for c in check)
    first = f"count(*) OVER (PARTITION BY {key} ORDER BY w.run_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    cols = ", ".join(data)
    return f"""SELECT {cols},
  md5(CAST({key} AS VARCHAR) || '|' || CAST(run_time AS VARCHAR)) AS scd_id,
  run_time AS updated_at, run_time AS valid_from,
  lead(run_time) OVER (PARTITION BY {key} ORDER BY run_time) AS valid_to
FROM (
  SELECT * FROM (
    SELECT i.*, w.run_time, {lags}, {first} AS n_seen
    FROM {src} i JOIN weeks w ON w.week = i.week {gate}
  ) WHERE n_seen = 1 OR {_differs(check, doubles)}
)"""


def _history_query(name: str) -> str:
    return f"WITH {WEEKLY_CTES}\n{history_sql(name, gated=False)}"


MOVIE_HISTORY = _history_query("movie")
LANGUAGE_POPULARITY_HISTORY = _history_query("language_popularity")
GENRE_VOTES_HISTORY = _history_query("genre_votes")
GENRE_POPULARITY_HISTORY = _history_query("genre_popularity")
GENRE_COUNT_HISTORY = _history_query("genre_count")
RELEASE_YEAR_HISTORY = _history_query("release_year")
TOP_MOVIES_HISTORY = _history_query("top_movies")

HISTORY_AS_OF = f"""WITH {WEEKLY_CTES}, h AS ({history_sql("movie", gated=False)})
SELECT movie_id, movie_title, release_date, original_language, vote_count, vote_average, popularity, valid_from
FROM h WHERE valid_from <= TIMESTAMP '2026-09-15 12:00:00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2026-09-15 12:00:00')"""

WEEKLY_LANGUAGE_POPULARITY = f"""WITH {WEEKLY_CTES}
SELECT w.week_day AS week, original_language, avg_popularity, movie_count
FROM in_language_popularity JOIN weeks w USING (week)"""

WEEKLY_GENRE_POPULARITY = f"""WITH {WEEKLY_CTES}
SELECT w.week_day AS week, genre_name, movie_count, avg_popularity
FROM in_genre_popularity JOIN weeks w USING (week)"""

WEEKLY_TOP_MOVIES = f"""WITH {WEEKLY_CTES}
SELECT w.week_day AS week, rank, movie_id, movie_title, popularity FROM w_top JOIN weeks w USING (week)"""

WEEKLY_RELEASE_GROWTH = f"""WITH {WEEKLY_CTES},
firsts AS (SELECT movie_id, min(week) AS week FROM w_releases GROUP BY movie_id)
SELECT w.week_day AS week,
  CAST((SELECT count(*) FROM w_releases r WHERE r.week = w.week) AS BIGINT) AS releases,
  CAST((SELECT count(*) FROM firsts f WHERE f.week = w.week) AS BIGINT) AS new_releases,
  CAST((SELECT count(*) FROM w_staging s WHERE s.week = w.week) AS BIGINT) AS staging_rows,
  CAST((SELECT count(*) FROM w_staging s WHERE s.week = w.week AND s.primary_title IS NULL) AS BIGINT) AS unmatched
FROM weeks w"""

WEEKLY_REFRESH_REPLAY = f"""WITH {WEEKLY_CTES},
versions AS (
  {" UNION ALL ".join(
      f"SELECT '{n}' AS history, valid_from, valid_to FROM ({history_sql(n, gated=True)})"
      for n in HISTORY_SPECS)}
),
names AS (SELECT unnest([{", ".join(f"'{n}'" for n in HISTORY_SPECS)}]) AS history)
SELECT n.history, c.week_day AS week, c.checks_passed,
  CAST((SELECT count(*) FROM versions v WHERE v.history = n.history AND v.valid_from = c.run_time) AS BIGINT)
    AS versions_opened,
  CAST((SELECT count(*) FROM versions v WHERE v.history = n.history AND v.valid_to = c.run_time) AS BIGINT)
    AS versions_closed
FROM names n CROSS JOIN w_checks c"""

WEEKLY_LANGUAGE_YEAR_POPULARITY = f"""WITH {WEEKLY_CTES}
SELECT w.week_day AS week, original_language, CAST(year(release_date) AS INTEGER) AS release_year,
       count(*) AS total_movies, {_mean('popularity')} AS avg_popularity
FROM w_staging JOIN weeks w USING (week) GROUP BY w.week_day, original_language, 3"""

WEEKLY_GENRE_FANOUT = f"""WITH {WEEKLY_CTES},
per AS (
  SELECT week, count(*) AS fanout_releases, sum(matches - 1) AS extra_rows FROM (
    SELECT week, movie_id, count(*) AS matches FROM w_staging WHERE primary_title IS NOT NULL
    GROUP BY week, movie_id HAVING count(*) >= 2) GROUP BY week
)
SELECT w.week_day AS week, CAST(coalesce(fanout_releases, 0) AS BIGINT) AS fanout_releases,
       CAST(coalesce(extra_rows, 0) AS BIGINT) AS extra_rows
FROM weeks w LEFT JOIN per USING (week)"""

WEEKLY_UNMATCHED_TITLES = f"""WITH {WEEKLY_CTES}
SELECT w.week_day AS week, movie_title AS title, count(*) AS releases,
       rank() OVER (PARTITION BY w.week_day ORDER BY count(*) DESC) AS rank
FROM w_staging s JOIN weeks w USING (week) WHERE primary_title IS NULL GROUP BY w.week_day, movie_title"""
