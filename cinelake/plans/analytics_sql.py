"""DuckDB reference SQL for the staging, mart and check jobs of :mod:`cinelake.plans.analytics`."""

from __future__ import annotations

from cinelake.plans.releases_sql import FEED_CTES
from cinelake.plans.titles_sql import TITLE_CTES


def _mean(c: str) -> str:
    return f"CAST(sum(CAST({c} AS DECIMAL(38,12))) AS DOUBLE) / count({c})"


STAGING_CTES = f"""{FEED_CTES}, {TITLE_CTES},
staging AS (
  SELECT t.primaryTitle AS primary_title, t.genres, r.movie_id, r.title AS movie_title, r.release_date,
         r.original_language, r.vote_count, r.vote_average, r.popularity
  FROM releases r LEFT JOIN titles t ON r.title = t.primaryTitle
),
exploded AS (
  SELECT movie_id, primary_title, unnest(string_split(genres, ',')) AS genre, vote_count, popularity,
         original_language
  FROM staging WHERE genres IS NOT NULL
),
m_language AS (
  SELECT original_language, {_mean('popularity')} AS avg_popularity, count(*) AS movie_count
  FROM staging GROUP BY original_language
),
m_genre_pop AS (
  SELECT genre AS genre_name, count(*) AS movie_count, {_mean('popularity')} AS avg_popularity
  FROM exploded GROUP BY genre
),
m_top AS (
  SELECT CAST(row_number() OVER (ORDER BY popularity DESC NULLS FIRST, movie_id) AS INTEGER) AS rank,
         movie_id, movie_title, release_date, popularity
  FROM staging ORDER BY popularity DESC NULLS FIRST, movie_id LIMIT 10
),
latest AS (
  SELECT movie_id, movie_title, release_date, original_language, vote_count, vote_average, popularity
  FROM (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY release_date DESC) AS rn FROM staging)
  WHERE rn = 1
)"""

STAGE_MOVIES = f"""WITH {STAGING_CTES}
SELECT * FROM staging"""

EXPLODE_GENRES = f"""WITH {STAGING_CTES}
SELECT movie_id, primary_title, genre, vote_count, popularity FROM exploded"""

AVG_POPULARITY_BY_LANGUAGE = f"""WITH {STAGING_CTES}
SELECT * FROM m_language ORDER BY avg_popularity DESC NULLS FIRST, original_language"""

AVG_VOTE_COUNT_BY_GENRE = f"""WITH {STAGING_CTES}
SELECT genre, {_mean('vote_count')} AS avg_vote_count FROM exploded GROUP BY genre"""

MOST_POPULAR_GENRES = f"""WITH {STAGING_CTES}
SELECT * FROM m_genre_pop ORDER BY avg_popularity DESC NULLS FIRST, genre_name"""

MOVIES_BY_GENRE = f"""WITH {STAGING_CTES}
SELECT genre, count(movie_id) AS movie_count FROM exploded GROUP BY genre"""

MOVIES_BY_RELEASE_YEAR = f"""WITH {STAGING_CTES}
SELECT CAST(year(release_date) AS INTEGER) AS release_year, count(*) AS total_movies,
       {_mean('popularity')} AS avg_popularity
FROM staging GROUP BY 1 ORDER BY release_year DESC NULLS FIRST"""

LATEST_PER_MOVIE = f"""WITH {STAGING_CTES}
SELECT * FROM latest"""

TOP_MOVIES = f"""WITH {STAGING_CTES}
SELECT * FROM m_top ORDER BY rank"""

TOP_MOVIES_DISTINCT = f"""WITH {STAGING_CTES}
SELECT CAST(row_number() OVER (ORDER BY popularity DESC NULLS FIRST, movie_id) AS INTEGER) AS rank,
       movie_id, movie_title, release_date, popularity
FROM latest ORDER BY popularity DESC NULLS FIRST, movie_id LIMIT 10"""

GENRE_LANGUAGE_POPULARITY = f"""WITH {STAGING_CTES}
SELECT genre, original_language, count(*) AS rows, {_mean('popularity')} AS avg_popularity
FROM exploded GROUP BY genre, original_language"""

LANGUAGE_YEAR_POPULARITY = f"""WITH {STAGING_CTES}
SELECT original_language, CAST(year(release_date) AS INTEGER) AS release_year, count(*) AS total_movies,
       {_mean('popularity')} AS avg_popularity
FROM staging GROUP BY 1, 2"""

_NOT_NULL = """
SELECT 'top_10_most_popular_movies' AS relation, 'movie_id' AS "column",
       CAST(count(*) - count(movie_id) AS BIGINT) AS null_rows FROM m_top
UNION ALL SELECT 'most_popular_genres', 'genre_name', CAST(count(*) - count(genre_name) AS BIGINT) FROM m_genre_pop
UNION ALL SELECT 'avg_popularity_by_language', 'original_language',
       CAST(count(*) - count(original_language) AS BIGINT) FROM m_language"""

NOT_NULL_CHECKS = f"""WITH {STAGING_CTES}
{_NOT_NULL}"""

UNIQUE_CHECK = f"""WITH {STAGING_CTES}
SELECT movie_id, count(*) AS copies FROM m_top WHERE movie_id IS NOT NULL GROUP BY movie_id HAVING count(*) > 1"""

CHECK_REPORT = f"""WITH {STAGING_CTES},
nn AS ({_NOT_NULL}),
uq AS (SELECT count(*) AS failures FROM (
  SELECT movie_id FROM m_top WHERE movie_id IS NOT NULL GROUP BY movie_id HAVING count(*) > 1))
SELECT 'not_null' AS "check", relation, "column", null_rows AS failures, null_rows = 0 AS passed FROM nn
UNION ALL
SELECT 'unique', 'top_10_most_popular_movies', 'movie_id', CAST(failures AS BIGINT), failures = 0 FROM uq"""

REFRESH_ANALYTICS = CHECK_REPORT

TITLE_FANOUT = f"""WITH {STAGING_CTES}
SELECT r.movie_id, r.title, count(*) AS matches, count(DISTINCT t.genres) AS distinct_genres
FROM releases r JOIN titles t ON r.title = t.primaryTitle
GROUP BY r.movie_id, r.title HAVING count(*) >= 2"""

UNMATCHED_RELEASES = f"""WITH {STAGING_CTES}
SELECT r.movie_id, r.title,
  EXISTS (SELECT 1 FROM titles t WHERE lower(trim(t.primaryTitle, ' ')) = lower(trim(r.title, ' '))) AS near_match
FROM releases r WHERE NOT EXISTS (SELECT 1 FROM titles t WHERE t.primaryTitle = r.title)"""

GENRE_CROSSWALK = f"""WITH {STAGING_CTES},
matched AS (
  SELECT row_number() OVER () AS match_id, list_distinct(string_split(r.genre_ids, ',')) AS feed,
         list_distinct(string_split(t.genres, ',')) AS dump
  FROM releases r JOIN titles t ON r.title = t.primaryTitle
),
feed AS (SELECT * FROM (SELECT match_id, unnest(feed) AS feed_genre FROM matched) WHERE feed_genre <> ''),
dump AS (SELECT * FROM (SELECT match_id, unnest(dump) AS dump_genre FROM matched) WHERE dump_genre <> ''),
feed_total AS (SELECT feed_genre, count(*) AS of_feed FROM feed GROUP BY feed_genre),
dump_total AS (SELECT dump_genre, count(*) AS of_dump FROM dump GROUP BY dump_genre),
both_genres AS (SELECT feed_genre, dump_genre, count(*) AS matches FROM feed JOIN dump USING (match_id) GROUP BY ALL)
SELECT feed_genre, dump_genre, matches, matches / of_feed AS confidence,
       (matches / of_feed) / (of_dump / (SELECT count(*) FROM matched)) AS lift
FROM both_genres JOIN feed_total USING (feed_genre) JOIN dump_total USING (dump_genre)"""
