"""DuckDB reference SQL for the jobs of :mod:`cinelake.plans.catalogue`."""

from __future__ import annotations

from cinelake.plans.releases_sql import FEED_CTES
from cinelake.plans.titles_sql import TITLE_CTES


def _genres(text: str) -> str:
    """Distinct trimmed elements in their first order."""
    parts = f"list_filter(list_transform(string_split(coalesce({text}, ''), ','), lambda x: trim(x)), lambda x: x <> '')"
    return f"list_filter({parts}, lambda x, i: list_position({parts}, x) = i)"


UNIFIED_CATALOGUE = f"""WITH {FEED_CTES}, {TITLE_CTES.replace(' AND start_year = 2026', '')},
ranked AS (
  SELECT r.movie_id, t.tconst, t.startYear, t.genres, count(*) OVER (PARTITION BY r.movie_id) AS matches,
         row_number() OVER (PARTITION BY r.movie_id ORDER BY abs(t.startYear - year(r.release_date)), t.tconst) AS rn
  FROM releases r JOIN titles t ON r.title = t.primaryTitle AND abs(t.startYear::BIGINT - year(r.release_date)) <= 1
),
lists AS (
  SELECT r.*, coalesce(k.matches, 0) AS matches, k.tconst, k.startYear AS start_year, {_genres('k.genres')} AS of_title,
         {_genres("replace(r.genre_ids, 'Science Fiction', 'Sci-Fi')")} AS of_feed
  FROM releases r LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) k USING (movie_id)
)
SELECT movie_id, title, release_date, original_language, popularity, vote_average, vote_count, matches, tconst, start_year,
       CASE WHEN len(of_title) > 0 THEN of_title ELSE of_feed END AS genres,
       CASE WHEN len(of_title) > 0 THEN 'title' WHEN len(of_feed) > 0 THEN 'feed' ELSE 'none' END AS genre_source
FROM lists"""

RELEASE_COMPETITION = f"""WITH {FEED_CTES},
per_genre AS (
  SELECT DISTINCT movie_id, release_date, popularity, genre
  FROM (SELECT *, unnest(string_split(genre_ids, ',')) AS genre FROM releases) WHERE genre <> ''
)
SELECT a.movie_id, a.genre, a.release_date, count(b.movie_id) AS rivals,
       arg_min(b.movie_id, (-b.popularity, b.movie_id)) FILTER (WHERE b.movie_id IS NOT NULL) AS strongest_rival,
       a.popularity / (a.popularity + coalesce(sum(b.popularity), 0)) AS popularity_share
FROM per_genre a LEFT JOIN per_genre b
  ON a.genre = b.genre AND a.movie_id <> b.movie_id AND abs(a.release_date - b.release_date) <= 7
GROUP BY a.movie_id, a.genre, a.release_date, a.popularity"""
