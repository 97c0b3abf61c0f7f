"""DuckDB reference SQL for the title-dump jobs of :mod:`cinelake.plans.titles`."""

from __future__ import annotations

_WHOLE = """CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
     AND TRY_CAST({c} AS DECIMAL(38,9)) = floor(TRY_CAST({c} AS DECIMAL(38,9)))
     AND TRY_CAST({c} AS DECIMAL(38,9)) BETWEEN -2147483648 AND 2147483647
     THEN CAST(TRY_CAST({c} AS DECIMAL(38,9)) AS INTEGER) END"""


def whole_sql(c: str) -> str:
    """SQL for a whole-number reading of text column ``c`` (null otherwise)."""
    return _WHOLE.format(c=c)


def _present(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> '\\N')"


TITLE_CTES = f"""
typed AS (SELECT *, {whole_sql('startYear')} AS start_year FROM title_dump),
kept_lines AS (
  SELECT * FROM typed
  WHERE titleType = 'movie' AND start_year = 2026
    AND {_present('tconst')} AND {_present('primaryTitle')} AND {_present('genres')} AND start_year IS NOT NULL
),
cleaned_titles AS (
  SELECT dump_date, tconst, titleType, primaryTitle, start_year AS startYear, genres, source_file, line_no
  FROM (SELECT *, row_number() OVER (PARTITION BY dump_date, tconst ORDER BY source_file, line_no) AS rn
        FROM kept_lines) WHERE rn = 1
),
titles AS (
  SELECT tconst, titleType, primaryTitle, startYear, genres, dump_date AS loaded_from
  FROM (SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY dump_date DESC) AS rn FROM cleaned_titles)
  WHERE rn = 1
)"""

READ_TITLE_DUMP = """SELECT source_file, line_no, dump_date,
  CASE WHEN tconst = '\\N' THEN NULL ELSE tconst END AS tconst,
  CASE WHEN titleType = '\\N' THEN NULL ELSE titleType END AS titleType,
  CASE WHEN primaryTitle = '\\N' THEN NULL ELSE primaryTitle END AS primaryTitle,
  CASE WHEN startYear = '\\N' THEN NULL ELSE startYear END AS startYear,
  CASE WHEN genres = '\\N' THEN NULL ELSE genres END AS genres
FROM title_dump"""

COERCE_START_YEAR = f"""SELECT source_file, line_no, {whole_sql('startYear')} AS start_year FROM title_dump"""

FILTER_TYPE_YEAR = f"""SELECT source_file, line_no, tconst, primaryTitle FROM title_dump
WHERE titleType = 'movie' AND {whole_sql('startYear')} = 2026"""

DROP_INCOMPLETE_TITLES = f"""SELECT source_file, line_no, tconst FROM title_dump
WHERE {_present('tconst')} AND {_present('primaryTitle')} AND {_present('genres')}
  AND {whole_sql('startYear')} IS NOT NULL"""

DEDUP_FIRST_TITLES = f"""WITH {TITLE_CTES}
SELECT dump_date, tconst, source_file, line_no FROM cleaned_titles"""

CLEAN_TITLES = f"""WITH {TITLE_CTES}
SELECT dump_date, tconst, titleType, primaryTitle, startYear, genres FROM cleaned_titles"""

LOAD_TITLES = f"""WITH {TITLE_CTES}
SELECT tconst, titleType, primaryTitle, startYear, genres FROM titles"""

_TWO_DUMPS = """
e AS (SELECT * FROM cleaned_titles WHERE dump_date = DATE '2026-06-01'),
l AS (SELECT * FROM cleaned_titles WHERE dump_date = DATE '2026-12-01')"""

_DIFFERS = """(e.titleType IS DISTINCT FROM l.titleType OR e.primaryTitle IS DISTINCT FROM l.primaryTitle
  OR e.startYear IS DISTINCT FROM l.startYear OR e.genres IS DISTINCT FROM l.genres)"""

UPSERT_TITLES = f"""WITH {TITLE_CTES}, {_TWO_DUMPS}
SELECT coalesce(l.tconst, e.tconst) AS tconst,
  CASE WHEN l.tconst IS NOT NULL THEN l.titleType ELSE e.titleType END AS titleType,
  CASE WHEN l.tconst IS NOT NULL THEN l.primaryTitle ELSE e.primaryTitle END AS primaryTitle,
  CASE WHEN l.tconst IS NOT NULL THEN l.startYear ELSE e.startYear END AS startYear,
  CASE WHEN l.tconst IS NOT NULL THEN l.genres ELSE e.genres END AS genres,
  CASE WHEN l.tconst IS NOT NULL THEN l.dump_date ELSE e.dump_date END AS loaded_from,
  CASE WHEN e.tconst IS NULL THEN 'inserted' WHEN l.tconst IS NULL THEN 'kept'
       WHEN {_DIFFERS} THEN 'updated' ELSE 'rewritten' END AS action
FROM e FULL OUTER JOIN l ON e.tconst = l.tconst"""

TITLE_DUMP_DIFF = f"""WITH {TITLE_CTES}, {_TWO_DUMPS}
SELECT coalesce(l.tconst, e.tconst) AS tconst,
  CASE WHEN e.tconst IS NULL THEN 'added' WHEN l.tconst IS NULL THEN 'dropped'
       WHEN {_DIFFERS} THEN 'changed' ELSE 'same' END AS change
FROM e FULL OUTER JOIN l ON e.tconst = l.tconst"""

_PROFILE_COLS = ["tconst", "titleType", "primaryTitle", "originalTitle", "isAdult", "startYear",
                 "endYear", "runtimeMinutes", "genres"]


def _unusable_sql(c: str) -> str:
    if c in ("startYear", "endYear"):
        return f"({whole_sql(c)}) IS NULL"
    if c == "runtimeMinutes":
        return f"NOT regexp_full_match({c}, '[0-9]+')"
    if c == "isAdult":
        return f"{c} NOT IN ('0', '1')"
    return "FALSE"


DUMP_QUALITY_PROFILE = "\nUNION ALL\n".join(
    f"""SELECT dump_date, '{c}' AS "column", count(*) AS lines,
  CAST(sum(CASE WHEN {c} IS NULL OR {c} = '\\N' THEN 1 ELSE 0 END) AS BIGINT) AS missing,
  CAST(sum(CASE WHEN {c} = '' THEN 1 ELSE 0 END) AS BIGINT) AS empty,
  CAST(sum(CASE WHEN {c} IS NOT NULL AND {c} <> '\\N' AND {c} <> '' AND {_unusable_sql(c)} THEN 1 ELSE 0 END) AS BIGINT) AS unusable
FROM title_dump GROUP BY dump_date"""
    for c in _PROFILE_COLS
)

TITLE_FREQUENCY_TOP = """SELECT CAST(row_number() OVER (ORDER BY lines DESC, primary_title) AS INTEGER) AS rank,
  primary_title, lines, lines / (SELECT count(*) FROM title_dump) AS share
FROM (SELECT primaryTitle AS primary_title, count(*) AS lines FROM title_dump GROUP BY primaryTitle)
ORDER BY lines DESC, primary_title LIMIT 20"""

TITLE_LOAD_REPORT = f"""WITH {TITLE_CTES},
r AS (SELECT dump_date, count(*) AS lines_read FROM title_dump GROUP BY dump_date),
k AS (SELECT dump_date, count(*) AS lines_kept FROM cleaned_titles GROUP BY dump_date),
w AS (SELECT loaded_from AS dump_date, count(*) AS rows_loaded FROM titles GROUP BY loaded_from)
SELECT r.dump_date, r.lines_read, CAST(coalesce(lines_kept, 0) AS BIGINT) AS lines_kept,
       CAST(coalesce(rows_loaded, 0) AS BIGINT) AS rows_loaded
FROM r LEFT JOIN k USING (dump_date) LEFT JOIN w USING (dump_date)"""

CATALOGUE_GENRE_TRENDS = f"""WITH stated AS (
  SELECT *, {whole_sql('startYear')} AS start_year,
    CASE WHEN regexp_full_match(runtimeMinutes, '[0-9]+') THEN CAST(runtimeMinutes AS DOUBLE) END AS runtime
  FROM title_dump WHERE {_present('tconst')}
  QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY dump_date DESC, source_file, line_no) = 1
),
movies AS (SELECT * FROM stated WHERE titleType = 'movie' AND start_year IS NOT NULL AND {_present('genres')}),
per_year AS (SELECT start_year, count(*) AS all_movies FROM movies GROUP BY start_year),
each AS (SELECT start_year, runtime, unnest(list_distinct(string_split(genres, ','))) AS genre FROM movies)
SELECT start_year, genre, count(*) AS movies, count(*) / any_value(all_movies) AS share, avg(runtime) AS mean_runtime
FROM each JOIN per_year USING (start_year) GROUP BY start_year, genre"""
