"""DuckDB reference SQL for the release-feed jobs, over the landed tables as views.

Each constant is one complete query computing the same result as the job of
the same name in :mod:`cinelake.plans.releases`; tests compare the two.
"""

from __future__ import annotations

_DATE_SHAPE = "'[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}'"


def feed_ctes(pages_source: str = "SELECT * FROM feed_pages") -> str:
    """The shared CTEs: distinct pages, records, date status, pull status, cleaned and loadable records."""
    return f"""
landed AS ({pages_source}),
pages AS (
  SELECT DISTINCT page_id, pull_id, run_at, window_start, window_end, fetched_at, page,
         total_pages, total_results, status, results
  FROM landed
),
recs0 AS (
  SELECT page_id, pull_id, page, run_at, fetched_at, window_start, window_end,
         unnest(results) AS r, generate_subscripts(results, 1) AS pos
  FROM pages
),
recs AS (
  SELECT page_id, CAST(pos AS INTEGER) AS pos, pull_id, page, run_at, fetched_at, window_start, window_end,
         r.id AS movie_id, r.title AS title, r.release_date AS release_date,
         r.original_language AS original_language, r.popularity AS popularity,
         r.vote_average AS vote_average, r.vote_count AS vote_count, r.genre_ids AS genre_ids
  FROM recs0
),
dated AS (
  SELECT *,
    CASE WHEN release_date IS NULL OR release_date = '' THEN 'missing'
         WHEN regexp_full_match(release_date, {_DATE_SHAPE})
              AND try_strptime(release_date, '%Y-%m-%d') IS NOT NULL THEN 'ok'
         ELSE 'malformed' END AS date_status,
    CASE WHEN regexp_full_match(release_date, {_DATE_SHAPE})
         THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS release_day
  FROM recs
),
flagged AS (
  SELECT *,
    (date_status = 'ok' AND CAST(release_day AS TIMESTAMP) >= run_at - INTERVAL 7 DAY) AS kept
  FROM dated
),
pull_pages AS (
  SELECT pull_id, min(run_at) AS run_at, min(window_start) AS window_start, max(window_end) AS window_end,
         max(total_pages) AS expected_pages, min(total_pages) AS min_total,
         count(DISTINCT page) AS pages_seen, count(*) AS n_pages, min(page) AS min_page, max(page) AS max_page,
         sum(CASE WHEN status <> 200 THEN 1 ELSE 0 END) AS failed_pages,
         sum(coalesce(len(results), 0)) AS records,
         min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
  FROM pages GROUP BY pull_id
),
pull_rules AS (
  SELECT pull_id,
         sum(CASE WHEN date_status = 'malformed' THEN 1 ELSE 0 END) AS malformed_date,
         sum(CASE WHEN kept AND movie_id IS NULL THEN 1 ELSE 0 END) AS null_id,
         sum(CASE WHEN kept AND title IS NULL THEN 1 ELSE 0 END) AS null_title,
         sum(CASE WHEN kept THEN 1 ELSE 0 END) AS kept
  FROM flagged GROUP BY pull_id
),
pulls AS (
  SELECT p.*,
         (min_total = expected_pages AND pages_seen = expected_pages AND n_pages = expected_pages
          AND min_page = 1 AND max_page = expected_pages) AS pages_exact,
         coalesce(r.malformed_date, 0) AS malformed_date, coalesce(r.null_id, 0) AS null_id,
         coalesce(r.null_title, 0) AS null_title, coalesce(r.kept, 0) AS kept,
         last_fetch AS loaded_at
  FROM pull_pages p LEFT JOIN pull_rules r USING (pull_id)
),
pull_status AS (
  SELECT *, (pages_exact AND failed_pages = 0) AS complete,
         (pages_exact AND failed_pages = 0 AND malformed_date = 0 AND null_id = 0 AND null_title = 0) AS valid
  FROM pulls
),
codes AS (
  SELECT list(genre_id ORDER BY genre_id) AS ids, list(genre_name ORDER BY genre_id) AS names FROM genre_codes
),
imputed AS (
  SELECT f.*,
    (movie_id IS NOT NULL AND (popularity IS NULL OR isnan(popularity) OR popularity <= 0)) AS popularity_imputed,
    (movie_id IS NOT NULL AND (vote_average IS NULL OR isnan(vote_average) OR vote_average <= 0)) AS vote_average_imputed,
    (movie_id IS NOT NULL AND (vote_count IS NULL OR vote_count <= 0)) AS vote_count_imputed,
    coalesce(array_to_string(list_transform(genre_ids, lambda x: CASE WHEN x IS NULL THEN 'None'
        WHEN list_position(c.ids, x) IS NULL THEN CAST(x AS VARCHAR)
        ELSE c.names[list_position(c.ids, x)] END), ','), '') AS genre_text
  FROM flagged f CROSS JOIN codes c
),
filled AS (
  SELECT page_id, pos, pull_id, page, movie_id, title, release_day, kept, original_language,
    CASE WHEN popularity_imputed
         THEN CAST(1 + CAST(('0x' || substr(md5('0|' || movie_id || '|popularity'), 1, 8)) AS UBIGINT) % 10 AS DOUBLE)
         ELSE popularity END AS popularity,
    CASE WHEN vote_average_imputed
         THEN CAST(1 + CAST(('0x' || substr(md5('0|' || movie_id || '|vote_average'), 1, 8)) AS UBIGINT) % 10 AS DOUBLE)
         ELSE vote_average END AS vote_average,
    CASE WHEN vote_count_imputed
         THEN CAST(1 + CAST(('0x' || substr(md5('0|' || movie_id || '|vote_count'), 1, 8)) AS UBIGINT) % 20 AS BIGINT)
         ELSE vote_count END AS vote_count,
    popularity_imputed, vote_average_imputed, vote_count_imputed, genre_text
  FROM imputed
),
cleaned AS (
  SELECT page_id, pull_id, page, pos, movie_id, title, release_day AS release_date,
         coalesce(original_language, 'None') AS original_language,
         popularity, vote_average, vote_count, genre_text AS genre_ids,
         popularity_imputed, vote_average_imputed, vote_count_imputed
  FROM filled WHERE kept
),
loadable AS (
  SELECT c.*, s.loaded_at FROM cleaned c JOIN pull_status s USING (pull_id) WHERE s.valid
),
releases AS (
  SELECT movie_id, title, release_date, original_language, popularity, vote_average, vote_count, genre_ids
  FROM (SELECT *, row_number() OVER (PARTITION BY movie_id
                                     ORDER BY loaded_at DESC, pull_id DESC, page DESC, pos DESC) AS rn
        FROM loadable) WHERE rn = 1
),
load_seq AS (
  SELECT pull_id, loaded_at, kept, CAST(row_number() OVER (ORDER BY loaded_at, pull_id) AS INTEGER) AS load_seq
  FROM pull_status WHERE valid
)"""


FEED_CTES = feed_ctes()

READ_FEED_PAGES = f"""WITH {FEED_CTES}
SELECT page_id, pos, pull_id, page, run_at, fetched_at, movie_id, title, release_date, original_language,
       popularity, vote_average, vote_count, genre_ids FROM recs"""

COMPLETE_PULLS = f"""WITH {FEED_CTES}
SELECT pull_id, run_at, expected_pages, pages_seen, failed_pages, records, complete FROM pull_status"""

PARSE_RELEASE_DATES = f"""WITH {FEED_CTES}
SELECT page_id, pos, release_date AS release_date_text, date_status AS status, release_day AS release_date
FROM dated"""

INVALID_RECORDS = f"""WITH {FEED_CTES}
SELECT pull_id, page_id, pos, movie_id, 'malformed_date' AS reason FROM flagged WHERE date_status = 'malformed'
UNION ALL SELECT pull_id, page_id, pos, movie_id, 'null_id' FROM flagged WHERE kept AND movie_id IS NULL
UNION ALL SELECT pull_id, page_id, pos, movie_id, 'null_title' FROM flagged WHERE kept AND title IS NULL"""

REJECTED_PULLS = f"""WITH {FEED_CTES}
SELECT pull_id, 'failed_page' AS reason, CAST(0 AS BIGINT) AS bad_records FROM pull_status WHERE NOT valid AND failed_pages > 0
UNION ALL SELECT pull_id, 'missing_page', 0 FROM pull_status WHERE NOT valid AND NOT pages_exact
UNION ALL SELECT pull_id, 'malformed_date', malformed_date FROM pull_status WHERE NOT valid AND malformed_date > 0
UNION ALL SELECT pull_id, 'null_id', null_id FROM pull_status WHERE NOT valid AND null_id > 0
UNION ALL SELECT pull_id, 'null_title', null_title FROM pull_status WHERE NOT valid AND null_title > 0"""

FILTER_RELEASE_RANGE = f"""WITH {FEED_CTES}
SELECT page_id, pos, pull_id, movie_id, release_day AS release_date FROM dated
WHERE date_status = 'ok' AND release_day BETWEEN window_start AND window_end"""

FILTER_RECENT = f"""WITH {FEED_CTES}
SELECT page_id, pos, pull_id, movie_id, release_day AS release_date FROM flagged WHERE kept"""

IMPUTE_METRICS = f"""WITH {FEED_CTES}
SELECT page_id, pos, movie_id, popularity, vote_average, vote_count,
       popularity_imputed, vote_average_imputed, vote_count_imputed
FROM filled WHERE movie_id IS NOT NULL"""

DECODE_GENRE_IDS = f"""WITH {FEED_CTES}
SELECT page_id, pos, genre_text FROM imputed"""

CLEAN_RELEASES = f"""WITH {FEED_CTES}
SELECT page_id, pull_id, page, pos, movie_id, title, release_date, original_language,
       popularity, vote_average, vote_count, genre_ids FROM cleaned"""

DEDUP_LAST_RELEASES = f"""WITH {FEED_CTES}
SELECT pull_id, movie_id, page, pos, copies FROM (
  SELECT pull_id, movie_id, page, pos,
         count(*) OVER (PARTITION BY pull_id, movie_id) AS copies,
         row_number() OVER (PARTITION BY pull_id, movie_id ORDER BY page DESC, pos DESC) AS rn
  FROM loadable) WHERE rn = 1"""

INGEST_RELEASES = f"""WITH {FEED_CTES}
SELECT * FROM releases"""

UPSERT_RELEASES = f"""WITH {FEED_CTES}
SELECT r.*, l.last_pull_id, l.first_pull_id, l.loads
FROM releases r JOIN (
  SELECT movie_id, arg_max(pull_id, (loaded_at, pull_id)) AS last_pull_id,
         arg_min(pull_id, (loaded_at, pull_id)) AS first_pull_id, count(DISTINCT pull_id) AS loads
  FROM loadable GROUP BY movie_id) l USING (movie_id)"""

RELEASES_AS_OF = f"""WITH {feed_ctes("SELECT * FROM feed_pages WHERE fetched_at <= TIMESTAMP '2026-07-01 00:00:00'")}
SELECT * FROM releases"""

RELEASE_MERGE_STATS = f"""WITH {FEED_CTES},
batch AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pull_id, movie_id ORDER BY page DESC, pos DESC) AS rn
                 FROM loadable) WHERE rn = 1
),
versions AS (
  SELECT *, lag(struct_pack(title := title, release_date := release_date, original_language := original_language,
                            popularity := popularity, vote_average := vote_average, vote_count := vote_count,
                            genre_ids := genre_ids))
            OVER (PARTITION BY movie_id ORDER BY loaded_at, pull_id) AS prev
  FROM batch
),
per_pull AS (
  SELECT pull_id,
    sum(CASE WHEN prev IS NULL THEN 1 ELSE 0 END) AS inserted,
    sum(CASE WHEN prev IS NOT NULL AND (prev.title IS DISTINCT FROM title
        OR prev.release_date IS DISTINCT FROM release_date OR prev.original_language IS DISTINCT FROM original_language
        OR prev.popularity IS DISTINCT FROM popularity OR prev.vote_average IS DISTINCT FROM vote_average
        OR prev.vote_count IS DISTINCT FROM vote_count OR prev.genre_ids IS DISTINCT FROM genre_ids) THEN 1 ELSE 0 END) AS updated,
    sum(CASE WHEN prev IS NOT NULL AND NOT (prev.title IS DISTINCT FROM title
        OR prev.release_date IS DISTINCT FROM release_date OR prev.original_language IS DISTINCT FROM original_language
        OR prev.popularity IS DISTINCT FROM popularity OR prev.vote_average IS DISTINCT FROM vote_average
        OR prev.vote_count IS DISTINCT FROM vote_count OR prev.genre_ids IS DISTINCT FROM genre_ids) THEN 1 ELSE 0 END) AS unchanged
  FROM versions GROUP BY pull_id
)
SELECT s.pull_id, s.load_seq, CAST(coalesce(inserted, 0) AS BIGINT) AS inserted,
       CAST(coalesce(updated, 0) AS BIGINT) AS updated, CAST(coalesce(unchanged, 0) AS BIGINT) AS unchanged
FROM load_seq s LEFT JOIN per_pull p USING (pull_id)"""

_MARKS = """marks AS (
  SELECT s.pull_id, s.load_seq, b.batch_max, b.batch_max AS mark,
         max(b.batch_max) OVER (ORDER BY s.load_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS monotonic_mark
  FROM load_seq s JOIN (SELECT pull_id, max(release_date) AS batch_max FROM loadable GROUP BY pull_id) b USING (pull_id)
  WHERE s.kept > 0
)"""

MARK_HISTORY = f"""WITH {FEED_CTES}, {_MARKS}
SELECT * FROM marks"""

CURRENT_MARK = f"""WITH {FEED_CTES}, {_MARKS}
SELECT (SELECT mark FROM marks ORDER BY load_seq DESC LIMIT 1) AS last_processed_date"""

PULL_ROW_COUNTS = f"""WITH {FEED_CTES},
per AS (
  SELECT pull_id, count(*) AS extracted, sum(CASE WHEN kept THEN 1 ELSE 0 END) AS kept_n,
         count(DISTINCT CASE WHEN kept THEN movie_id END) AS distinct_kept
  FROM flagged GROUP BY pull_id
)
SELECT s.pull_id, CAST(coalesce(extracted, 0) AS BIGINT) AS extracted, CAST(coalesce(kept_n, 0) AS BIGINT) AS kept,
       CAST(CASE WHEN valid THEN coalesce(kept_n, 0) ELSE 0 END AS BIGINT) AS loaded,
       CAST(CASE WHEN valid THEN coalesce(distinct_kept, 0) ELSE 0 END AS BIGINT) AS distinct_movies
FROM pull_status s LEFT JOIN per USING (pull_id)"""

PULL_LATENESS = f"""WITH {FEED_CTES},
per AS (
  SELECT pull_id, sum(CASE WHEN release_day < window_start THEN 1 ELSE 0 END) AS early_records,
         sum(CASE WHEN release_day > window_end THEN 1 ELSE 0 END) AS future_records
  FROM dated GROUP BY pull_id
)
SELECT s.pull_id, s.run_at, s.first_fetch, s.last_fetch,
       CAST(floor(datediff('microsecond', s.run_at, s.last_fetch) / 1000000.0) AS BIGINT) AS lag_seconds,
       CAST(coalesce(early_records, 0) AS BIGINT) AS early_records,
       CAST(coalesce(future_records, 0) AS BIGINT) AS future_records
FROM pull_status s LEFT JOIN per USING (pull_id)"""

IMPUTED_SHARE_BY_PULL = f"""WITH {FEED_CTES},
per AS (
  SELECT pull_id, count(*) AS kept_n,
         sum(CASE WHEN popularity_imputed THEN 1 ELSE 0 END) AS p,
         sum(CASE WHEN vote_average_imputed THEN 1 ELSE 0 END) AS va,
         sum(CASE WHEN vote_count_imputed THEN 1 ELSE 0 END) AS vc
  FROM cleaned GROUP BY pull_id
)
SELECT s.pull_id, CAST(coalesce(kept_n, 0) AS BIGINT) AS kept, CAST(coalesce(p, 0) AS BIGINT) AS popularity_imputed,
       CAST(coalesce(va, 0) AS BIGINT) AS vote_average_imputed, CAST(coalesce(vc, 0) AS BIGINT) AS vote_count_imputed
FROM pull_status s LEFT JOIN per USING (pull_id) WHERE s.valid"""

STREAM_PULL_MONITOR = f"""WITH {FEED_CTES},
failed AS (SELECT pull_id, min(fetched_at) AS failed_at FROM pages WHERE status <> 200 GROUP BY pull_id),
deliveries AS (SELECT pull_id, count(*) - count(DISTINCT page_id) AS duplicates FROM landed GROUP BY pull_id)
SELECT s.pull_id,
  CASE WHEN f.failed_at IS NOT NULL THEN 'rejected' WHEN s.complete AND s.valid THEN 'loaded'
       WHEN s.complete THEN 'rejected' ELSE 'incomplete' END AS outcome,
  CASE WHEN f.failed_at IS NOT NULL THEN f.failed_at WHEN s.complete THEN s.last_fetch END AS decided_at,
  CAST(d.duplicates AS BIGINT) AS duplicates
FROM pull_status s LEFT JOIN failed f USING (pull_id) LEFT JOIN deliveries d USING (pull_id)"""

RELEASE_METRIC_DRIFT = f"""WITH {FEED_CTES},
batch AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pull_id, movie_id ORDER BY page DESC, pos DESC) AS rn
                 FROM loadable) WHERE rn = 1
),
steps AS (
  SELECT movie_id, loaded_at, pull_id, popularity, vote_count,
         abs(popularity - lag(popularity) OVER (PARTITION BY movie_id ORDER BY loaded_at, pull_id)) AS step
  FROM batch
)
SELECT movie_id, count(*) AS loads,
  arg_min(popularity, (loaded_at, pull_id)) AS first_popularity,
  arg_max(popularity, (loaded_at, pull_id)) AS last_popularity,
  CAST(sum(CAST(step AS DECIMAL(38,12))) AS DOUBLE) / count(step) AS mean_abs_step,
  max(step) AS max_abs_step,
  arg_max(vote_count, (loaded_at, pull_id)) - arg_min(vote_count, (loaded_at, pull_id)) AS vote_count_change
FROM steps GROUP BY movie_id HAVING count(*) >= 2"""

SALVAGE_REJECTED_PULLS = f"""WITH {FEED_CTES},
repaired AS (
  SELECT * FROM (
    SELECT c.*, row_number() OVER (PARTITION BY movie_id ORDER BY s.loaded_at DESC, pull_id DESC, c.page DESC,
                                   p.fetched_at DESC, c.page_id DESC, pos DESC) AS rn
    FROM cleaned c JOIN pull_status s USING (pull_id) JOIN pages p USING (page_id, pull_id)
    WHERE c.movie_id IS NOT NULL AND c.title IS NOT NULL AND p.status = 200) WHERE rn = 1
)
SELECT n.movie_id, CASE WHEN r.movie_id IS NULL THEN 'inserted' ELSE 'updated' END AS change, n.pull_id, n.title,
       n.release_date, n.original_language, n.popularity, n.vote_average, n.vote_count, n.genre_ids
FROM repaired n LEFT JOIN releases r USING (movie_id)
WHERE r.movie_id IS NULL
   OR (n.title, n.release_date, n.original_language, n.popularity, n.vote_average, n.vote_count, n.genre_ids)
      IS DISTINCT FROM (r.title, r.release_date, r.original_language, r.popularity, r.vote_average, r.vote_count, r.genre_ids)"""


def _measured(metric: str) -> str:
    given = f"FILTER (WHERE NOT {metric}_imputed)"
    order = "(loaded_at, pull_id, page, pos)"
    return f"arg_max({metric}, {order}) {given} AS {metric}, arg_max(pull_id, {order}) {given} AS {metric}_pull"


KEEP_MEASURED_METRICS = f"""WITH {FEED_CTES},
measured AS (
  SELECT movie_id, {_measured('popularity')}, {_measured('vote_average')}, {_measured('vote_count')}
  FROM loadable GROUP BY movie_id
)
SELECT r.movie_id, r.title, r.release_date, r.original_language, coalesce(m.popularity, r.popularity) AS popularity,
       coalesce(m.vote_average, r.vote_average) AS vote_average, coalesce(m.vote_count, r.vote_count) AS vote_count,
       r.genre_ids, m.popularity_pull, m.vote_average_pull, m.vote_count_pull
FROM releases r JOIN measured m USING (movie_id)"""

WITHDRAW_PULLS = f"""WITH {FEED_CTES},
winner AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY movie_id
                                              ORDER BY loaded_at DESC, pull_id DESC, page DESC, pos DESC) AS rn
                 FROM loadable) WHERE rn = 1
),
remaining AS (
  SELECT * FROM (SELECT l.*, row_number() OVER (PARTITION BY movie_id
                                                ORDER BY l.loaded_at DESC, pull_id DESC, page DESC, pos DESC) AS rn
                 FROM loadable l JOIN pull_status s USING (pull_id)
                 WHERE NOT (s.run_at >= TIMESTAMP '2026-07-01' AND s.run_at < TIMESTAMP '2026-08-01')) WHERE rn = 1
)
SELECT w.movie_id, CASE WHEN n.movie_id IS NULL THEN 'removed' ELSE 'restored' END AS change,
       w.pull_id AS withdrawn_pull, n.pull_id AS restored_pull, n.title, n.release_date, n.original_language,
       n.popularity, n.vote_average, n.vote_count, n.genre_ids
FROM winner w LEFT JOIN remaining n USING (movie_id)
WHERE n.movie_id IS NULL
   OR (w.title, w.release_date, w.original_language, w.popularity, w.vote_average, w.vote_count, w.genre_ids)
      IS DISTINCT FROM (n.title, n.release_date, n.original_language, n.popularity, n.vote_average, n.vote_count, n.genre_ids)"""
