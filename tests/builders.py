"""Small hand-made inputs shaped like the landed tables (all values invented for the tests)."""

from __future__ import annotations

from datetime import date, datetime

from cinelake.sources.feed import PAGE_TYPE

DUMP_SCHEMA = (
    "tconst string, titleType string, primaryTitle string, originalTitle string, isAdult string, "
    "startYear string, endYear string, runtimeMinutes string, genres string, dump_date date, "
    "source_file string, line_no bigint"
)

NA = "\\N"


def dump_df(spark, rows, dump_date=date(2024, 6, 1), source="t-000.tsv.gz"):
    """rows: (tconst, titleType, primaryTitle, startYear, genres) in arrival order."""
    full = [
        (t, ty, pt, pt, "0", sy, NA, "90", g, dump_date, source, i + 2)
        for i, (t, ty, pt, sy, g) in enumerate(rows)
    ]
    return spark.createDataFrame(full, DUMP_SCHEMA)


def record(id_, title, release_date, lang, pop, va, vc, genre_ids):
    return {
        "adult": False, "backdrop_path": None, "genre_ids": genre_ids, "id": id_,
        "original_language": lang, "original_title": title, "overview": "", "popularity": pop,
        "poster_path": None, "release_date": release_date, "title": title, "video": False,
        "vote_average": va, "vote_count": vc,
    }


def page(page_id, pull_id, run_at, page_no, total_pages, results, status=200, fetched_at=None,
         window=(date(2024, 12, 1), date(2024, 12, 8))):
    return {
        "page_id": page_id, "pull_id": pull_id, "run_at": run_at, "window_start": window[0],
        "window_end": window[1], "fetched_at": fetched_at or run_at, "page": page_no,
        "total_pages": total_pages, "total_results": len(results or []), "status": status,
        "results": results,
    }


def pages_df(spark, pages):
    return spark.createDataFrame(pages, PAGE_TYPE)


# Genre lookup rows: 19 feed genre ids and their names.
GENRE_CODES = [
    (12, "Adventure"), (14, "Fantasy"), (16, "Animation"), (18, "Drama"), (27, "Horror"),
    (28, "Action"), (35, "Comedy"), (36, "History"), (37, "Western"), (53, "Thriller"),
    (80, "Crime"), (99, "Documentary"), (878, "Science Fiction"), (9648, "Mystery"),
    (10402, "Music"), (10749, "Romance"), (10751, "Family"), (10752, "War"), (10770, "TV Movie"),
]


def codes_df(spark):
    return spark.createDataFrame(GENRE_CODES, "genre_id int, genre_name string")


RUN_AT = datetime(2024, 12, 8, 0, 0, 5)
