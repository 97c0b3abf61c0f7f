"""Release-feed pages.

A weekly pull requests releases for a date window and fetches pages
``1..total_pages``; each landed page row carries its pull, its fetch time,
its HTTP status and the page's ``results`` array. A page may be landed twice
(same ``page_id``); copies are identical, so one is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_TYPE = T.StructType(
    [
        T.StructField("adult", T.BooleanType()),
        T.StructField("backdrop_path", T.StringType()),
        T.StructField("genre_ids", T.ArrayType(T.IntegerType())),
        T.StructField("id", T.LongType()),
        T.StructField("original_language", T.StringType()),
        T.StructField("original_title", T.StringType()),
        T.StructField("overview", T.StringType()),
        T.StructField("popularity", T.DoubleType()),
        T.StructField("poster_path", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("video", T.BooleanType()),
        T.StructField("vote_average", T.DoubleType()),
        T.StructField("vote_count", T.LongType()),
    ]
)

PAGE_TYPE = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("pull_id", T.LongType()),
        T.StructField("run_at", T.TimestampNTZType()),
        T.StructField("window_start", T.DateType()),
        T.StructField("window_end", T.DateType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("total_pages", T.IntegerType()),
        T.StructField("total_results", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("results", T.ArrayType(RECORD_TYPE)),
    ]
)

PAGE_COLUMNS = [f.name for f in PAGE_TYPE.fields]

# Record fields the loads use, in output order, after `id` becomes `movie_id`.
RECORD_FIELDS = [
    "movie_id",
    "title",
    "release_date",
    "original_language",
    "popularity",
    "vote_average",
    "vote_count",
    "genre_ids",
]

USED_RECORD_TYPE = T.StructType([f for f in RECORD_TYPE if f.name in ("id", *RECORD_FIELDS)])
# Pages as `with_used_fields` leaves them.
USED_PAGE_TYPE = T.StructType([T.StructField(f.name, T.ArrayType(USED_RECORD_TYPE)) if f.name == "results" else f for f in PAGE_TYPE])


def read_pages_table(spark: SparkSession, path: str) -> DataFrame:
    """Read landed feed pages stored as a table."""
    return spark.read.parquet(path)


def read_pages_json(spark: SparkSession, path: str) -> DataFrame:
    """Read landed feed pages written as JSON lines (one page object per line)."""
    return spark.read.schema(PAGE_TYPE).json(path)


def distinct_pages(pages: DataFrame) -> DataFrame:
    """Keep one row per ``page_id``; re-delivered copies are identical rows.

    A whole-row ``distinct`` is a hash aggregation with no buffer, so the big
    ``results`` arrays are hashed, never sorted, and map-side copies collapse
    before the shuffle. (Keeping the first row per ``page_id`` instead would
    need a sort-based aggregation over those arrays.)
    """
    return pages.select(*PAGE_COLUMNS).distinct()


def with_used_fields(pages: DataFrame) -> DataFrame:
    """Reduce the records in ``results`` to the fields that loads use.

    Spark then reads only those fields from a columnar page table, and removing
    copies doesn't move the others.
    """
    used = [f for f in pages.schema["results"].dataType.elementType if f.name in ("id", *RECORD_FIELDS)]
    kind = T.ArrayType(T.StructType(used))
    return pages.withColumn("results", F.arrays_zip(*(F.col(f"results.{f.name}") for f in used)).cast(kind))


def page_records(pages: DataFrame) -> DataFrame:
    """One row per element of each page's ``results`` (null or empty adds none).

    ``pos`` is the 1-based position in ``results``; ``(page_id, pos)`` is the key
    and ``(page, pos)`` the arrival order inside a pull. Values are copied as
    they are: null, NaN and negative metrics included, dates unparsed.
    """
    exploded = pages.select(
        "page_id",
        "pull_id",
        "page",
        "run_at",
        "fetched_at",
        "window_start",
        "window_end",
        F.posexplode("results").alias("_pos0", "r"),
    )
    return exploded.select(
        "page_id",
        (F.col("_pos0") + 1).cast("int").alias("pos"),
        "pull_id",
        "page",
        "run_at",
        "fetched_at",
        "window_start",
        "window_end",
        F.col("r.id").alias("movie_id"),
        F.col("r.title").alias("title"),
        F.col("r.release_date").alias("release_date"),
        F.col("r.original_language").alias("original_language"),
        F.col("r.popularity").alias("popularity"),
        F.col("r.vote_average").alias("vote_average"),
        F.col("r.vote_count").alias("vote_count"),
        F.col("r.genre_ids").alias("genre_ids"),
    )
