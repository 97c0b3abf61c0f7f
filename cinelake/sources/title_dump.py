"""Title dump reader.

A title dump is a gzip, tab-separated text file with a header line. Values are
text; ``\\N`` marks a missing value. Several dated dumps may be landed, each
split into shard files. Lines are identified by ``(source_file, line_no)``,
which is also their arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.text import MISSING_TOKEN, null_token
from cinelake.plans.store import write_and_read
from cinelake.session import new_run_dir

# The five dump columns the title load uses, selected by header name.
USED_COLUMNS = ["tconst", "titleType", "primaryTitle", "startYear", "genres"]

# All nine text columns of a dump line.
DUMP_TEXT_COLUMNS = [
    "tconst",
    "titleType",
    "primaryTitle",
    "originalTitle",
    "isAdult",
    "startYear",
    "endYear",
    "runtimeMinutes",
    "genres",
]

LINEAGE_COLUMNS = ["source_file", "line_no", "dump_date"]


def read_dump_table(spark: SparkSession, path: str) -> DataFrame:
    """Read landed dump lines stored as a table (one row per data line)."""
    return spark.read.parquet(path)


def read_dump_files(spark: SparkSession, path: str, dump_date: str | None = None) -> DataFrame:
    """Read raw gzip TSV dump files verbatim, one row per data line.

    ``path`` is a file or a folder of files; without ``dump_date`` the files lie
    in sub-folders ``dump_date=<date>``. Fields are found by the names in each
    file's own header, so files may order their columns differently. No value
    is turned into null here (``\\N`` and empty text stay text); only a column
    that a file lacks is null. ``line_no`` counts the header as line 1.

    Gzip is not splittable, so each file is one task, which numbers its lines
    in passing. The lines are stored once, so files are unpacked once.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_name").alias("source_file"),
        F.monotonically_increasing_id().alias("_at"),
    )
    stored = write_and_read(spark, lines, new_run_dir(spark, "dump-lines"))
    headers = stored.groupBy("_file").agg(F.min("_at").alias("_first"), F.split(F.min_by("value", "_at"), "\t").alias("_names"))
    fields = F.split("value", "\t")

    def named(column: str) -> Column:
        place = F.array_position("_names", column).cast("int")
        return F.when(place > 0, F.coalesce(F.get(fields, place - 1), F.lit(""))).alias(column)

    return stored.join(headers, "_file").where("_at > _first").select(
        "source_file", (F.col("_at") - F.col("_first") + 1).alias("line_no"),
        F.to_date(F.lit(dump_date) if dump_date else F.col("dump_date")).alias("dump_date"), *map(named, DUMP_TEXT_COLUMNS),
    )


def dump_lines(dump: DataFrame, token: str | None = MISSING_TOKEN) -> DataFrame:
    """The five used columns by name, with the missing token turned into null.

    Everything else is verbatim: empty text stays empty, nothing is trimmed or
    case folded, quotes stay, and ``NA`` / ``None`` are ordinary titles.
    """
    return dump.select(
        "source_file",
        "line_no",
        "dump_date",
        *[null_token(F.col(c), token).alias(c) for c in USED_COLUMNS],
    )
