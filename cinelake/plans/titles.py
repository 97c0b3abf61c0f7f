"""Title-dump jobs: reading lines, cleaning batches, loading and comparing dumps."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.genres import split_genres
from cinelake.functions.text import MISSING_TOKEN, is_missing, whole_number
from cinelake.operators import titles as tt
from cinelake.operators.merge import last_per_key
from cinelake.plans.model import DEFAULT, Landed, Params, TitleModel
from cinelake.plans.store import write_and_read, write_table
from cinelake.session import new_run_dir
from cinelake.sources import title_dump as dump_src


def _dump(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Landed(spark, sf_dir).title_dump


def read_title_dump(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dump lines with the five used columns by name and the missing token as null."""
    lines = dump_src.dump_lines(_dump(spark, sf_dir))
    return lines.select("source_file", "line_no", "dump_date", *dump_src.USED_COLUMNS)


def coerce_start_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every dump line's start year as an int, null when not a whole number."""
    d = _dump(spark, sf_dir)
    return d.select("source_file", "line_no", whole_number(F.col("startYear")).alias("start_year"))


def filter_type_year(spark: SparkSession, sf_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Dump lines that are feature movies starting in the current year."""
    return tt.filter_type_year(_dump(spark, sf_dir), params.year).select(
        "source_file", "line_no", "tconst", "primaryTitle"
    )


def drop_incomplete_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dump lines with an id, a title, a whole start year and a genre list."""
    return tt.drop_incomplete(_dump(spark, sf_dir)).select("source_file", "line_no", "tconst")


def dedup_first_titles(spark: SparkSession, sf_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Per dump and title id, the first line that survives both filters."""
    return tt.dedup_first(_dump(spark, sf_dir), params.year).select(
        "dump_date", "tconst", "source_file", "line_no"
    )


def clean_titles(spark: SparkSession, sf_dir: str, params: Params = DEFAULT) -> DataFrame:
    """The cleaned current-year movies of each dump, ready to upsert."""
    return TitleModel(_dump(spark, sf_dir), params).cleaned.select(
        "dump_date", *tt.TITLE_COLUMNS
    )


def load_report(dump: DataFrame, cleaned: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per dump: lines read, lines kept by cleaning, and its rows that are still in the table.

    Every kept line is merged, also one that a later dump replaces.
    """
    read = dump.groupBy("dump_date").agg(F.count(F.lit(1)).alias("lines_read"))
    kept = cleaned.groupBy("dump_date").agg(F.count(F.lit(1)).alias("lines_kept"))
    wrote = loaded.groupBy(F.col("loaded_from").alias("dump_date")).agg(F.count(F.lit(1)).alias("rows_loaded"))
    return read.join(kept, "dump_date", "left").join(wrote, "dump_date", "left").fillna(0)


def load_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load every landed dump, oldest first, into the keyed titles table (in the warehouse).

    Batches are validated before the table is written; the per-dump load
    report is written beside it.
    """
    from cinelake.plans.model import Pipeline

    p = Pipeline(spark, sf_dir)
    if not p.warehouse.has("titles"):
        if not tt.invalid_title_rows(p.title.cleaned).isEmpty():
            raise ValueError("a cleaned title batch has a null tconst or primaryTitle")
    titles = p.titles
    p.warehouse.table("title_load_report", lambda: load_report(p.title.dump, p.title.cleaned, titles))
    return titles.select(*tt.TITLE_COLUMNS)


def load_title_files(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Load raw gzip dump files under ``folder`` into the titles table, with the file and line of each row.

    Dumps lie in ``dump_date=<date>`` folders and load oldest first, by the
    rules of :func:`load_titles`. The table and the per-dump load report are
    written to a new folder.
    """
    dump = dump_src.read_dump_files(spark, folder)
    out = new_run_dir(spark, "title-files")
    cleaned = write_and_read(spark, tt.clean_titles(dump, params.year, lineage=("source_file", "line_no")), f"{out}/cleaned")
    latest = last_per_key(cleaned, ["tconst"], ["dump_date"]).withColumnRenamed("dump_date", "loaded_from")
    titles = write_and_read(spark, latest, f"{out}/titles")
    write_table(load_report(dump, cleaned, titles), f"{out}/load_report")
    return titles.select(*tt.TITLE_COLUMNS, "source_file", "line_no")


def title_load_report(spark: SparkSession, sf_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Per dump: lines read, lines kept by cleaning, and rows of the final titles table it wrote."""
    from cinelake.plans.model import Pipeline

    p = Pipeline(spark, sf_dir, params)
    return load_report(p.title.dump, p.title.cleaned, p.titles).select(
        "dump_date", "lines_read", "lines_kept", "rows_loaded"
    ).withColumn("lines_kept", F.col("lines_kept").cast("long")).withColumn(
        "rows_loaded", F.col("rows_loaded").cast("long"))


def upsert_titles(spark: SparkSession, sf_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Merge the later dump's cleaned batch into the table loaded from the earlier one."""
    m = TitleModel(_dump(spark, sf_dir), params)
    return tt.upsert_titles(m.batch(params.earlier_dump), m.batch(params.later_dump))


def title_dump_diff(spark: SparkSession, sf_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Classify each title id of two dumps' cleaned batches: added, dropped, changed, same."""
    m = TitleModel(_dump(spark, sf_dir), params)
    return tt.diff_batches(m.batch(params.earlier_dump), m.batch(params.later_dump))


# Columns whose values must follow a rule, and the rule's name.
_RULES = {
    "startYear": "whole",
    "endYear": "whole",
    "runtimeMinutes": "digits",
    "isAdult": "flag",
}


def _unusable(col: str):
    c = F.col(col)
    rule = _RULES.get(col)
    if rule == "whole":
        return whole_number(c).isNull()
    if rule == "digits":
        return ~c.rlike(r"^[0-9]+$")
    if rule == "flag":
        return ~c.isin("0", "1")
    return F.lit(False)


def dump_quality_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per dump and text column: lines, and how many are missing, empty or unusable.

    One pass: all 27 counters are conditional sums of a single grouped
    aggregation by dump; the small result is then unpivoted.
    """
    d = _dump(spark, sf_dir)
    aggs = [F.count(F.lit(1)).alias("lines")]
    for col in dump_src.DUMP_TEXT_COLUMNS:
        c = F.col(col)
        missing = c.isNull() | (c == F.lit(MISSING_TOKEN))
        empty = c == F.lit("")
        aggs += [
            F.sum(missing.cast("long")).alias(f"{col}__missing"),
            F.sum(empty.cast("long")).alias(f"{col}__empty"),
            F.sum((~missing & ~empty & _unusable(col)).cast("long")).alias(f"{col}__unusable"),
        ]
    per = d.groupBy("dump_date").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(col).alias("column"),
                F.col(f"{col}__missing").alias("missing"),
                F.col(f"{col}__empty").alias("empty"),
                F.col(f"{col}__unusable").alias("unusable"),
            )
            for col in dump_src.DUMP_TEXT_COLUMNS
        ]
    )
    return per.select("dump_date", "lines", F.inline(rows)).select(
        "dump_date", "column", "lines", "missing", "empty", "unusable"
    )


def title_frequency_top(spark: SparkSession, sf_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` title texts held by the most dump lines, with their share of all lines."""
    from pyspark.sql import Window

    d = _dump(spark, sf_dir)
    total = d.select(F.count(F.lit(1))).scalar()
    counts = d.groupBy(F.col("primaryTitle").alias("primary_title")).agg(F.count(F.lit(1)).alias("lines"))
    order = [F.desc("lines"), F.asc("primary_title")]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "primary_title",
        "lines",
        (F.col("lines") / total).alias("share"),
    )


def catalogue_genre_trends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Movies, share of the year's movies and mean runtime per start year and genre, over all dumps.

    Each title id counts once, as its latest dump first states it. A movie has
    several genres, so a year's shares may exceed 1 in total.
    """
    dump = _dump(spark, sf_dir).where(~is_missing(F.col("tconst")))
    columns = ["titleType", "startYear", "genres", "runtimeMinutes"]
    newest_first = F.datediff(F.lit("9999-12-31"), "dump_date")
    stated = tt.first_per_key(
        dump.withColumn("age", newest_first), ["tconst"], ["age", "source_file", "line_no"], columns
    )
    movies = stated.where((F.col("titleType") == "movie") & ~is_missing(F.col("genres"))).select(
        whole_number(F.col("startYear")).alias("start_year"),
        F.array_distinct(split_genres(F.col("genres"))).alias("genres"),
        F.when(F.col("runtimeMinutes").rlike("^[0-9]+$"), F.col("runtimeMinutes").try_cast("double")).alias("runtime"),
    ).where("start_year is not null")
    per_year = movies.groupBy("start_year").agg(F.count(F.lit(1)).alias("all_movies"))
    per_genre = movies.select("start_year", F.explode("genres").alias("genre"), "runtime").groupBy("start_year", "genre").agg(
        F.count(F.lit(1)).alias("movies"), F.avg("runtime").alias("mean_runtime")
    )
    return per_genre.join(per_year, "start_year").select(
        "start_year", "genre", "movies", (F.col("movies") / F.col("all_movies")).alias("share"), "mean_runtime"
    )
