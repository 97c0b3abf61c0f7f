"""Corrected versions of the releases table, each with the marts that follow from it.

Every job writes its tables to a new folder and leaves the loaded ones alone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.imputation import METRIC_RANGES
from cinelake.operators import feed as fd
from cinelake.operators.merge import last_per_key
from cinelake.operators.staging import stage_movies, titles_per_text
from cinelake.plans.analytics import write_marts
from cinelake.plans.model import Pipeline
from cinelake.plans.store import write_and_read, write_table
from cinelake.session import new_run_dir

VALUES = [c for c in fd.RELEASE_COLUMNS if c != "movie_id"]
LOAD_ORDER = ["loaded_at", "pull_id", "page", "pos"]


def last_measured(loadable: DataFrame) -> DataFrame:
    """One row per movie: its last record, but with each metric as it was last measured.

    ``<metric>_pull`` is the pull that measured it; null where no record did and
    the repeatable fill stands in.
    """
    record = F.max(F.struct(*LOAD_ORDER, *VALUES)).alias("last")
    given = [F.max(F.when(~F.col(f"{m}_imputed"), F.struct(*LOAD_ORDER, m))).alias(f"{m}_given") for m in METRIC_RANGES]
    folded = loadable.groupBy("movie_id").agg(record, *given)
    values = [F.coalesce(f"{c}_given.{c}", f"last.{c}").alias(c) if c in METRIC_RANGES else F.col(f"last.{c}") for c in VALUES]
    return folded.select("movie_id", *values, *(F.col(f"{m}_given.pull_id").alias(f"{m}_pull") for m in METRIC_RANGES))


def keep_measured_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The releases table in which filled-in numbers never replace measured ones, and the six marts from it."""
    p, folder = Pipeline(spark, sf_dir), new_run_dir(spark, "measured")
    releases = write_and_read(spark, last_measured(p.feed.loadable), f"{folder}/releases")
    write_marts(spark, stage_movies(releases, titles_per_text(p.titles)), folder)
    return releases


def withdraw_pulls(
    spark: SparkSession, sf_dir: str, first: datetime = datetime(2026, 7, 1), until: datetime = datetime(2026, 8, 1)
) -> DataFrame:
    """Movies that change when the pulls run from ``first`` to before ``until`` are taken back.

    Writes the releases table without them, the list of withdrawn pulls, the
    high-water mark that remains, and the six marts.
    """
    p, folder = Pipeline(spark, sf_dir), new_run_dir(spark, "withdrawn")
    ran = F.col("run_at")
    faulty = p.feed.status.where((ran >= F.lit(first).cast("timestamp_ntz")) & (ran < F.lit(until).cast("timestamp_ntz")))
    withdrawn = write_and_read(spark, faulty.select("pull_id", "run_at", "valid"), f"{folder}/withdrawn_pulls")
    batches = p.release_batches.join(withdrawn, "pull_id", "left_anti")
    corrected = write_and_read(spark, last_per_key(batches, ["movie_id"], ["loaded_at", "pull_id"]), f"{folder}/releases")
    mark = batches.groupBy("loaded_at", "pull_id").agg(F.max("max_release_date").alias("mark"))
    write_table(mark.agg(F.max_by("mark", F.struct("loaded_at", "pull_id")).alias("last_processed_date")), f"{folder}/last_processed_date")
    write_marts(spark, stage_movies(corrected.select(*fd.RELEASE_COLUMNS), titles_per_text(p.titles)), folder)

    before = last_per_key(p.release_batches, ["movie_id"], ["loaded_at", "pull_id"])
    old = before.select("movie_id", F.col("pull_id").alias("withdrawn_pull"), F.struct(*VALUES).alias("old"))
    new = corrected.select("movie_id", F.col("pull_id").alias("restored_pull"), F.struct(*VALUES).alias("new"))
    return old.join(new.hint("merge"), "movie_id", "left").where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "movie_id", F.when(F.col("new").isNull(), "removed").otherwise("restored").alias("change"), "withdrawn_pull", "restored_pull", "new.*"
    )
