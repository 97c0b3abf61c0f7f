"""A learned alternative to the random whole-number popularity fill.

A movie listed again keeps about its popularity, while language, genres, votes
and dates say almost nothing about it. So a record's prediction is the median
of what other records of the same movie measured, and the median of all
records for movies never measured. Records of every fifth page are held out to
tell how good that is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOLDOUT_MOD = 5
# A median's rank is off by at most 1/MEDIAN_ACCURACY of the rows.
MEDIAN_ACCURACY = 10_000


def with_roles(records: DataFrame) -> DataFrame:
    """Add ``role`` (holdout or train for a measured popularity, else impute) and ``label``, ln(1 + popularity)."""
    measured = ~F.col("popularity_imputed")
    held_out = F.pmod(F.col("page_id"), F.lit(HOLDOUT_MOD)) == 0
    role = F.when(~measured, "impute").when(held_out, "holdout").otherwise("train")
    return records.withColumn("role", role).withColumn("label", F.when(measured, F.log1p("popularity")))


def _median(label: str) -> Column:
    return F.percentile_approx(label, 0.5, MEDIAN_ACCURACY)


def learned_popularity(records: DataFrame) -> DataFrame:
    """Per record: its role and a predicted popularity above 0 (null if nothing was ever measured).

    Only train records are learned from. Medians are sketches that combine
    before the shuffle, so a movie listed in every pull is no hot group.
    """
    placed = with_roles(records)
    train = placed.where("role = 'train'")
    of_movie = train.groupBy("movie_id").agg(_median("label").alias("known"))
    predicted = placed.join(of_movie, "movie_id", "left").withColumn("known", F.coalesce("known", train.agg(_median("label")).scalar()))
    return predicted.select("page_id", "pos", "movie_id", "role", F.expm1("known").alias("predicted_popularity"))


def holdout_quality(records: DataFrame, predictions: DataFrame) -> DataFrame:
    """Mean absolute log error on holdout records, of the predictions and of the overall train median."""
    placed = with_roles(records)
    median = placed.where("role = 'train'").agg(_median("label")).scalar()
    held = predictions.where("role = 'holdout'").join(placed.select("page_id", "pos", "label"), ["page_id", "pos"])
    return held.agg(
        F.avg(F.abs(F.log1p("predicted_popularity") - F.col("label"))).alias("model_mae"),
        F.avg(F.abs(median - F.col("label"))).alias("median_mae"),
    )
