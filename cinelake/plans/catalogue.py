"""Views of the loaded releases beyond the current-year title join.

The catalogue gives every release at most one title, of any year, and genres
from the title or the feed. The competition report compares each release with
the others of its genre that open at about the same time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.functions.genres import split_genres
from cinelake.functions.stats import EXACT_SUM_TYPE
from cinelake.operators import titles as tt
from cinelake.plans.analytics import write_marts
from cinelake.plans.model import Pipeline
from cinelake.plans.store import write_and_read
from cinelake.session import new_run_dir

# Feed genre names that the title dumps spell differently.
DUMP_NAMES = {"Science Fiction": "Sci-Fi"}
# Days before and after a release in which another one competes with it.
OPENING_DAYS = 7


def genre_list(text: str, names: dict[str, str] | None = None) -> Column:
    """The distinct genres of a comma-separated text, without outer spaces and empty ones."""

    def named(genre: Column) -> Column:
        genre = F.trim(genre)
        for old, new in (names or {}).items():
            genre = F.when(genre == old, new).otherwise(genre)
        return genre

    return F.array_distinct(F.array_remove(F.transform(split_genres(F.coalesce(F.col(text), F.lit(""))), named), ""))


def link_titles(releases: DataFrame, titles: DataFrame) -> DataFrame:
    """Every release once, with the title of equal text that starts closest to its release year.

    Titles may start a year earlier or later. They are reduced to one row per
    text and year before the join, so a text that many titles share meets each
    release three times at most.
    """
    best = F.min(F.struct("tconst", F.col("genres").alias("title_genres"))).alias("best")
    per_year = titles.groupBy(F.col("primaryTitle").alias("title"), F.col("startYear").alias("start_year")).agg(F.count(F.lit(1)).alias("n"), best)
    year = F.year("release_date")
    asked = releases.select("movie_id", "title", F.explode(F.array(year - 1, year, year + 1)).alias("start_year"), year.alias("year"))
    closest = F.min(F.struct(F.abs(F.col("start_year") - F.col("year")).alias("gap"), "best.tconst", "start_year", "best.title_genres"))
    linked = asked.join(per_year, ["title", "start_year"]).groupBy("movie_id").agg(F.sum("n").alias("matches"), closest.alias("taken"))
    both = releases.join(linked, "movie_id", "left").select(
        *releases.columns, F.coalesce("matches", F.lit(0)).alias("matches"), "taken.tconst", "taken.start_year",
        genre_list("taken.title_genres").alias("of_title"), genre_list("genre_ids", DUMP_NAMES).alias("of_feed"),
    )
    from_title, from_feed = F.size("of_title") > 0, F.size("of_feed") > 0
    return both.select(
        *[c for c in releases.columns if c != "genre_ids"], "matches", "tconst", "start_year",
        F.when(from_title, F.col("of_title")).otherwise(F.col("of_feed")).alias("genres"),
        F.when(from_title, "title").when(from_feed, "feed").otherwise("none").alias("genre_source"),
    )


def unified_catalogue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each release with one title of any year and its genres; written with the six marts built from it."""
    p, folder = Pipeline(spark, sf_dir), new_run_dir(spark, "catalogue")
    catalogue = write_and_read(spark, link_titles(p.releases, tt.fold_titles(p.landed.title_dump, None)), f"{folder}/catalogue")
    staging = catalogue.withColumns({
        "primary_title": F.when(F.col("tconst").isNotNull(), F.col("title")),
        "genres": F.when(F.size("genres") > 0, F.concat_ws(",", "genres")),
    })
    write_marts(spark, staging.withColumnRenamed("title", "movie_title"), folder)
    return catalogue


def openings(releases: DataFrame, days: int = OPENING_DAYS) -> DataFrame:
    """Per release and genre: how many ``rivals`` open within ``days``, the strongest, and the release's share of popularity.

    Releases are summed up per genre and day before days are compared, so the
    work does not grow with the number of rivals. Each day keeps its two most
    popular releases: one of them may be the release that asks.
    """
    genres = F.array_distinct(F.array_remove(split_genres(F.col("genre_ids")), ""))
    each = releases.select("movie_id", F.explode(genres).alias("genre"), "release_date", "popularity")
    day = ["genre", "release_date"]
    strongest = Window.partitionBy(*day).orderBy(F.desc("popularity"), "movie_id")
    two = each.withColumn("place", F.row_number().over(strongest)).where("place <= 2").groupBy(*day).agg(
        F.collect_list(F.struct((-F.col("popularity")).alias("minus"), "movie_id")).alias("two")
    )
    sums = each.groupBy(*day).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("popularity").cast(EXACT_SUM_TYPE)).alias("total"))
    near = Window.partitionBy("genre").orderBy(F.unix_date("release_date")).rangeBetween(-days, days)
    around = sums.join(two, day).select(
        *day, F.sum("n").over(near).alias("n"), F.sum("total").over(near).alias("total"),
        F.slice(F.array_sort(F.flatten(F.collect_list("two").over(near))), 1, 2)["movie_id"].alias("two"),
    )
    return each.join(around, day).select(
        "movie_id", "genre", "release_date", (F.col("n") - 1).alias("rivals"),
        F.get(F.array_remove("two", F.col("movie_id")), F.lit(0)).alias("strongest_rival"),
        F.when(F.col("n") == 1, 1.0).otherwise(F.col("popularity") / F.col("total").cast("double")).alias("popularity_share"),
    )


def release_competition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How crowded the opening of each release is, per genre."""
    return openings(Pipeline(spark, sf_dir).releases)
