"""Tables over many refreshes at once, without a copy of each row per refresh.

Refreshes are numbered 0, 1, 2, ... A row holds from refresh ``since`` until
just before refresh ``until``. Joins intersect these stretches, totals add a
row where its stretch starts and take it off where it ends, and rankings cut a
stretch into a few aligned blocks. The work follows the number of changes, not
the number of refreshes. :func:`at_each_refresh` spreads a finished, small
result over its refreshes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.stats import exact_times
from cinelake.operators import marts as mt
from cinelake.operators.staging import RELEASE_SIDE, copies_of, explode_genres

STRETCH = ["since", "until"]


def at_each_refresh(rows: DataFrame) -> DataFrame:
    """One row per refresh of each stretch, numbered ``week``."""
    rest = [c for c in rows.columns if c not in STRETCH]
    return rows.where("since < until").select(F.explode(F.sequence("since", F.col("until") - 1)).alias("week"), *rest)


def _uncovered(stretches: Column, refreshes: int) -> Column:
    """The stretches of ``0..refreshes`` that none of ``stretches`` covers."""
    ends = F.array_distinct(F.concat(F.array(F.lit(0)), stretches["until"]))
    starts = F.filter(
        ends, lambda at: (at < refreshes) & ~F.exists(stretches, lambda s: (s["since"] <= at) & (at < s["until"]))
    )
    return F.transform(
        starts,
        lambda at: F.struct(
            at.alias("since"),
            F.array_min(F.concat(F.array(F.lit(refreshes)), F.filter(stretches["since"], lambda s: s > at))).alias("until"),
        ),
    )


def stage_movies(releases: DataFrame, titles: DataFrame, refreshes: int) -> DataFrame:
    """The staging join of every refresh: a row for each stretch in which a release and a title meet.

    A release has a row without a title for each stretch in which no title has its text.
    Titles may be counted per text and stretch, as for :func:`cinelake.operators.staging.stage_movies`.
    """
    side = ["copies", "genre_counts"] if "copies" in titles.columns else ["genres"]
    r = releases.withColumnRenamed("title", "movie_title")
    t = titles.select(
        F.col("primaryTitle").alias("primary_title"), *side, F.col("since").alias("_since"), F.col("until").alias("_until")
    )
    meet = (F.col("movie_title") == F.col("primary_title")) & (F.col("since") < F.col("_until")) & (F.col("_since") < F.col("until"))
    both = [F.greatest("since", "_since").alias("since"), F.least("until", "_until").alias("until")]
    # Compressed files can make a large table look small enough to broadcast.
    matched = r.join(t.hint("merge"), meet).select("primary_title", *side, *RELEASE_SIDE, *both)
    # Per text at most one entry for each pair of refreshes, however many titles share it.
    free = t.groupBy(F.col("primary_title").alias("_text")).agg(
        _uncovered(F.collect_set(F.struct(F.col("_since").alias("since"), F.col("_until").alias("until"))), refreshes).alias("_free")
    )
    always = F.array(F.struct(F.lit(0).alias("since"), F.lit(refreshes).alias("until")))
    alone = r.join(free.hint("merge"), F.col("movie_title") == F.col("_text"), "left").select(
        *RELEASE_SIDE, *STRETCH, F.inline(F.coalesce("_free", always)).alias("_since", "_until")
    )
    nothing = [F.lit(1 if c == "copies" else None).cast(t.schema[c].dataType).alias(c) for c in ("primary_title", *side)]
    unmatched = alone.select(*nothing, *RELEASE_SIDE, *both).where("since < until")
    return matched.unionByName(unmatched)


def totals(rows: DataFrame, keys: list[str], **measures: Column) -> DataFrame:
    """``keys``, the number of ``rows`` (with their ``copies``) and the sum of each measure, for every stretch between two changes of a key.

    Measures are whole numbers or decimals, so that taking a row off restores
    the earlier sum exactly; null adds nothing. Stretches without rows are left out.
    """
    measures = {"rows": copies_of(rows), **measures}
    added = {name: F.coalesce(value, F.lit(0).cast("long")) for name, value in measures.items()}
    plus = F.struct(F.col("since").alias("_at"), *[v.alias(n) for n, v in added.items()])
    minus = F.struct(F.col("until").alias("_at"), *[(-v).alias(n) for n, v in added.items()])
    changes = rows.where("since < until").select(*keys, F.inline(F.array(plus, minus)))
    changes = changes.groupBy(*keys, "_at").agg(*[F.sum(n).alias(n) for n in measures])
    # At most one row per key and refresh.
    by_time = Window.partitionBy(*keys).orderBy("_at")
    running = [F.sum(n).over(by_time).alias(n) for n in measures]
    return changes.select(*keys, *running, F.col("_at").alias("since"), F.lead("_at").over(by_time).alias("until")).where("rows > 0")


def _means(rows: DataFrame, keys: list[str], metric: str) -> DataFrame:
    """:func:`totals` with the exact ``mean`` of a metric's non-null values."""
    value, copies = F.col(metric), copies_of(rows)
    found = totals(rows, keys, _sum=exact_times(value, copies), _known=F.when(value.isNotNull(), copies))
    return found.withColumn("mean", F.col("_sum").cast("double") / F.nullif("_known", F.lit(0)))


def avg_popularity_by_language(staging: DataFrame) -> DataFrame:
    """Mean popularity and row count per original language."""
    found = _means(staging, ["original_language"], "popularity")
    return found.select("original_language", F.col("mean").alias("avg_popularity"), F.col("rows").alias("movie_count"), *STRETCH)


def avg_vote_count_by_genre(staging: DataFrame) -> DataFrame:
    """Mean vote count per genre."""
    found = _means(explode_genres(staging, STRETCH), ["genre"], "vote_count")
    return found.select("genre", F.col("mean").alias("avg_vote_count"), *STRETCH)


def most_popular_genres(staging: DataFrame) -> DataFrame:
    """Row count and mean popularity per genre."""
    found = _means(explode_genres(staging, STRETCH), ["genre"], "popularity")
    return found.select(
        F.col("genre").alias("genre_name"), F.col("rows").alias("movie_count"), F.col("mean").alias("avg_popularity"), *STRETCH
    )


def movies_by_genre(staging: DataFrame) -> DataFrame:
    """Count of rows with a movie id per genre."""
    found = totals(explode_genres(staging, STRETCH), ["genre"], movie_count=F.when(F.col("movie_id").isNotNull(), copies_of(staging)))
    return found.select("genre", "movie_count", *STRETCH)


def movies_by_release_year(staging: DataFrame) -> DataFrame:
    """Row count and mean popularity per year of release."""
    found = _means(staging.withColumn("release_year", F.year("release_date")), ["release_year"], "popularity")
    return found.select("release_year", F.col("rows").alias("total_movies"), F.col("mean").alias("avg_popularity"), *STRETCH)


def language_year_popularity(staging: DataFrame) -> DataFrame:
    """Row count and mean popularity per original language and year of release."""
    keys = ["original_language", "release_year"]
    found = _means(staging.withColumn("release_year", F.year("release_date")), keys, "popularity")
    return found.select(*keys, F.col("rows").alias("total_movies"), F.col("mean").alias("avg_popularity"), *STRETCH)


def in_aligned_blocks(rows: DataFrame, refreshes: int) -> DataFrame:
    """Cut every stretch into the fewest blocks whose length is a power of two that divides their start.

    There are at most two blocks of each length, and twice as many different
    blocks as refreshes, so rows of many different stretches meet in few groups.
    """
    blocks = []
    for level in range(refreshes.bit_length()):
        size = 1 << level
        first, last = F.ceil(F.col("since") / size).cast("int"), F.floor(F.col("until") / size).cast("int") - 1
        # A block belongs here if the one of twice its length would stick out.
        for at, alone in ((first, first % 2 == 1), (last, last % 2 == 0)):
            inside = (at * size >= F.col("since")) & ((at + 1) * size <= F.col("until"))
            blocks.append(F.when(alone & inside, F.struct((at * size).alias("since"), ((at + 1) * size).alias("until"))))
    rest = [c for c in rows.columns if c not in STRETCH]
    return rows.select(*rest, F.inline(F.array_compact(F.array(*blocks))))


def top_movies(rows: DataFrame, refreshes: int, k: int = mt.TOP_K, cols: list[str] | None = None) -> DataFrame:
    """The ``k`` most popular rows of each refresh: ``week``, ``rank`` and ``cols``.

    A refresh's best are among the best of the few blocks that hold it.
    ``cols`` must include ``movie_id`` and ``popularity``, which give the order.
    """
    best = mt.top_movies(in_aligned_blocks(rows, refreshes), k, STRETCH, cols).drop("rank")
    return mt.top_movies(at_each_refresh(best), k, ["week"], cols)
