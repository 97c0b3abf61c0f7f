"""The staging join of releases to titles, and the genre explode.

Staging is ``releases LEFT JOIN titles ON title = primaryTitle`` on exact text.
It is written as an inner join plus an anti join, which gives the same rows
but lets adaptive execution split a skewed title key (one text such as
``Pilot`` can hold a large share of all titles) on either side of the inner
join; the anti join only needs the distinct title texts, which are reduced
map-side before the shuffle.

Rows still multiply where many releases and many titles share a text. What
only counts or averages staging rows therefore stages the titles counted per
text (:func:`titles_per_text`): one row per release that stands for ``copies``
equal ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions.genres import split_genres

STAGING_COLUMNS = [
    "primary_title",
    "genres",
    "movie_id",
    "movie_title",
    "release_date",
    "original_language",
    "vote_count",
    "vote_average",
    "popularity",
]

RELEASE_SIDE = [
    "movie_id",
    "movie_title",
    "release_date",
    "original_language",
    "vote_count",
    "vote_average",
    "popularity",
]


def titles_per_text(titles: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per title text: its number of titles (``copies``) and of each genre in their lists (``genre_counts``)."""
    keys = [*(keys or []), "primaryTitle"]
    # A null genre stands for the title itself, whether or not it has a list.
    genres = F.concat(F.array(F.lit(None).cast("string")), F.coalesce(split_genres(F.col("genres")), F.array().cast("array<string>")))
    counts = titles.select(*keys, F.explode(genres).alias("genre")).groupBy(*keys, "genre").agg(F.count(F.lit(1)).alias("copies"))
    return counts.groupBy(*keys).agg(
        F.max(F.when(F.col("genre").isNull(), F.col("copies"))).alias("copies"),
        F.collect_list(F.when(F.col("genre").isNotNull(), F.struct("genre", "copies"))).alias("genre_counts"),
    )


def copies_of(rows: DataFrame) -> Column:
    """How many equal staging rows each row stands for."""
    return F.col("copies") if "copies" in rows.columns else F.lit(1).cast("long")


def stage_movies(releases: DataFrame, titles: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per (release, title with the same text); unmatched releases once with nulls.

    With titles counted by :func:`titles_per_text` each release has one row,
    with ``copies`` and ``genre_counts`` in place of ``genres``.

    ``keys`` names extra columns both sides share and must also match (for
    example a week index when staging many refreshes at once).
    """
    keys = keys or []
    r = releases.select(*keys, *[c for c in releases.columns if c not in keys]).withColumnRenamed(
        "title", "movie_title"
    )
    side = ["copies", "genre_counts"] if "copies" in titles.columns else ["genres"]
    t = titles.select(*keys, F.col("primaryTitle").alias("primary_title"), *side)
    on = [r[k] == t[k] for k in keys] + [r["movie_title"] == t["primary_title"]]
    if "copies" in side:
        # Both tables grow, but compressed files can make either look small enough to broadcast.
        return r.join(t.hint("merge"), on, "left").select(
            *[r[k] for k in keys], "primary_title", F.coalesce("copies", F.lit(1)).alias("copies"), "genre_counts", *RELEASE_SIDE
        )
    matched = r.join(t, on, "inner")
    matched = matched.select(*[r[k] for k in keys], "primary_title", "genres", *RELEASE_SIDE)
    texts = t.select(*keys, F.col("primary_title").alias("movie_title")).distinct()
    unmatched = r.join(texts, [*keys, "movie_title"], "left_anti").select(
        *keys,
        F.lit(None).cast("string").alias("primary_title"),
        F.lit(None).cast("string").alias("genres"),
        *RELEASE_SIDE,
    )
    return matched.unionByName(unmatched)


def explode_genres(staging: DataFrame, keys: list[str] | None = None, extra: list[str] | None = None) -> DataFrame:
    """One row per staging row and element of its split genre list.

    Null genres give no row; ``''`` gives one empty genre; repeats and spaces
    are preserved. Staged from titles counted per text, equal rows are one with
    their number of ``copies``.
    """
    keys = keys or []
    extra = extra or []
    counted = "genre_counts" in staging.columns
    return staging.select(
        *keys,
        "movie_id",
        "primary_title",
        F.inline("genre_counts").alias("genre", "copies") if counted else F.explode(split_genres(F.col("genres"))).alias("genre"),
        "vote_count",
        "popularity",
        *extra,
    )
