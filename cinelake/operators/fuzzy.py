"""Looser matching of release titles to dump titles.

Both sides are normalised (lower case, punctuation turned into spaces,
runs of spaces collapsed, ends trimmed). Equal normalised texts match; for
small spelling changes each normalised text also emits its one-character
deletions, and two texts sharing a deletion variant are candidates, kept when
their Levenshtein distance is at most :data:`MAX_DISTANCE`. Every pair within
one edit shares a variant, so no candidate is missed and no all-pairs join
runs. Texts with nothing but punctuation normalise to empty text, which matches
nothing.

Both sides are first reduced to one row per normalised text, so a hot text such
as ``Pilot`` is a single row on either side of the variant join.

All joins are sort-merge joins. A text has a variant for each of its
characters, which Spark's size estimates leave out, so it would take the
variants of a large table for a small one and broadcast them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_DISTANCE = 1


def normalise(c: Column) -> Column:
    """Lower-case, punctuation to spaces, single spaces, trimmed."""
    spaced = F.regexp_replace(F.lower(c), r"[\p{Punct}\s]+", " ")
    return F.trim(spaced)


def deletion_variants(text: Column) -> Column:
    """The text itself plus every text obtained by deleting one character."""
    n = F.length(text)
    dels = F.transform(
        F.sequence(F.lit(1), n),
        lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, n)),
    )
    return F.array_union(F.array(text), dels)


def title_texts(titles: DataFrame) -> DataFrame:
    """One row per normalised title text: its number of titles rows and a sample title."""
    return (
        titles.select(normalise(F.col("primaryTitle")).alias("norm"), "primaryTitle")
        .groupBy("norm")
        .agg(F.count(F.lit(1)).alias("titles"), F.min("primaryTitle").alias("sample_title"))
    )


def fuzzy_match(releases: DataFrame, titles: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per release row (by ``keys``): how it matches titles (exact, normalised, fuzzy or none).

    Also returns the best match, its distance and number of titles rows.
    """
    keys = keys or ["movie_id"]
    texts = title_texts(titles).filter("norm <> ''")
    exact_texts = titles.select(F.col("primaryTitle").alias("title")).distinct().withColumn("_exact", F.lit(True))
    rel = releases.select(*keys, "title").withColumn("norm", normalise(F.col("title")))

    asked = rel.select(F.col("norm").alias("r_norm")).filter("r_norm <> ''").distinct()
    t_var = texts.select("norm", F.explode(deletion_variants(F.col("norm"))).alias("variant"))
    r_var = asked.select("r_norm", F.explode(deletion_variants(F.col("r_norm"))).alias("variant"))
    scored = (
        r_var.join(t_var.hint("merge"), "variant")
        .select("r_norm", "norm")
        .distinct()
        .withColumn("distance", F.levenshtein("r_norm", "norm", MAX_DISTANCE))
        .filter(F.col("distance").between(0, MAX_DISTANCE))
        .join(texts.hint("merge"), "norm")
    )
    best = scored.groupBy(F.col("r_norm").alias("norm")).agg(
        F.min(F.struct("distance", (-F.col("titles")).alias("_neg"), "norm", "sample_title")).alias("b"),
        F.count(F.lit(1)).alias("candidate_texts"),
    )
    out = rel.join(best.hint("merge"), "norm", "left").join(exact_texts.hint("merge"), "title", "left")
    kind = (
        F.when(F.col("_exact"), F.lit("exact"))
        .when(F.col("b.distance") == 0, F.lit("normalized"))
        .when(F.col("b").isNotNull(), F.lit("fuzzy"))
        .otherwise(F.lit("none"))
    )
    return out.select(
        *keys,
        "title",
        kind.alias("match_kind"),
        F.col("b.sample_title").alias("matched_title"),
        F.col("b.distance").alias("distance"),
        (-F.col("b._neg")).cast("long").alias("matched_titles"),
        F.coalesce("candidate_texts", F.lit(0)).cast("long").alias("candidate_texts"),
    )
