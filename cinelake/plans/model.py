"""Shared derivations of the landed inputs, built lazily and once per job.

:class:`Landed` reads the three landed tables. :class:`FeedModel` and
:class:`TitleModel` derive every intermediate the jobs need from them, as lazy
DataFrames; nothing is collected. :class:`WeeklyModel` stages all weekly
refreshes of a year at once.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.functions.dates import week_index_of_date, week_index_of_time
from cinelake.operators import feed as fd
from cinelake.operators import over_time
from cinelake.operators import titles as tt
from cinelake.operators.staging import stage_movies, titles_per_text
from cinelake.session import table_path
from cinelake.sources import feed as feed_src
from cinelake.sources import title_dump as dump_src


@dataclass(frozen=True)
class Params:
    """Parameters of the movie pipeline; time is always explicit, never the wall clock."""

    year: int = 2026
    seed: int = 0
    recent_days: int = 7
    first_week: date = date(2026, 1, 4)
    n_weeks: int = 52
    refresh_offset: timedelta = field(default=timedelta(minutes=30))
    refresh_at: datetime = datetime(2026, 12, 27, 0, 30)
    releases_as_of: datetime = datetime(2026, 7, 1, 0, 0)
    history_as_of: datetime = datetime(2026, 9, 15, 12, 0)
    earlier_dump: date = date(2026, 6, 1)
    later_dump: date = date(2026, 12, 1)

    @property
    def first_run(self) -> datetime:
        return datetime.combine(self.first_week, datetime.min.time()) + self.refresh_offset


DEFAULT = Params()


class Landed:
    """The three landed input tables of one folder."""

    def __init__(self, spark: SparkSession, sf_dir: str):
        self.spark = spark
        self.sf_dir = sf_dir

    @cached_property
    def title_dump(self) -> DataFrame:
        return dump_src.read_dump_table(self.spark, table_path(self.spark, self.sf_dir, "title_dump"))

    @cached_property
    def feed_pages(self) -> DataFrame:
        return feed_src.read_pages_table(self.spark, table_path(self.spark, self.sf_dir, "feed_pages"))

    @cached_property
    def genre_codes(self) -> DataFrame:
        return self.spark.read.parquet(table_path(self.spark, self.sf_dir, "genre_codes"))


def _compute(name: str, build):
    return build()


class FeedModel:
    """Feed derivations: records, pull status, cleaned records, batches and releases.

    ``store(name, build)`` may materialise the pull status, the per-pull
    batches and the releases (the load jobs pass the warehouse); by default
    everything stays a lazy plan.
    """

    def __init__(self, pages: DataFrame, codes: DataFrame, params: Params = DEFAULT,
                 landed_by: datetime | None = None, store=_compute):
        self.raw_pages = pages
        self.codes = codes
        self.params = params
        self.landed_by = landed_by
        self.store = store

    @cached_property
    def pages(self) -> DataFrame:
        """Distinct pages; restricted to pages fetched by ``landed_by`` when given."""
        p = feed_src.distinct_pages(feed_src.with_used_fields(self.raw_pages))
        if self.landed_by is not None:
            p = p.filter(F.col("fetched_at") <= F.lit(self.landed_by).cast("timestamp_ntz"))
        return p

    @cached_property
    def records(self) -> DataFrame:
        return feed_src.page_records(self.pages)

    @cached_property
    def flagged(self) -> DataFrame:
        return fd.record_flags(self.records, self.params.recent_days)

    @cached_property
    def status(self) -> DataFrame:
        return self.store("pull_status", lambda: fd.pull_status(self.pages, self.flagged))

    @cached_property
    def cleaned(self) -> DataFrame:
        return fd.clean_records(self.flagged, self.codes, self.params.seed)

    @cached_property
    def loadable(self) -> DataFrame:
        return fd.loadable_records(self.cleaned, self.status)

    @cached_property
    def batches(self) -> DataFrame:
        return self.store("release_batches", lambda: fd.last_per_pull(self.loadable))

    @cached_property
    def releases(self) -> DataFrame:
        return self.store("releases", lambda: fd.fold_releases(self.batches))


class TitleModel:
    """Title derivations: dump lines, cleaned batches and the folded titles table.

    With a ``store`` the cleaned batches and the titles table are
    materialised, and the titles table is folded from the cleaned batches.
    """

    def __init__(self, dump: DataFrame, params: Params = DEFAULT, dumps_until: date | None = None,
                 store=None):
        self.dump = dump
        self.params = params
        self.dumps_until = dumps_until
        self.store = store

    @cached_property
    def lines(self) -> DataFrame:
        d = self.dump
        if self.dumps_until is not None:
            d = d.filter(F.col("dump_date") <= F.lit(self.dumps_until))
        return d

    def _clean(self) -> DataFrame:
        return tt.clean_titles(self.lines, self.params.year)

    @cached_property
    def cleaned(self) -> DataFrame:
        return self.store("clean_titles", self._clean) if self.store else self._clean()

    @cached_property
    def titles(self) -> DataFrame:
        if self.store:
            return self.store("titles", lambda: tt.latest_titles(self.cleaned))
        return tt.fold_titles(self.lines, self.params.year)

    def batch(self, dump_date: date) -> DataFrame:
        return self.cleaned.filter(F.col("dump_date") == F.lit(dump_date))


class Pipeline:
    """Landed tables, the feed and title models, the loaded tables and the final staging.

    ``releases``, ``titles`` and the per-batch tables the weekly replay needs
    are read from the :class:`~cinelake.plans.warehouse.Warehouse`, built by
    the load jobs on first use.
    """

    def __init__(self, spark: SparkSession, sf_dir: str, params: Params = DEFAULT):
        from cinelake.plans.warehouse import Warehouse

        self.spark = spark
        self.params = params
        self.landed = Landed(spark, sf_dir)
        self.warehouse = Warehouse(spark, sf_dir, params)
        self.feed = FeedModel(self.landed.feed_pages, self.landed.genre_codes, params,
                              store=self.warehouse.table)
        self.title = TitleModel(self.landed.title_dump, params, store=self.warehouse.table)

    @cached_property
    def releases(self) -> DataFrame:
        return self.feed.releases

    @cached_property
    def titles(self) -> DataFrame:
        return self.title.titles

    @cached_property
    def release_batches(self) -> DataFrame:
        return self.feed.batches

    @cached_property
    def clean_titles(self) -> DataFrame:
        return self.title.cleaned

    @cached_property
    def staging(self) -> DataFrame:
        return stage_movies(self.releases, self.titles)

    @cached_property
    def counted_staging(self) -> DataFrame:
        """The final staging with one row per release, for results that count or average its rows."""
        return stage_movies(self.releases, titles_per_text(self.titles))

    @cached_property
    def weekly(self) -> "WeeklyModel":
        return WeeklyModel(self.release_batches, self.clean_titles, self.params, self.spark)


class WeeklyModel:
    """All weekly refreshes of a year at once.

    Refresh ``k`` runs at ``T_k = first_week + 7k days + refresh_offset`` on the
    pulls whose latest fetch is at or before ``T_k`` and on the dumps dated on
    or before the refresh day. Each release batch row holds from the
    first refresh after its pull loaded until the refresh after the movie's
    next batch loaded; each cleaned title row likewise between its dump and
    the next dump restating it. ``since`` and ``until`` carry these stretches
    through the staging join (:mod:`cinelake.operators.over_time`).
    """

    def __init__(self, batches: DataFrame, cleaned_titles: DataFrame, params: Params, spark: SparkSession):
        self.batches = batches
        self.cleaned_titles = cleaned_titles
        self.params = params
        self.spark = spark

    def refresh_time(self, week: str = "week"):
        """Timestamp of refresh ``week``."""
        p = self.params
        return F.lit(p.first_run).cast("timestamp_ntz") + F.make_dt_interval(F.col(week) * 7)

    def refresh_day(self, week: str = "week"):
        return F.date_add(F.lit(self.params.first_week), F.col(week) * 7)

    @cached_property
    def weeks(self) -> DataFrame:
        """One row per refresh: ``week``, ``week_day`` and ``run_time``."""
        w = self.spark.range(self.params.n_weeks).select(F.col("id").cast("int").alias("week"))
        return w.select("week", self.refresh_day().alias("week_day"), self.refresh_time().alias("run_time"))

    @cached_property
    def releases(self) -> DataFrame:
        """Every version of a release that some refresh saw, with its stretch of refreshes."""
        p = self.params
        t0 = F.lit(p.first_run).cast("timestamp_ntz")
        since = week_index_of_time(F.col("loaded_at"), t0, p.n_weeks)
        until = F.coalesce(week_index_of_time(F.col("next_loaded_at"), t0, p.n_weeks), F.lit(p.n_weeks))
        versions = fd.release_versions(self.batches)
        return versions.select(*fd.RELEASE_COLUMNS, since.alias("since"), until.alias("until")).where("since < until")

    @cached_property
    def titles(self) -> DataFrame:
        """Every version of a title that some refresh saw, with its stretch of refreshes."""
        p = self.params
        restated = F.lead("dump_date").over(Window.partitionBy("tconst").orderBy("dump_date"))
        first = F.lit(p.first_week)
        since = week_index_of_date(F.col("dump_date"), first, p.n_weeks)
        until = F.coalesce(week_index_of_date(F.col("_next"), first, p.n_weeks), F.lit(p.n_weeks))
        versions = self.cleaned_titles.withColumn("_next", restated)
        return versions.select(*tt.TITLE_COLUMNS, since.alias("since"), until.alias("until")).where("since < until")

    @cached_property
    def staging(self) -> DataFrame:
        """The staging rows of all refreshes, each with its stretch and its number of copies."""
        return over_time.stage_movies(self.releases, titles_per_text(self.titles, over_time.STRETCH), self.params.n_weeks)

    def persist(self) -> None:
        """Keep the releases and staging for the many writes of one replay."""
        from pyspark import StorageLevel

        for df in (self.releases, self.staging):
            df.persist(StorageLevel.MEMORY_AND_DISK)

    def unpersist(self) -> None:
        for df in (self.releases, self.staging):
            df.unpersist()
