"""A stored warehouse that each run brings up to date with what has landed since the last one.

A run looks up which pulls and dumps no earlier run processed, reads only
those, merges them into the stored releases and titles, rebuilds and checks
the marts, and continues the histories if every check passed. Every run writes
to a folder of its own; the last thing it writes is its row in the log. That
row names the folders that hold the current tables, so a run that fails
changes nothing, and one that is repeated finds itself in the log.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cinelake.operators import feed as fd
from cinelake.operators import quality as qc
from cinelake.operators import titles as tt
from cinelake.plans.analytics import run_refresh
from cinelake.plans.model import DEFAULT, FeedModel, Landed, Params
from cinelake.plans.store import load_or_empty, run_all, write_and_read, write_table
from cinelake.session import new_run_dir
from cinelake.sources.feed import with_used_fields

# Runs whose marts may be built at the same time.
OPEN_RUNS = 2

# What decides which of two rows for a movie or title is the later one.
RELEASE_ORDER = ["loaded_at", "pull_id", "page", "pos"]
TITLE_ORDER = ["loaded_from"]

RELEASES = (
    "movie_id long, loaded_at timestamp_ntz, pull_id long, page int, pos int, title string, release_date date, "
    "original_language string, popularity double, vote_average double, vote_count long, genre_ids string"
)
TITLES = "tconst string, loaded_from date, titleType string, primaryTitle string, startYear int, genres string"
PULLS = "pull_id long, loaded_at timestamp_ntz, valid boolean, reasons array<string>"
CHANGES = "struct<new_batches: long, rejected: long, inserted: long, updated: long, total_rows: long>"
LOG = (
    "at timestamp_ntz, run string, releases_from string, titles_from string, histories_from string, "
    f"checks_passed boolean, dumps array<date>, releases {CHANGES}, titles {CHANGES}"
)


def merge_later(stored: DataFrame, batch: DataFrame, key: str, order: list[str]) -> tuple[DataFrame, Observation]:
    """``stored`` with each key's latest row by ``order``, and counts that fill in when it is written.

    ``stored`` has one row per key, ``batch`` may have several. Since the order
    is kept with the rows, batches may arrive in any order. Counted are
    ``inserted`` keys, ``updated`` ones (any other column differs; null equals
    null) and ``total_rows``.
    """
    values = [c for c in stored.columns if c not in (key, *order)]
    row = F.struct(*order, *values)
    both = stored.withColumn("_old", F.lit(True)).unionByName(batch.select(*stored.columns).withColumn("_old", F.lit(False)))
    merged = both.groupBy(key).agg(F.max(row).alias("_new"), F.max(F.when(F.col("_old"), row)).alias("_was"))
    same = F.lit(True)
    for column in values:
        same = same & F.col(f"_new.{column}").eqNullSafe(F.col(f"_was.{column}"))
    found = Observation()
    counted = merged.observe(
        found, F.count(F.lit(1)).alias("total_rows"), F.count_if(F.col("_was").isNull()).alias("inserted"),
        F.count_if(F.col("_was").isNotNull() & ~same).alias("updated"),
    )
    return counted.select(key, "_new.*").select(*stored.columns), found


class StoredWarehouse:
    """The tables under ``root``, a folder that all executors share. One run at a time may write there."""

    def __init__(self, spark: SparkSession, root: str, params: Params = DEFAULT):
        self.spark, self.root, self.params = spark, root.rstrip("/"), params
        self.done = [row.asDict(recursive=True) for row in self.log().orderBy("at").collect()]
        # Also the runs that have loaded their batches and are still refreshing the marts.
        self._loaded = list(self.done)

    def log(self) -> DataFrame:
        """One row per completed run."""
        return load_or_empty(self.spark, f"{self.root}/log", LOG)

    def _stored(self, name: str, schema: str) -> DataFrame:
        """The current releases or titles; empty before the first load."""
        run = self._loaded[-1][f"{name}_from"] if self._loaded else None
        return self.spark.read.schema(schema).parquet(f"{self.root}/{run}/{name}") if run else self.spark.createDataFrame([], schema)

    @property
    def releases(self) -> DataFrame:
        return self._stored("releases", RELEASES)

    @property
    def titles(self) -> DataFrame:
        return self._stored("titles", TITLES)

    @property
    def pulls(self) -> DataFrame:
        """Every processed pull, whether it loaded, and why not."""
        paths = [f"{self.root}/{run['run']}/pulls" for run in self._loaded if run["releases"]["new_batches"]]
        return self.spark.read.schema(PULLS).parquet(*paths) if paths else self.spark.createDataFrame([], PULLS)

    def history(self, name: str) -> DataFrame:
        """A change history as the last run with passing checks left it."""
        return self.spark.read.parquet(f"{self._histories()}/{name}")

    def _histories(self) -> str | None:
        run = self.done[-1]["histories_from"] if self.done else None
        return f"{self.root}/{run}/histories" if run else None

    def _load_pulls(self, landed: Landed, at: datetime, folder: str) -> dict:
        """Merge the pulls whose last page was fetched by ``at`` and that no run processed."""
        fetched = landed.feed_pages.groupBy("pull_id").agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
        new = fetched.where(F.col("last") <= F.lit(at).cast("timestamp_ntz")).join(self.pulls, "pull_id", "left_anti")
        span = new.agg(F.count(F.lit(1)).alias("n"), F.min("first").alias("first"), F.max("last").alias("last")).first()
        if not span["n"]:
            return {"new_batches": 0, "rejected": 0}
        # The span lets the reader skip the stored pages of processed pulls.
        near = landed.feed_pages.where(F.col("fetched_at").between(*(F.lit(span[c]).cast("timestamp_ntz") for c in ("first", "last"))))
        # Both writes below read these pages, so they are read and cut down to the used fields once.
        # As files they take few tasks; a cached table would keep the many partitions of its shuffle.
        pages = write_and_read(self.spark, with_used_fields(near.join(new.select("pull_id"), "pull_id", "left_semi")), f"{folder}/pages")
        feed = FeedModel(pages, landed.genre_codes, self.params)
        decided = feed.status.select("pull_id", "loaded_at", "valid", F.array_sort(fd.broken_rules()["reason"]).alias("reasons"))
        counts = Observation()
        write_table(decided.observe(counts, F.count_if(~F.col("valid")).alias("rejected")), f"{folder}/pulls")
        valid = self.spark.read.schema(PULLS).parquet(f"{folder}/pulls")
        batch = fd.loadable_records(feed.cleaned, valid)
        merged, changes = merge_later(self.releases, batch, "movie_id", RELEASE_ORDER)
        write_table(merged, f"{folder}/releases")
        return {"new_batches": span["n"], **counts.get, **changes.get}

    def _load_dumps(self, landed: Landed, dates: list[date], folder: str) -> dict:
        """Merge the dumps of ``dates``. Cleaning drops what a load would have to reject."""
        if not dates:
            return {"new_batches": 0, "rejected": 0}
        lines = landed.title_dump.where(F.col("dump_date").isin(dates))
        batch = tt.clean_titles(lines, self.params.year).withColumnRenamed("dump_date", "loaded_from")
        merged, changes = merge_later(self.titles, batch, "tconst", TITLE_ORDER)
        write_table(merged, f"{folder}/titles")
        return {"new_batches": len(dates), "rejected": 0, **changes.get}

    def _new_dumps(self, landed: Landed, day: date) -> list[date]:
        """Dates up to ``day`` of dumps that no run processed (a dump lands on its date)."""
        dated = landed.title_dump.where(F.col("dump_date") <= F.lit(day)).select("dump_date").distinct().collect()
        return sorted({row["dump_date"] for row in dated} - {d for run in self._loaded for d in run["dumps"]})

    def _load(self, landed: Landed, at: datetime) -> dict:
        """Merge what landed by ``at`` and no run processed; returns the run's row for the log, still without its refresh."""
        before = self._loaded[-1] if self._loaded else dict.fromkeys(("releases_from", "titles_from", "histories_from"))
        run = uuid.uuid4().hex[:12]
        folder, dumps = f"{self.root}/{run}", self._new_dumps(landed, at.date())
        changes = run_all({
            "releases": lambda: self._load_pulls(landed, at, folder),
            "titles": lambda: self._load_dumps(landed, dumps, folder),
        })
        entry = {**before, "at": at, "run": run, "dumps": dumps}
        for name in ("releases", "titles"):
            rows = before[name]["total_rows"] if name in before else 0
            entry[name] = {"inserted": 0, "updated": 0, "total_rows": rows, **changes[name]}
            entry[f"{name}_from"] = run if changes[name]["new_batches"] else before[f"{name}_from"]
        return entry

    def _refresh(self, entry: dict, releases: DataFrame, titles: DataFrame, before: Future | None) -> None:
        """Rebuild and check the marts of a loaded run, continue the histories after the run ``before`` it, and log it."""

        def histories() -> str | None:
            if before:
                before.result()
            return self._histories()

        report = run_refresh(self.spark, releases, titles, f"{self.root}/{entry['run']}", entry["at"], histories)
        passed, held = qc.all_passed(report), self.done[-1]["histories_from"] if histories() else None
        logged = {**entry, "checks_passed": passed, "histories_from": entry["run"] if passed else held}
        self.spark.createDataFrame([logged], LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/log")
        self.done.append(logged)

    def run(self, landed: Landed, at: datetime) -> None:
        """Bring all tables up to date as of ``at``; does nothing if that run is in the log.

        Runs must follow each other in time.
        """
        self.run_each(landed, [at])

    def run_each(self, landed: Landed, times: Iterable[datetime]) -> None:
        """One :meth:`run` for each of ``times``.

        A run loads its batches and builds its marts while the one before it is
        still refreshing. Histories and log continue strictly in order, so the
        runs after a failed one change nothing either.
        """
        refreshes: list[Future] = []
        try:
            with ThreadPoolExecutor(max_workers=OPEN_RUNS) as pool:
                for at in times:
                    if any(run["at"] == at for run in self._loaded):
                        continue
                    if self._loaded and at < self._loaded[-1]["at"]:
                        raise ValueError(f"a run at {self._loaded[-1]['at']} was completed before {at}")
                    self._loaded.append(self._load(landed, at))
                    if len(refreshes) >= OPEN_RUNS:
                        refreshes[-OPEN_RUNS].result()
                    before = refreshes[-1] if refreshes else None
                    refreshes.append(pool.submit(self._refresh, self._loaded[-1], self.releases, self.titles, before))
            if refreshes:
                refreshes[-1].result()
        finally:
            self._loaded = list(self.done)


def run_weekly(store: StoredWarehouse, landed: Landed) -> DataFrame:
    """Run ``store`` through the year's weekly refreshes and report what each run did to each table."""
    params = store.params
    store.run_each(landed, [params.first_run + timedelta(days=7 * week) for week in range(params.n_weeks)])
    each = F.array(*(F.struct(F.lit(name).alias("target"), f"{name}.*") for name in ("releases", "titles")))
    return store.log().select(F.to_date("at").alias("week"), F.inline(each)).select(
        "week", "target", "new_batches", "rejected", "inserted", "updated", "total_rows"
    )


def incremental_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep a stored warehouse current through the year, each week reading only what landed since the last."""
    return run_weekly(StoredWarehouse(spark, new_run_dir(spark, "incremental")), Landed(spark, sf_dir))
