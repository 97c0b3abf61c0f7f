"""A partitioned reader for the paged release feed (Python Data Source API).

``spark.read.format("paged_feed")`` fetches one release window: page 1 is
requested while planning to learn ``total_pages``, then pages
``1..total_pages`` are fetched in parallel, one input partition per group of
pages, on the executors. Each fetched page becomes one page row with the
same columns as the landed ``feed_pages`` table, whatever its HTTP status
(a failed page has null ``results``), so the pull's validation can decide.

Options: ``endpoint`` (a ``file:`` folder holding ``page=<n>`` sub-folders
of JSON responses, or an ``http(s)`` URL taking ``page`` and window query
parameters), ``window_start``, ``window_end``, ``region`` (default ``US``),
``pull_id``, ``run_at`` and ``pages_per_partition``.
"""

from __future__ import annotations

import glob
import json
import os
import urllib.parse
import urllib.request
import zlib
from datetime import date, datetime

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from cinelake.sources.feed import PAGE_TYPE


def _record(r: dict) -> tuple:
    """A record's values in column order. JSON has no NaN or infinity, so these arrive as text in number fields."""
    fields = PAGE_TYPE["results"].dataType.elementType.fields
    values = ((f.dataType.typeName(), r.get(f.name)) for f in fields)
    return tuple(float(v) if kind == "double" and v is not None else v for kind, v in values)


def fetch_page(endpoint: str, page: int, window_start: str, window_end: str, region: str) -> tuple[int, dict]:
    """Fetch one page: ``(status, body)``; a missing page is status 404 with an empty body."""
    if endpoint.startswith("file:") or "://" not in endpoint:
        folder = endpoint.removeprefix("file:")
        files = sorted(glob.glob(os.path.join(folder, f"page={page}", "*.json")))
        if not files:
            return 404, {}
        with open(files[0], encoding="utf-8") as fh:
            line = fh.readline()
        return 200, json.loads(line) if line.strip() else {}
    query = urllib.parse.urlencode({
        "page": page, "region": region,
        "primary_release_date.gte": window_start, "primary_release_date.lte": window_end,
    })
    try:
        with urllib.request.urlopen(f"{endpoint}?{query}", timeout=30) as resp:
            return resp.status, json.loads(resp.read().decode("utf-8"))
    except urllib.error.HTTPError as err:
        return err.code, {}


class PagesPartition(InputPartition):
    def __init__(self, pages: list[int]):
        self.pages = pages


class PagedFeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.endpoint = options["endpoint"]
        self.window_start = options["window_start"]
        self.window_end = options["window_end"]
        self.region = options.get("region", "US")
        self.pull_id = int(options.get("pull_id", "0"))
        self.run_at = options.get("run_at", f"{self.window_end}T00:00:00")
        self.per_partition = int(options.get("pages_per_partition", "1"))

    def partitions(self):
        status, body = fetch_page(self.endpoint, 1, self.window_start, self.window_end, self.region)
        total = int(body.get("total_pages") or 1) if status == 200 else 1
        pages = list(range(1, total + 1))
        step = max(1, self.per_partition)
        return [PagesPartition(pages[i:i + step]) for i in range(0, len(pages), step)]

    def read(self, partition: PagesPartition):
        for page in partition.pages:
            status, body = fetch_page(self.endpoint, page, self.window_start, self.window_end, self.region)
            results = body.get("results") if status == 200 else None
            page_id = zlib.crc32(f"{self.pull_id}|{page}".encode()) | (self.pull_id << 32)
            yield (
                page_id,
                self.pull_id,
                datetime.fromisoformat(self.run_at),
                date.fromisoformat(self.window_start),
                date.fromisoformat(self.window_end),
                datetime.now().replace(microsecond=0),
                int(body.get("page") or page),
                int(body["total_pages"]) if body.get("total_pages") is not None else None,
                int(body["total_results"]) if body.get("total_results") is not None else None,
                int(status),
                None if results is None else [_record(r) for r in results],
            )


class PagedFeedSource(DataSource):
    """``format("paged_feed")``: one weekly release window, fetched page by page in parallel."""

    @classmethod
    def name(cls):
        return "paged_feed"

    def schema(self):
        return PAGE_TYPE

    def reader(self, schema):
        return PagedFeedReader(self.options)


def register(spark) -> None:
    """Make ``spark.read.format("paged_feed")`` available in this session.

    The reader classes are pickled by value, so executors need no copy of
    this package to run them.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(PagedFeedSource)
