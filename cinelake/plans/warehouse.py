"""Loaded tables, materialised once per input and read by every later job.

The load jobs write ``titles``, ``releases`` and their per-batch versions to
``<spark.checkpoint.dir>/cinelake/warehouse/<fingerprint>/``; marts, checks
and histories read those tables instead of re-running the loads. The
fingerprint hashes the landed files (path, size, modification time) and the
pipeline parameters, so new landings or other parameters build new tables.
Each build writes a new attempt folder ``<name>/a=<id>``; a table counts as
present only when an attempt committed (Spark's ``_SUCCESS`` marker), and the
earliest committed attempt is the table. Nothing is ever overwritten.
Rebuilt tables such as marts get a new version folder per rebuild
(:meth:`Warehouse.new_version`).
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from cinelake.session import shared_root, table_path

INPUTS = ["title_dump", "feed_pages", "genre_codes"]


@lru_cache(maxsize=1)
def code_version() -> str:
    """Hash of this package's source, so tables built by other code are never reused."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    h = hashlib.sha256()
    for folder, _, files in sorted(os.walk(root)):
        for name in sorted(files):
            if name.endswith(".py"):
                with open(os.path.join(folder, name), "rb") as fh:
                    h.update(name.encode())
                    h.update(fh.read())
    return h.hexdigest()


class Warehouse:
    """The loaded tables of one folder of landed inputs under one set of parameters."""

    def __init__(self, spark: SparkSession, sf_dir: str, params) -> None:
        self.spark = spark
        jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._Path = jvm.org.apache.hadoop.fs.Path
        self.root = f"{shared_root(spark)}/cinelake/warehouse/{self._fingerprint(sf_dir, params)}"

    def _status(self, path: str) -> list[str]:
        p = self._Path(path)
        fs = p.getFileSystem(self._conf)
        if not fs.exists(p):
            return [f"{path}:absent"]
        out = []
        it = fs.listFiles(p, True)
        while it.hasNext():
            st = it.next()
            out.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
        return sorted(out)

    def _fingerprint(self, sf_dir: str, params) -> str:
        h = hashlib.sha256(repr(params).encode())
        h.update(code_version().encode())
        for name in INPUTS:
            for line in self._status(table_path(self.spark, sf_dir, name)):
                h.update(line.encode())
        return h.hexdigest()[:24]

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _committed(self, name: str) -> str | None:
        base = self._Path(self.path(name))
        fs = base.getFileSystem(self._conf)
        if not fs.exists(base):
            return None
        done = []
        for st in fs.listStatus(base):
            attempt = st.getPath()
            if attempt.getName().startswith("a=") and fs.exists(self._Path(attempt, "_SUCCESS")):
                done.append((st.getModificationTime(), attempt.toString()))
        return min(done)[1] if done else None

    def has(self, name: str) -> bool:
        return self._committed(name) is not None

    def new_version(self, name: str) -> str:
        """A fresh folder for a new full version of the rebuilt table ``name``."""
        return f"{self.path(name)}/v={uuid.uuid4().hex}"

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The committed table ``name``, built and written first when absent."""
        found = self._committed(name)
        if found is None:
            target = f"{self.path(name)}/a={uuid.uuid4().hex}"
            build().write.mode("errorifexists").parquet(target)
            found = target
        return self.spark.read.parquet(found)
