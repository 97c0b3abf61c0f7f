"""Writing result tables.

Parquet tables cannot be merged in place, so every job writes its result to a
new folder and readers switch to it; a failed write leaves the previous
version intact, and no write ever replaces or deletes existing files.
Reading a written table back also cuts the lineage.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Independent writes submitted at once; Spark runs their jobs side by side.
PARALLEL_WRITES = 8


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new table at ``path``; fails if something is already there."""
    df.write.mode("errorifexists").parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return the written table."""
    write_table(df, path)
    # Naming the schema saves a job that would read it from the files.
    return spark.read.schema(df.schema).parquet(path)


def load_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, or an empty table of ``schema`` when none was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:  # a missing path raises an analysis error
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def run_all(tasks: dict[str, Callable[[], object]], workers: int = PARALLEL_WRITES) -> dict[str, object]:
    """Run independent Spark actions from a small thread pool and return their results.

    Each task is typically one table write; Spark schedules the resulting
    jobs concurrently, so many small tables do not wait for one another.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def with_row_count(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Attach a row counter that fills in when ``df`` is next computed (no extra job).

    ``observation.get["rows"]`` holds the count after the action that uses the
    returned DataFrame.
    """
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs
