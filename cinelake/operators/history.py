"""Type-2 change histories (slowly changing dimensions).

Rule for one run at time ``at`` with input rows keyed by ``key``:

* a key with no open version gets one (``valid_from = at``, ``valid_to`` null);
* an open key whose checked columns differ from the input (null equals null;
  doubles differ when more than ``rel_tol`` relative) is closed at ``at`` and
  a new version opens at ``at``;
* keys unchanged or missing from the input stay open, unchanged.

``updated_at`` equals ``valid_from`` and ``scd_id`` is the md5 of the key and
``valid_from``. Inputs with a null or repeated key are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.stats import changed

REL_TOL = 1e-9
VALIDITY_COLUMNS = ["scd_id", "updated_at", "valid_from", "valid_to"]


class HistoryInputError(ValueError):
    """The input of a history run has a null or repeated key."""


def _differs(a: str, b: str, check_cols: list[str], types: dict[str, str], rel_tol: float) -> Column:
    out = F.lit(False)
    for c in check_cols:
        tol = rel_tol if types.get(c) in ("double", "float") else None
        out = out | changed(F.col(f"{a}.{c}"), F.col(f"{b}.{c}"), tol)
    return out


def _scd_id(key: str, valid_from: Column) -> Column:
    return F.md5(F.concat_ws("|", F.col(key).cast("string"), valid_from.cast("string")))


def bad_keys(current: DataFrame, key: str, keys: list[str] | None = None) -> DataFrame:
    """Input keys that are null or repeated (a history run must reject them)."""
    keys = keys or []
    return (
        current.groupBy(*keys, key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col(key).isNull() | (F.col("rows") > 1))
    )


def empty_history(current: DataFrame) -> DataFrame:
    """A history with the input's columns and no versions."""
    return current.limit(0).select(
        "*",
        F.lit(None).cast("string").alias("scd_id"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"),
        F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )


def snapshot(history: DataFrame, current: DataFrame, key: str, check_cols: list[str], at,
             rel_tol: float = REL_TOL, validate: bool = True) -> DataFrame:
    """Apply one run at time ``at`` to ``history`` and return the new history.

    Closed versions pass through. Open versions are matched with the input by
    key; each match emits the kept or closed version plus, when new
    or changed, one new open version. A change dated at or before the open
    version's ``valid_from`` is rejected.

    With ``validate`` a pass over the input comes first and raises
    :class:`HistoryInputError`. Without it the same checks travel with the
    data, and the job that computes the result fails.
    """
    at_col = F.lit(at).cast("timestamp_ntz")
    data_cols = [c for c in current.columns]
    types = dict(current.dtypes)
    closed = history.filter(F.col("valid_to").isNotNull())
    open_ = history.filter(F.col("valid_to").isNull())
    o = open_.select(F.col(key).alias("_k"), F.struct(*[F.col(c) for c in history.columns]).alias("o"))
    c = current.select(F.col(key).alias("_k"), F.struct(*[F.col(x) for x in data_cols]).alias("c"))
    # Grouping matches both sides in one shuffle and counts the input's rows per key.
    j = o.unionByName(c, allowMissingColumns=True).groupBy("_k").agg(F.max("o").alias("o"), F.max("c").alias("c"), F.count("c").alias("_n"))
    is_new = F.col("o").isNull()
    is_changed = F.col("o").isNotNull() & F.col("c").isNotNull() & _differs("o", "c", check_cols, types, rel_tol)
    early = is_changed & (F.col("o.valid_from") >= at_col)
    bad_key = (F.col("_n") > 1) | (F.col("_k").isNull() & (F.col("_n") > 0))
    problem = F.when(bad_key, f"history input has a null or repeated {key}").when(
        early, "a change is dated at or before the open version it replaces")
    if validate:
        found = j.agg(F.max(problem)).first()[0]
        if found:
            raise HistoryInputError(found)
    else:
        j = j.filter(F.when(problem.isNotNull(), F.raise_error(problem).cast("boolean")).otherwise(True))
    old = F.struct(
        *[F.col(f"o.{x}").alias(x) for x in data_cols],
        F.col("o.scd_id").alias("scd_id"),
        F.col("o.updated_at").alias("updated_at"),
        F.col("o.valid_from").alias("valid_from"),
        F.when(is_changed, at_col).otherwise(F.col("o.valid_to")).alias("valid_to"),
    )
    new = F.struct(
        *[F.col(f"c.{x}").alias(x) for x in data_cols],
        _scd_id(f"c.{key}", at_col).alias("scd_id"),
        at_col.alias("updated_at"),
        at_col.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )
    rows = F.array_compact(
        F.array(
            F.when(F.col("o").isNotNull(), old),
            F.when(is_new | is_changed, new),
        )
    )
    updated = j.select(F.inline(rows))
    return closed.unionByName(updated.select(*history.columns))


def _tolerant_cols(types: dict[str, str], check_cols: list[str], rel_tol: float) -> list[str]:
    return [c for c in check_cols if rel_tol and types.get(c) in ("double", "float")]


def replay(runs: DataFrame, key: str, check_cols: list[str], data_cols: list[str],
           run_col: str = "run_at", rel_tol: float = REL_TOL) -> DataFrame:
    """The history after applying every run of ``runs`` in ``run_col`` order, from empty.

    ``runs`` holds one row per (run, key) present in that run's input. Missing
    keys stay open and unchanged inputs change nothing, so a new version
    starts where a key's checked columns differ from its open version and
    ends where the key's next version starts. A null key, or one repeated
    within a run, fails the job that computes the result.

    The open version is found declaratively by comparing each run with the
    key's previous run. That is exact unless a double drifts by less than
    the tolerance per run but more than it since the version opened; such
    keys are detected (one more window) and replayed one run after the other
    by a per-key function. Every window and group holds at most one row per
    run of one key.
    """
    types = dict(runs.dtypes)
    w = Window.partitionBy(key).orderBy(run_col)
    prev = F.lag(F.struct(*[F.col(c) for c in check_cols])).over(w)
    cur = F.struct(*[F.col(c) for c in check_cols])
    before = F.lag(run_col).over(w)
    marked = runs.select(*data_cols, run_col, prev.alias("_p"), cur.alias("_c"), before.alias("_before")).withColumn(
        "_start", F.col("_p").isNull() | _differs("_p", "_c", check_cols, types, rel_tol)
    )
    # The check travels with the data, so it needs no pass of its own.
    bad_key = F.col(key).isNull() | F.coalesce(F.col("_before") == F.col(run_col), F.lit(False))
    message = F.lit(f"history input has a null or repeated {key}")
    marked = marked.withColumn("_start", F.when(bad_key, F.raise_error(message).cast("boolean")).otherwise(F.col("_start")))
    tolerant = _tolerant_cols(types, check_cols, rel_tol)
    if tolerant:
        # The open version under the run-to-run reading: the latest start so far.
        upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        seg = marked.withColumn("_o", F.last(F.when(F.col("_start"), F.col("_c")), ignorenulls=True).over(upto))
        drift = F.lit(False)
        for c in tolerant:
            drift = drift | changed(F.col(f"_o.{c}"), F.col(f"_c.{c}"), rel_tol)
        seg = seg.withColumn("_drift", F.max(drift.cast("int")).over(Window.partitionBy(key)) > 0)
        simple = seg.filter(~F.col("_drift"))
        drifting = seg.filter(F.col("_drift")).select(*data_cols, run_col)
        starts = simple.filter("_start").select(*data_cols, run_col).unionByName(
            _sequential_starts(drifting, key, check_cols, tolerant, run_col, rel_tol)
        )
    else:
        starts = marked.filter("_start").select(*data_cols, run_col)
    w2 = Window.partitionBy(key).orderBy(run_col)
    return starts.select(
        *data_cols,
        _scd_id(key, F.col(run_col)).alias("scd_id"),
        F.col(run_col).alias("updated_at"),
        F.col(run_col).alias("valid_from"),
        F.lead(run_col).over(w2).alias("valid_to"),
    )


def _sequential_starts(runs: DataFrame, key: str, check_cols: list[str], tolerant: list[str],
                       run_col: str, rel_tol: float) -> DataFrame:
    """Version starts of the given keys, replaying their runs one after the other.

    Used only for keys whose values drift within the tolerance; each group
    is one key with at most one row per run.
    """
    import pandas as pd

    def differs(c, a, b) -> bool:
        # Arrow hands null doubles to pandas as NaN, so both count as missing.
        a_na, b_na = pd.isna(a), pd.isna(b)
        if a_na or b_na:
            return bool(a_na != b_na)
        if c in tolerant:
            return abs(a - b) > rel_tol * max(abs(a), abs(b))
        return a != b

    def fold(pdf):
        pdf = pdf.sort_values(run_col)
        keep, open_vals = [], None
        for vals in pdf[check_cols].itertuples(index=False, name=None):
            start = open_vals is None or any(differs(c, a, b) for c, a, b in zip(check_cols, open_vals, vals))
            keep.append(start)
            if start:
                open_vals = vals
        return pdf[keep]

    return runs.groupBy(key).applyInPandas(fold, schema=runs.schema)


def as_of(history: DataFrame, at, cols: list[str]) -> DataFrame:
    """Versions in force at time ``at``: ``valid_from <= at`` and ``valid_to`` null or later."""
    t = F.lit(at).cast("timestamp_ntz")
    live = (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))
    return history.filter(live).select(*cols, "valid_from")
