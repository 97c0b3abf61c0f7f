"""Release-date parsing and week arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four-digit year, one- or two-digit month and day, separated by hyphens.
RELEASE_DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"

STATUS_OK = "ok"
STATUS_MISSING = "missing"
STATUS_MALFORMED = "malformed"


def release_date_status(text: Column) -> Column:
    """Classify release-date text as ``ok``, ``missing`` (null or empty) or ``malformed``."""
    parsed = parse_release_date(text)
    return (
        F.when(text.isNull() | (text == ""), F.lit(STATUS_MISSING))
        .when(parsed.isNotNull(), F.lit(STATUS_OK))
        .otherwise(F.lit(STATUS_MALFORMED))
    )


def parse_release_date(text: Column) -> Column:
    """Year-month-day text to a date; null unless it names a real calendar day."""
    return F.when(text.rlike(RELEASE_DATE_SHAPE), F.try_to_date(text, "yyyy-M-d"))


def midnight_at_or_after(d: Column, ts: Column, days: int) -> Column:
    """True when the midnight of date ``d`` is at or after ``ts`` minus ``days`` days."""
    return d.cast("timestamp_ntz") >= ts - F.make_dt_interval(F.lit(days))


def week_index_of_time(ts: Column, first_run: Column, n_weeks: int) -> Column:
    """Index of the first weekly run at or after ``ts`` (0-based, capped at ``n_weeks``).

    Run ``k`` happens at ``first_run + 7k days``.
    """
    micros = F.timestamp_diff("MICROSECOND", first_run, ts)
    week = F.ceil(micros / F.lit(7 * 86400 * 1_000_000))
    # greatest/least skip nulls, so a null time must stay null explicitly.
    return F.when(ts.isNotNull(), F.least(F.greatest(week, F.lit(0)), F.lit(n_weeks)).cast("int"))


def week_index_of_date(d: Column, first_day: Column, n_weeks: int) -> Column:
    """Index of the first weekly day on or after date ``d`` (0-based, capped)."""
    week = F.ceil(F.datediff(d, first_day) / F.lit(7))
    return F.when(d.isNotNull(), F.least(F.greatest(week, F.lit(0)), F.lit(n_weeks)).cast("int"))
