"""Text parsing helpers for the landed title dump."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token the title dump uses for a missing value.
MISSING_TOKEN = "\\N"

# A plain decimal number: optional sign, digits, optional fraction; no spaces,
# no exponent, no thousands separators.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def null_token(c: Column, token: str | None = MISSING_TOKEN) -> Column:
    """Turn the missing-value token into null; every other text is kept verbatim."""
    if token is None:
        return c
    return F.when(c == F.lit(token), F.lit(None).cast("string")).otherwise(c)


def whole_number(c: Column) -> Column:
    """Read text as an int when it is a plain decimal number with no fraction.

    ``'2026'`` and ``'2026.0'`` give 2026; ``'\\N'``, ``''``, ``'unknown'``,
    ``' 2026'`` and ``'2026.5'`` give null. Values outside the int range are null.
    """
    as_dec = F.when(c.rlike(DECIMAL_NUMBER), c.try_cast("decimal(38,9)"))
    whole = as_dec == F.floor(as_dec)
    in_range = as_dec.between(-2147483648, 2147483647)
    return F.when(whole & in_range, as_dec.cast("int"))


def is_missing(c: Column, token: str = MISSING_TOKEN) -> Column:
    """True when a raw dump value is the missing token (or an actual null)."""
    return c.isNull() | (c == F.lit(token))
