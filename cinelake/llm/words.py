"""Words of a text, as a native array column or as bytes inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Every ASCII character but digits and lower-case letters ends a word.
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    return F.translate(text, _UPPER, _LOWER)


def split_words(lowered: Column) -> Column:
    """Runs of digits, a-z and non-ASCII characters; empty for null."""
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), _BREAKS), "")


_ENDS_WORD = [not chr(c).isalnum() for c in range(128)]
# A-Z as a-z, every other ASCII character that ends a word as a space.
_LETTERS = bytes(32 if c < 128 and _ENDS_WORD[c] else c for c in bytes(range(256)).lower())


def letter_words(text: bytes) -> list[bytes]:
    """The words of :func:`split_words` for a UTF-8 text, A-Z lower-cased."""
    return text.translate(_LETTERS).split()


def in_pieces(batches: Iterator[pd.DataFrame], column: str, most: int) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in frames of about ``most`` bytes of ``column``; a longer text has its own."""
    for batch in batches:
        piece = batch[column].map(len, na_action="ignore").fillna(0).cumsum() // most
        for _, rows in batch.groupby(piece.to_numpy(np.int64), sort=False):
            yield rows
