"""Genre-list handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def split_genres(genres: Column) -> Column:
    """Split a comma-separated genre list at every comma, with no trimming."""
    return F.split(genres, ",", -1)
