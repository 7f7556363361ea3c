"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a dimension side may have to be broadcast explicitly.
DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    The row count is checked with a bounded scan (``limit(max_rows + 1)``), so a
    side that grew past the bound falls back to a shuffle join, where AQE still
    converts it to a broadcast at runtime if its shuffle output turns out small
    and splits skewed partitions otherwise.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
