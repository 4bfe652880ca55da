"""Broadcast a join side only when its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Dictionaries (code crosswalks, rule lists, vocabularies) stay far below this.
MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark `df` for broadcast if it has at most `max_rows` rows.

    Beyond the bound the frame is returned as is and the join falls back to a
    shuffle join chosen by the optimizer. The count is one cheap job over a
    dictionary-sized input.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
