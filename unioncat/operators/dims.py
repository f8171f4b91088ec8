"""Broadcasting of small dimension tables, only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fixed dimensions (libraries, roles, feeds, prefixes, translations) hold
# tens of rows; anything past this many rows joins by shuffle instead.
BROADCAST_MAX_ROWS = 200_000


def small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap for a
    real dimension and bounded for a table that has grown.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
