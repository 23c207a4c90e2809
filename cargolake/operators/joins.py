"""Join helpers: broadcast a dimension only after proving its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is ever broadcast.  The rate table, the city
# list and the region lists are a few hundred rows; a million rows of a few
# short columns stays well under the broadcast size limit.
MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The bound is checked with a capped count (it stops after ``max_rows + 1``
    rows), so the check itself is cheap.  Beyond the bound the frame is left
    unhinted: Spark then plans a shuffle join, and adaptive execution splits the
    skewed partitions that a hot join key (one region or one hub city holding a
    third of all parcels) would otherwise create.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df
