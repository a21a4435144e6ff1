"""Join helpers that keep broadcasts bounded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a dimension may have to be broadcast.  Dimensions in
# these jobs are rosters, route tables and per-key summaries of a few columns,
# so a million rows stays well below executor memory.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT, unique: bool = False) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``limit`` rows.

    The rows are counted first (partial counts per task, no single-task
    limit), so the decision rests on the measured size and a larger table
    falls back to a shuffle join.  One with ``unique`` keys is then hashed,
    which spares the other side a sort.
    """
    if df.count() <= limit:
        return F.broadcast(df)
    return df.hint("shuffle_hash") if unique else df
