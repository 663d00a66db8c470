"""Small plan-building helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a join side may have to be broadcast; beyond it the
# join shuffles both sides (with adaptive skew splitting).
BROADCAST_MAX_ROWS = 2_000_000


def merge_one_row(*frames: DataFrame) -> DataFrame:
    """Combine one-row aggregate frames with disjoint columns into one row.

    The frames are stacked with ``unionByName`` (missing columns null) and
    reduced by a global ``max``, which keeps each column's only non-null
    value.  This avoids a cartesian product of the one-row frames.
    """
    columns: list[str] = []
    for f in frames:
        for c in f.columns:
            if c not in columns:
                columns.append(c)
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in columns])


def join_sized(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS, small_rows: int | None = None) -> DataFrame:
    """Join with ``small`` broadcast only when its row count is known to be at
    most ``max_rows``; otherwise a shuffled join (adaptive execution splits
    skewed keys).  Pass ``small_rows`` when the count is already known."""
    n = small.count() if small_rows is None else small_rows
    right = F.broadcast(small) if n <= max_rows else small
    return big.join(right, on, how)
