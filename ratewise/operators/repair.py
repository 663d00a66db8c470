"""One sound rating per user and product, for training.

Feeds repeat rows, misspell ids by case or outer spaces, and give some times in
seconds.  Left as delivered, these count a rating twice, split a user in two, and
move ratings to 1970, where they always fall into the training part.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Times below this many units, a year in milliseconds, were given in seconds.
SECONDS_BELOW = 31_536_000_000


def repaired_id(name: str) -> Column:
    """The id without outer spaces, its letters a to z in upper case."""
    return F.translate(F.trim(F.col(name)), string.ascii_lowercase, string.ascii_uppercase)


def repaired_time(name: str) -> Column:
    """The time in milliseconds."""
    ts = F.col(name)
    return F.when((ts >= 0) & (ts < SECONDS_BELOW), ts * 1000).otherwise(ts)


def repaired_ratings(valid: DataFrame) -> DataFrame:
    """``(user_id, item_id, rating, ts, n_rows)`` from valid reviews: the latest rating
    of every user and product, and how many rows it stands for.

    Of equal times the row received last counts, then the higher rating, so row order
    doesn't matter and a row delivered again changes only ``n_rows``."""
    rows = valid.select(repaired_id("user_id").alias("user_id"), repaired_id("item_id").alias("item_id"),
                        F.struct(repaired_time("ts").alias("ts"), "received_at", "rating").alias("_row"))
    latest = rows.groupBy("user_id", "item_id").agg(F.max("_row").alias("_row"), F.count(F.lit(1)).alias("n_rows"))
    return latest.select("user_id", "item_id", "_row.rating", "_row.ts", "n_rows")
