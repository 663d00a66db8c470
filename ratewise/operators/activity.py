"""Active users and products over time, from one stored summary a day.

A summary holds a day's number of ratings and a sketch each of the user and product
ids in it.  Sketches merge without counting an id twice, so any range of days is
answered from the summaries, and late reviews are added without reading old ones.
Their size depends on the number of days, not on that of reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAY_MS = 86_400_000
# 2**14 registers a sketch: 0.8% standard error, 16 KB at most.
SKETCH_BITS = 14

_MEASURES = ["n_ratings", "users", "items"]


def daily_summaries(ratings: DataFrame) -> DataFrame:
    """``(day, n_ratings, users, items)`` for every day with ratings; ``day`` counts
    UTC days from 1970-01-01 on, and the last two columns are sketches of ids."""
    day = F.expr(f"ts div {DAY_MS}") - F.when(F.col("ts") % DAY_MS < 0, 1).otherwise(0)
    return ratings.groupBy(day.cast("long").alias("day")).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
        F.hll_sketch_agg("item_id", SKETCH_BITS).alias("items"))


def _merged(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("day").agg(
        F.sum("n_ratings").alias("n_ratings"), F.hll_union_agg("users").alias("users"),
        F.hll_union_agg("items").alias("items"))


def add_summaries(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored summaries with those of newly arrived ratings, whatever their days."""
    return _merged(stored.unionByName(new))


def active_in_range(summaries: DataFrame, first_day: int, last_day: int) -> DataFrame:
    """One row: ratings, and about how many users and products, from ``first_day`` to
    ``last_day``, both included; zeros when no day has a rating."""
    found = summaries.where(F.col("day").between(first_day, last_day)).agg(
        F.sum("n_ratings").alias("n_ratings"), F.hll_union_agg("users").alias("users"),
        F.hll_union_agg("items").alias("items"))
    return found.select(F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"), *_estimates())


def active_trend(summaries: DataFrame, days: int = 30) -> DataFrame:
    """For every summarised day, the ratings, and about how many users and products,
    of the ``days`` days that end with it."""
    spread = summaries.select(F.explode(F.sequence(F.col("day"), F.col("day") + (days - 1))).alias("day"), *_MEASURES)
    # Days without a rating of their own get no row.
    wanted = spread.join(summaries.select("day"), "day", "left_semi")
    return _merged(wanted).select((F.col("day") * DAY_MS).alias("day_ts"), "n_ratings", *_estimates())


def _estimates() -> list:
    return [F.coalesce(F.hll_sketch_estimate(name), F.lit(0)).cast("long").alias(f"n_{name}") for name in ("users", "items")]
