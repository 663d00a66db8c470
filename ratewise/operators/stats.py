"""Descriptive statistics of the rating matrix.

All operators take the valid ratings (``user_id, item_id, rating, ts``, or
the full valid review rows) and are plain grouped or global aggregates, so
Spark computes partial aggregates per partition before any shuffle and a hot
user or product never has its rows gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.common import merge_one_row
from ratewise.sources.schemas import REVIEW_COLUMNS


def matrix_stats(ratings: DataFrame) -> DataFrame:
    """Ratings, distinct users and products, and density in percent
    (``100 * n / (users * products)``, null when there are no ratings)."""
    s = ratings.agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
    )
    return s.select(
        "n_total", "n_users", "n_items",
        F.try_divide(F.col("n_total") * F.lit(100.0),
                     F.col("n_users").cast("double") * F.col("n_items").cast("double")).alias("density"),
    )


def approx_matrix_stats(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Like ``matrix_stats`` but with HyperLogLog++ distinct counts: one
    pass, fixed memory per partition, deterministic for the same input.
    ``rsd`` is the relative standard deviation of each estimate."""
    s = ratings.agg(
        F.count(F.lit(1)).alias("n_total"),
        F.approx_count_distinct("user_id", rsd).alias("n_users"),
        F.approx_count_distinct("item_id", rsd).alias("n_items"),
    )
    return s.select(
        "n_total", "n_users", "n_items",
        F.try_divide(F.col("n_total") * F.lit(100.0),
                     F.col("n_users").cast("double") * F.col("n_items").cast("double")).alias("density"),
    )


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Number of ratings per star value, ascending."""
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n_ratings")).orderBy("rating")


def user_activity(ratings: DataFrame) -> DataFrame:
    """Number of ratings per user (ids exact)."""
    return ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("nb_ratings"))


def cold_users(ratings: DataFrame, min_ratings: int = 3) -> DataFrame:
    """Users with fewer than ``min_ratings`` ratings."""
    return user_activity(ratings).where(F.col("nb_ratings") < F.lit(min_ratings))


def cold_user_share(ratings: DataFrame, min_ratings: int = 3) -> DataFrame:
    """Number of cold users, all users, and the cold share in percent."""
    s = user_activity(ratings).agg(
        F.count_if(F.col("nb_ratings") < F.lit(min_ratings)).alias("n_cold"),
        F.count(F.lit(1)).alias("n_users"),
    )
    return s.select("n_cold", "n_users",
                    F.try_divide(F.col("n_cold") * F.lit(100.0), F.col("n_users")).alias("pct_cold"))


def explore_summary(ratings: DataFrame, min_ratings: int = 3) -> DataFrame:
    """Matrix size, density, five-star count and cold-start share in one row.

    The per-user aggregate carries the totals and the cold count; products
    are counted in a second aggregate; the two one-row results are merged.
    """
    per_user = ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("rating") == 5.0).alias("n5"))
    users = per_user.agg(
        F.sum("n").cast("long").alias("n_total"),
        F.count(F.lit(1)).alias("n_users"),
        F.sum("n5").cast("long").alias("n_five_star"),
        F.count_if(F.col("n") < F.lit(min_ratings)).alias("n_cold"),
    )
    items = ratings.agg(F.count_distinct("item_id").alias("n_items"))
    s = merge_one_row(users, items)
    return s.select(
        F.coalesce("n_total", F.lit(0)).cast("long").alias("n_total"),
        "n_users", "n_items",
        F.try_divide(F.col("n_total") * F.lit(100.0),
                     F.col("n_users").cast("double") * F.col("n_items").cast("double")).alias("density"),
        F.coalesce("n_five_star", F.lit(0)).cast("long").alias("n_five_star"),
        "n_cold",
        F.try_divide(F.col("n_cold") * F.lit(100.0), F.col("n_users")).alias("pct_cold"),
    )


def duplicate_reviews_report(valid: DataFrame) -> DataFrame:
    """Repeated deliveries and repeated ratings of one product by one user.

    Three chained aggregates and no join: distinct rows with multiplicity,
    then per (user, product) pair, then one global row.  Valid rows always
    have both ids, so the distinct rows split cleanly by pair.
    """
    rows = valid.groupBy(*REVIEW_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    pairs = rows.groupBy("user_id", "item_id").agg(
        F.sum("c").alias("n"), F.count(F.lit(1)).alias("d"),
        F.min("rating").alias("lo"), F.max("rating").alias("hi"),
    )
    s = pairs.agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.sum("d").cast("long").alias("n_distinct_rows"),
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if(F.col("n") > 1).alias("n_repeated_pairs"),
        F.count_if(F.col("lo") != F.col("hi")).alias("n_conflicting_pairs"),
    )
    return s.select(
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_distinct_rows", F.lit(0)).cast("long").alias("n_distinct_rows"),
        "n_pairs", "n_repeated_pairs", "n_conflicting_pairs",
    )


def unlisted_rated_items(ratings: DataFrame, products: DataFrame) -> DataFrame:
    """Rated products with no catalogue row (exact ids), with their rating
    count and latest rating time.  Aggregated first, so the anti join sees
    one row per product."""
    per_item = ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("nb_ratings"), F.max("ts").alias("last_ts"))
    catalogue_ids = products.select("item_id").where(F.col("item_id").isNotNull()).distinct()
    return per_item.join(catalogue_ids, "item_id", "left_anti")
