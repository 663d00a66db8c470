"""Ready-made statistics and ingestion queries over a folder of input
tables (``<tables_dir>/<table>.parquet``).  Each takes ``(spark,
tables_dir)`` plus optional parameters and returns a DataFrame."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ratewise.operators import activity, repair, stats
from ratewise.plans.inputs import Inputs
from ratewise.session import new_path
from ratewise.sources import products as product_source
from ratewise.sources import reviews as review_source
from ratewise.sources.tables import INPUT_TABLES, input_path, read_table, write_table
from ratewise.sources.tables import table_counts as count_tables

log = logging.getLogger(__name__)


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each of the six input tables."""
    inp = Inputs(spark, tables_dir)
    return count_tables({name: inp.table(name) for name in INPUT_TABLES})


def matrix_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.matrix_stats(Inputs(spark, tables_dir).ratings)


def approx_matrix_stats(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    return stats.approx_matrix_stats(Inputs(spark, tables_dir).ratings, rsd)


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.rating_histogram(Inputs(spark, tables_dir).ratings)


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.user_activity(Inputs(spark, tables_dir).ratings)


def cold_users(spark: SparkSession, tables_dir: str, min_ratings: int = 3) -> DataFrame:
    return stats.cold_users(Inputs(spark, tables_dir).ratings, min_ratings)


def cold_user_share(spark: SparkSession, tables_dir: str, min_ratings: int = 3) -> DataFrame:
    return stats.cold_user_share(Inputs(spark, tables_dir).ratings, min_ratings)


def explore_ratings(spark: SparkSession, tables_dir: str, min_ratings: int = 3,
                    out_dir: str | None = None) -> DataFrame:
    """The first-look job: one summary row.  The count per rating value is
    reported as the table ``<out_dir>/rating_histogram`` (a table rather than
    driver output, since the number of distinct values is not bounded)."""
    out_dir = out_dir or new_path(spark, "explore")
    inp = Inputs(spark, tables_dir)
    write_table(stats.rating_histogram(inp.ratings), f"{out_dir}/rating_histogram")
    log.info("rating histogram stored at %s/rating_histogram", out_dir)
    return stats.explore_summary(inp.ratings, min_ratings)


def duplicate_reviews_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.duplicate_reviews_report(Inputs(spark, tables_dir).valid_reviews)


def unlisted_rated_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return stats.unlisted_rated_items(inp.ratings, inp.products)


def active_users_trend(spark: SparkSession, tables_dir: str, days: int = 30, out_path: str | None = None) -> DataFrame:
    """Users and products active in the last ``days`` days, for every day with ratings,
    from the daily summaries stored at ``out_path``."""
    path = out_path or new_path(spark, "daily-summaries")
    write_table(activity.daily_summaries(Inputs(spark, tables_dir).ratings), path)
    return activity.active_trend(read_table(spark, path), days)


def repair_ratings(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """One sound rating per user and product, stored as a table of its own."""
    path = out_path or new_path(spark, "repaired-ratings")
    write_table(repair.repaired_ratings(Inputs(spark, tables_dir).valid_reviews), path)
    return read_table(spark, path)


def review_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_source.validation_report(Inputs(spark, tables_dir).reviews)


def ingest_reviews(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the review feed, quarantine invalid rows and store the valid
    ones as the ratings table; returns the stored ratings."""
    out_dir = out_dir or new_path(spark, "ingest-reviews")
    counts = review_source.ingest_reviews(
        spark, input_path(tables_dir, "reviews"), f"{out_dir}/ratings", f"{out_dir}/quarantine")
    log.info("reviews kept %(kept)s, quarantined %(quarantined)s", counts)
    return read_table(spark, f"{out_dir}/ratings")


def ingest_products(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the catalogue feed with the parsed price and store it."""
    out_dir = out_dir or new_path(spark, "ingest-products")
    return product_source.ingest_products(spark, input_path(tables_dir, "products"), f"{out_dir}/catalogue")


def merge_products(spark: SparkSession, tables_dir: str, store_path: str | None = None,
                   out_dir: str | None = None) -> DataFrame:
    """Merge the catalogue feed into the stored catalogue (empty by
    default); returns the new stored version."""
    out_dir = out_dir or new_path(spark, "catalogue")
    feed = Inputs(spark, tables_dir).products
    return product_source.merge_into_store(spark, feed, store_path, f"{out_dir}/catalogue")

