"""Streaming queries over a folder of input tables: each starts (or
restarts) its stream from a checkpoint below ``out_dir``, processes what has
arrived, and returns the stored result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.plans.inputs import Inputs
from ratewise.session import new_path
from ratewise.sources.tables import input_path
from ratewise.streaming import aggregates, ingest


def ingest_reviews_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    out_dir = out_dir or new_path(spark, "review-stream")
    ingest.run_ingest(spark, input_path(tables_dir, "reviews"), out_dir, max_files_per_trigger)
    return ingest.stored_ratings(spark, out_dir)


def stream_user_profiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    out_dir = out_dir or new_path(spark, "profile-stream")
    aggregates.run_user_profiles(spark, input_path(tables_dir, "reviews"), out_dir, max_files_per_trigger)
    return aggregates.current_table(spark, out_dir, "user_id", aggregates.PROFILE_COLUMNS)


def stream_item_popularity(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    out_dir = out_dir or new_path(spark, "popularity-stream")
    products = Inputs(spark, tables_dir).products
    aggregates.run_item_popularity(spark, input_path(tables_dir, "reviews"), products, out_dir,
                                   max_files_per_trigger)
    return aggregates.current_table(spark, out_dir, "item_id", aggregates.POPULARITY_COLUMNS)
