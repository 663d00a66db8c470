"""Serving queries over a folder's requests, stored records and ratings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ratewise.operators import serving, similar
from ratewise.plans.inputs import Inputs, as_of_column
from ratewise.sources import store as store_ops


def lookup_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return store_ops.lookup_records(inp.table("requests"), inp.table("cache_entries")).select(
        "request_id", "user_id", "hit", "items")


def known_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return serving.known_users(inp.table("requests"), inp.ratings)


def serving_stats(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return serving.serving_stats(inp.ratings, inp.table("cache_entries"), as_of_column(as_of))


def popular_response(spark: SparkSession, tables_dir: str, k: int = 10,
                     as_of: dt.datetime | None = None) -> DataFrame:
    return serving.popular_response(Inputs(spark, tables_dir).table("cache_entries"), as_of_column(as_of), k)


def truncate_lists(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return serving.truncate_lists(Inputs(spark, tables_dir).table("cache_entries"), k)


def ranked_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.ranked_rows(Inputs(spark, tables_dir).table("cache_entries"))


def candidate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    n_items = inp.items.count()
    return serving.candidate_pairs(inp.table("requests"), inp.users, n_items)


def store_expiry_profile(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    return serving.store_expiry_profile(Inputs(spark, tables_dir).table("cache_entries"), as_of_column(as_of))


def also_liked_products(spark: SparkSession, tables_dir: str, k: int = similar.K) -> DataFrame:
    """For each product, the ``k`` products most often liked by the same users."""
    return similar.also_liked(similar.likes(Inputs(spark, tables_dir).ratings), k)
