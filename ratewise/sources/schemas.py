"""Declared schemas of the input feeds.

Feeds are read with these schemas rather than inferred ones, so a drifting
file cannot silently change a column type downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

REVIEWS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("variant_id", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("helpful_vote", T.LongType()),
        T.StructField("verified_purchase", T.BooleanType()),
        T.StructField("images", T.ArrayType(T.StringType())),
        T.StructField("received_at", T.TimestampType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("main_category", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("store", T.StringType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("categories", T.ArrayType(T.StringType())),
        T.StructField("details", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("top_k", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("channel", T.StringType()),
    ]
)

CACHE_ENTRIES = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("expires_at", T.TimestampType()),
    ]
)

RUNS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("run_name", T.StringType()),
        T.StructField("params", T.MapType(T.StringType(), T.StringType())),
        T.StructField("status", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
    ]
)

RUN_METRICS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("step", T.LongType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

BY_NAME = {
    "reviews": REVIEWS,
    "products": PRODUCTS,
    "requests": REQUESTS,
    "cache_entries": CACHE_ENTRIES,
    "runs": RUNS,
    "run_metrics": RUN_METRICS,
}

REVIEW_COLUMNS = [f.name for f in REVIEWS.fields]
PRODUCT_COLUMNS = [f.name for f in PRODUCTS.fields]
