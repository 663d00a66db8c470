"""Statistics, ingestion and feature queries against reference SQL run on
DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from ratewise.plans import explore, features
from ratewise.plans.sql import load
from ratewise.sources.tables import read_input, write_table
from tests.conftest import assert_same, data_dir, duck

QUERIES = {
    "table_counts": explore.table_counts,
    "matrix_stats": explore.matrix_stats,
    "rating_histogram": explore.rating_histogram,
    "user_activity": explore.user_activity,
    "cold_users": explore.cold_users,
    "cold_user_share": explore.cold_user_share,
    "explore_ratings": explore.explore_ratings,
    "duplicate_reviews_report": explore.duplicate_reviews_report,
    "unlisted_rated_items": explore.unlisted_rated_items,
    "review_validation_report": explore.review_validation_report,
    "ingest_reviews": explore.ingest_reviews,
    "ingest_products": explore.ingest_products,
    "merge_products": explore.merge_products,
    "user_dictionary": features.user_dictionary,
    "item_dictionary": features.item_dictionary,
    "encode_ids": features.encode_ids,
    "dictionary_stats": features.dictionary_stats,
    "most_active_users": features.most_active_users,
    "user_profiles": features.user_profiles,
    "item_profiles": features.item_profiles,
    "item_popularity": features.item_popularity,
    "top_popular": features.top_popular,
}

ORDERED = {"rating_histogram", "most_active_users", "top_popular"}


@pytest.mark.parametrize("name", ["matrix_stats", "user_dictionary", "item_profiles", "merge_products",
                                  "duplicate_reviews_report", "review_validation_report"])
def test_query_on_odd_tables(spark, name):
    odd = data_dir("odd")
    got = QUERIES[name](spark, odd)
    expected = duck(odd).sql(load(name)).df()
    assert_same(got, expected)


def test_feature_job_reads_the_reviews_for_two_tables_only(spark, tmp_path, monkeypatch):
    """Its third scan is that of the cutoff."""
    from_reviews = []

    def write(df, path, **options):
        if any("/reviews.parquet" in file for file in df.inputFiles()):
            from_reviews.append(os.path.basename(path))
        return write_table(df, path, **options)

    monkeypatch.setattr(features, "write_table", write)
    features.build_features(spark, data_dir("sf0.001"), str(tmp_path / "features"))
    assert from_reviews == ["stats", "indexed"]


def test_feature_job_without_ratings(spark, tmp_path):
    for name in ("reviews", "products"):
        read_input(spark, data_dir("sf0.001"), name).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    out = str(tmp_path / "features")
    assert features.build_features(spark, str(tmp_path), out).isEmpty()
    assert features.stored_ratings(spark, out, "train").isEmpty()
