"""Serving, store, experiment-analytics, ground-truth and streaming queries
against reference SQL run on DuckDB over the same tables."""

from __future__ import annotations

import json

import pytest

from ratewise.plans import experiments, features, models, serving
from ratewise.plans.sql import load
from ratewise.streaming import jobs as stream_jobs
from tests.conftest import assert_same, data_dir, duck

QUERIES = {
    "run_leaderboard": experiments.run_leaderboard,
    "best_run": experiments.best_run,
    "learning_curve": experiments.learning_curve,
    "compare_models": experiments.compare_models,
    "experiment_overview": experiments.experiment_overview,
    "lookup_records": serving.lookup_records,
    "known_users": serving.known_users,
    "serving_stats": serving.serving_stats,
    "popular_response": serving.popular_response,
    "truncate_lists": serving.truncate_lists,
    "ranked_rows": serving.ranked_rows,
    "candidate_pairs": serving.candidate_pairs,
    "also_liked_products": serving.also_liked_products,
    "relevant_items": models.relevant_items,
    "cold_start_coverage": models.cold_start_coverage,
    "baseline_errors": models.baseline_errors,
    "item_cold_start_coverage": models.item_cold_start_coverage,
    "store_expiry_profile": serving.store_expiry_profile,
    "stream_user_profiles": stream_jobs.stream_user_profiles,
    "stream_item_popularity": stream_jobs.stream_item_popularity,
    "ingest_reviews_stream": stream_jobs.ingest_reviews_stream,
}


@pytest.mark.parametrize("name", ["run_leaderboard", "best_run", "experiment_overview", "lookup_records",
                                  "truncate_lists", "ranked_rows", "known_users", "stream_user_profiles", "also_liked_products"])
def test_query_on_odd_tables(spark, name):
    odd = data_dir("odd")
    assert_same(QUERIES[name](spark, odd), duck(odd).sql(load(name)).df())
