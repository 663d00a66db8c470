"""Physical-plan checks: no cartesian products or nested-loop joins, no
row-at-a-time Python, and the review scan reads only the columns it needs
with the validity filter pushed to Parquet."""

from __future__ import annotations

import pytest

from ratewise.plans import experiments, explore, features, models, serving

BAD = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")

PLANS = {
    "matrix_stats": explore.matrix_stats,
    "explore_ratings": explore.explore_ratings,
    "duplicate_reviews_report": explore.duplicate_reviews_report,
    "encode_ids": features.encode_ids,
    "item_profiles": features.item_profiles,
    "top_popular": features.top_popular,
    "cold_start_coverage": models.cold_start_coverage,
    "baseline_errors": models.baseline_errors,
    "relevant_items": models.relevant_items,
    "lookup_records": serving.lookup_records,
    "known_users": serving.known_users,
    "serving_stats": serving.serving_stats,
    "popular_response": serving.popular_response,
    "run_leaderboard": experiments.run_leaderboard,
    "compare_models": experiments.compare_models,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(PLANS))
def test_plan_has_no_cartesian_or_row_python(spark, sf0001, name):
    plan = _plan(PLANS[name](spark, sf0001))
    assert not [w for w in BAD if w in plan], plan


def test_review_scan_is_pruned_and_filtered(spark, sf0001, capsys):
    explore.matrix_stats(spark, sf0001).explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<user_id:string,item_id:string,rating:double,ts:bigint>" in plan
    for pushed in ("IsNotNull(user_id)", "GreaterThanOrEqual(rating,1.0)", "LessThanOrEqual(rating,5.0)"):
        assert pushed in plan
