"""Restarts inside a stage, answers from a finished refresh, JSON Lines feeds and
stored stream tables."""

import json

import pytest
from pyspark.sql import functions as F

from ratewise.operators import evaluate
from ratewise.operators.serving import audit_lists
from ratewise.plans import models
from ratewise.plans import experiments as experiment_plans
from ratewise.plans.features import stored_ratings
from ratewise.plans.inputs import Inputs
from ratewise.session import new_path
from ratewise.sources import reviews
from ratewise.streaming import aggregates
from tests.conftest import data_dir


def test_logged_baseline_has_its_errors(spark):
    rows = {r.metric: r.value for r in experiment_plans.log_runs(spark, data_dir("sf0.001")).collect()}
    assert rows.keys() == {"rmse", "mae", "n_predictions"} and 0 < rows["mae"] <= rows["rmse"]


def test_grid_search_has_one_best_setting(spark):
    rows = models.als_grid_search(spark, data_dir("sf0.001")).collect()
    best = [r for r in rows if r.is_best]
    assert len(rows) == 4 and len(best) == 1 and best[0].rmse == min(r.rmse for r in rows)


def test_lines_that_are_not_one_object_are_quarantined(spark):
    # Made-up review lines, three of them deliberately damaged.
    good = {"user_id": " u\n1", "parent_asin": "p", "asin": "v", "rating": 5.0, "timestamp": 7, "text": "",
            "images": [], "received_at": "2023-01-02T03:04:05.000006Z"}
    lines = [json.dumps(good), json.dumps(good), json.dumps(good)[:-1], json.dumps(good) + " more",
             json.dumps(good | {"timestamp": "late"}), json.dumps(good | {"rating": 9.0}), ""]
    folder = new_path(spark, "test")
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(f"{folder}/feed")
    counts = reviews.ingest_review_lines(spark, f"{folder}/feed", f"{folder}/ratings", f"{folder}/quarantine")
    assert counts == {"kept": 2, "quarantined": 5}
    kept = spark.read.parquet(f"{folder}/ratings").first()
    assert (kept.user_id, kept.text, kept.title, kept.images, kept.received_at.microsecond) == (" u\n1", "", None, [], 6)
    rejected = {(r.value, r.reason) for r in spark.read.parquet(f"{folder}/quarantine").collect()}
    assert rejected == {(x, "broken") for x in (lines[2], lines[3], lines[4], "")} | {(lines[5], "rating_out_of_range")}


def test_audit_of_odd_lists(spark):
    values = ['[{"asin":"a","score":1},{"asin":"a","score":1},{"asin":"x","score":1}]', "[]", '[{"asin":"a"', None]
    store = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "key string, value string")
    products = spark.createDataFrame([("a",), ("a",)], "item_id string")
    got = {r.key: tuple(r)[1:] for r in audit_lists(store, products).collect()}
    assert got == {"0": (True, 3, 1, 1), "1": (True, 0, 0, 0), "2": (False, None, None, None),
                   "3": (False, None, None, None)}


@pytest.mark.parametrize("merge_every", [1, 3])
def test_stored_profiles_keep_few_versions(spark, merge_every):
    feed, out = new_path(spark, "test"), new_path(spark, "test")
    source = Inputs(spark, data_dir("sf0.001")).reviews.limit(200).checkpoint()
    for n in range(5):
        source.where(F.pmod(F.hash("item_id"), F.lit(5)) == n).coalesce(1).write.mode("append").parquet(feed)
        aggregates.run_user_profiles(spark, feed, out, merge_every=merge_every)
    got = aggregates.current_table(spark, out, "user_id", aggregates.PROFILE_COLUMNS)
    valid = reviews.valid_reviews(source)
    assert got.agg(F.sum("total_ratings")).first()[0] == valid.count()
    assert got.count() == valid.select("user_id").distinct().count()
    parts = spark.read.parquet(f"{out}/table").select("part").distinct().count()
    assert parts <= merge_every + 2
    if merge_every == 1:
        newest = spark.read.parquet(f"{out}/table/part=merged-0")
        assert newest.count() == got.count()
