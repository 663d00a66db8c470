"""Disk space and the number of jobs stay small as tables grow."""

import pytest
from pyspark.sql import functions as F

from ratewise.operators import als, serving
from ratewise.session import new_path
from ratewise.sources import store
from ratewise.sources.tables import write_table


def test_a_fit_keeps_few_shuffles(spark):
    rows = spark.range(400).select((F.col("id") % 40).cast("int").alias("user_idx"),
                                   (F.col("id") % 23).cast("int").alias("item_idx"), (F.col("id") % 5 + 1.0).alias("rating"))
    tracker = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    before = tracker.shuffleStatuses().size()
    model = als.fit(rows, rank=2, max_iter=10)
    assert tracker.shuffleStatuses().size() - before < 12
    assert model.userFactors.count() == 40


def test_publishing_keeps_no_copy_of_the_records(spark, monkeypatch):
    when = F.timestamp_seconds(F.lit(0))
    records = spark.range(5).select(F.concat(F.lit("k"), "id").alias("key"), F.lit("[]").alias("value"),
                                    when.alias("written_at"), when.alias("expires_at"))
    old = records.withColumn("key", F.concat("key", F.lit("0")))
    monkeypatch.setattr(type(records), "cache", lambda _: pytest.fail("records were copied"))
    path = new_path(spark, "store")
    assert store.publish_to_path(records.unionByName(old.limit(1)), records, when, path) == 5
    assert spark.read.parquet(path).count() == 6


def test_stored_tables_are_compressed_well(spark):
    path = write_table(spark.range(3), new_path(spark, "table"))
    assert all(f.endswith(".zstd.parquet") for f in spark.read.parquet(path).inputFiles())


def test_an_audit_shuffles_counts_not_lists(spark):
    lists = spark.createDataFrame([("a", '[{"asin": "x", "score": 1}, {"asin": "x", "score": 1}, {"asin": "y", "score": 1}]'),
                                   ("b", "[]"), ("c", "[{")], "key string, value string")
    audit = serving.audit_lists(lists, spark.createDataFrame([("x",)], "item_id string"))
    assert "AS n_items" in audit._jdf.queryExecution().optimizedPlan().toString().split("Join LeftOuter", 1)[1]
    assert sorted(tuple(r) for r in audit.collect()) == [
        ("a", True, 3, 1, 1), ("b", True, 0, 0, 0), ("c", False, None, None, None)]
