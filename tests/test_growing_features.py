"""Features from stored measures and new reviews, against features of all reviews."""

import pytest
from pyspark.sql import functions as F

from ratewise.operators import growing
from ratewise.plans import features
from ratewise.plans.sql import load
from ratewise.session import new_path
from tests.conftest import assert_same, data_dir, duck


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_update_equals_reference_sql(spark, scale):
    folder = new_path(spark, "test")
    assert_same(features.update_features(spark, data_dir(scale), out_dir=folder), duck(data_dir(scale)).sql(load("update_features")).df())
    if scale == "odd":
        found = spark.read.parquet(f"{folder}/second/popularity").select("item_id", "nb_ratings", "score").distinct()
        want = duck(data_dir(scale)).sql(load("item_popularity")).df()[["item_id", "nb_ratings", "score"]].drop_duplicates()
        assert_same(found, want)


def test_indexes_stay_and_repeats_add_nothing(spark):
    """Made-up ratings in three deliveries."""
    rows = [(f"u{i * i % 23}", f"p{i % 11}", float(i % 5 + 1), i) for i in range(90)]
    parts = [spark.createDataFrame(rows[a:b], "user_id string, item_id string, rating double, ts long") for a, b in ((0, 9), (9, 40), (40, 90))]
    last, seen = None, {}
    for part in parts:
        version = growing.next_version(last, part).checkpoint()
        again = growing.next_version(last, part)
        assert sorted(again.collect()) == sorted(version.collect())
        found = {(r.side, r.id): r.idx for r in version.collect()}
        assert seen.items() <= found.items()
        for side in ("user", "item"):
            own = sorted(i for (s, _), i in found.items() if s == side)
            assert own == list(range(len(own)))
        last, seen = version, found
    assert sorted(growing.next_version(last, parts[0].limit(0)).collect()) == sorted(last.collect())
    whole = parts[0].union(parts[1]).union(parts[2]).groupBy("user_id").agg(F.stddev_samp("rating").alias("s"), F.count("*").alias("n"))
    spread = {r.id: r.std_rating for r in growing.profiles(last).where("side = 'user'").collect()}
    assert all(abs(spread[r.user_id] - (r.s or 0)) < 1e-12 for r in whole.collect())
