"""Active users from daily summaries, and repaired ratings."""

import pytest
from pyspark.sql import functions as F

from ratewise.operators import activity, repair
from ratewise.plans import explore
from ratewise.plans.inputs import Inputs
from ratewise.plans.sql import load
from tests.conftest import assert_same, data_dir, duck

EXACT_TREND = """{valid},
days AS (SELECT DISTINCT ts - ((ts % 86400000) + 86400000) % 86400000 AS day_ts FROM valid)
SELECT day_ts, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items
FROM days JOIN valid ON ts >= day_ts - 29::BIGINT * 86400000 AND ts < day_ts + 86400000 GROUP BY day_ts"""


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_trend_is_close_to_exact_counts(spark, scale):
    want = duck(data_dir(scale)).sql(EXACT_TREND.replace("{valid}", load("valid_reviews"))).df().set_index("day_ts")
    found = explore.active_users_trend(spark, data_dir(scale)).toPandas().set_index("day_ts")
    assert len(found) == len(want) and (found.n_ratings == want.n_ratings.reindex(found.index)).all()
    for name in ("n_users", "n_items"):
        exact = want[name].reindex(found.index)
        assert ((found[name] - exact).abs() <= 0.05 * exact).all()


def test_summaries_grow_by_late_ratings(spark):
    """Made-up ratings, some before 1970; the second delivery repeats the first."""
    rows = [(f"u{i % 70}", f"p{i % 9}", (i % 50 - 3) * activity.DAY_MS + i - 100) for i in range(400)]
    ratings = spark.createDataFrame(rows, "user_id string, item_id string, ts long")
    once = activity.daily_summaries(ratings)
    days = {ts // activity.DAY_MS for _, _, ts in rows}
    assert {r.day for r in once.collect()} == days
    twice = activity.add_summaries(once, once)
    a, b = ({r.day_ts: r for r in activity.active_trend(x).collect()} for x in (once, twice))
    assert a.keys() == b.keys() and all((2 * a[d].n_ratings, *a[d][2:]) == tuple(b[d])[1:] for d in a)
    inside = [r for r in rows if 5 <= r[2] // activity.DAY_MS <= 20]
    assert tuple(activity.active_in_range(once, 5, 20).first()) == (
        len(inside), len({r[0] for r in inside}), len({r[1] for r in inside}))
    assert tuple(activity.active_in_range(once, 900, 901).first()) == (0, 0, 0)
    assert activity.active_trend(activity.daily_summaries(ratings.limit(0))).isEmpty()


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_repaired_ratings_equal_reference_sql(spark, scale):
    assert_same(explore.repair_ratings(spark, data_dir(scale)), duck(data_dir(scale)).sql(load("repair_ratings")).df())


def test_a_row_delivered_again_changes_only_its_count(spark):
    valid = Inputs(spark, data_dir("odd")).valid_reviews
    once = repair.repaired_ratings(valid)
    twice = repair.repaired_ratings(valid.unionByName(valid))
    assert sorted(twice.withColumn("n_rows", F.expr("n_rows div 2")).collect()) == sorted(once.collect())
    assert once.agg(F.sum("n_rows")).first()[0] == valid.count()
