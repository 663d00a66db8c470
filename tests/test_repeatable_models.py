"""Reruns, strict parsing and metric choice."""

import pytest
from pyspark.sql import functions as F

from ratewise.functions.columns import PLAIN_DECIMAL
from ratewise.functions.lists import parse_list
from ratewise.operators import als
from ratewise.session import new_path
from ratewise.streaming.ingest import stored_ratings


@pytest.fixture(scope="module")
def ratings(spark):
    rows = [(u, i, float(1 + (u * i) % 5)) for u in range(40) for i in range(12) if (u + i) % 3]
    return spark.createDataFrame(rows, "user_idx int, item_idx int, rating double")


def test_factors_do_not_depend_on_partitions_of_equal_rows(ratings):
    one, two = (als.factor_tables(als.fit(r, rank=3, max_iter=3)).orderBy("side", "idx").collect()
                for r in (ratings.coalesce(1), ratings.repartition(7, "user_idx")))
    assert all(x.features == pytest.approx(y.features, abs=1e-3) and min(x.features) >= 0 for x, y in zip(one, two))


def test_text_after_a_list_or_price_makes_it_unreadable(spark):
    values = ['[{"asin":"a","score":1}]', "[]", '[{"asin":"a","score":1}] junk', "[1],[2]", '[{"asin":']
    df = spark.createDataFrame([(v,) for v in values], "value string")
    assert [r[0] is not None for r in df.select(parse_list()).collect()] == [True, True, False, False, False]
    prices = spark.createDataFrame([("12.99",), ("12.99\n",)], "p string")
    assert [r[0] for r in prices.select(F.col("p").rlike(PLAIN_DECIMAL)).collect()] == [True, False]


def test_only_a_missing_table_counts_as_no_ratings(spark):
    folder = new_path(spark, "test")
    assert stored_ratings(spark, folder).count() == 0
    spark.createDataFrame([("not a rating",)], "value string").write.text(f"{folder}/ratings")
    with pytest.raises(Exception):
        stored_ratings(spark, folder).count()
