"""The search of the whole catalogue skips most products and loses none."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.operators import evaluate, indexing, neural, scoring

# The vectors and weights are made up; all are multiples of 1/64, so scores are exact.


def small_head(dim: int) -> neural.Head:
    head = neural.init_head(dim, (4, 3), seed=1)
    return neural.Head([np.round(w * 16) / 8 for w in head.weights], [np.round(b * 16) / 8 for b in head.biases])


class Counting:
    """A scorer that counts the pairs it scores."""

    def __init__(self, scorer):
        self.scorer, self.upper, self.pairs = scorer, scorer.upper, 0

    def __call__(self, u, v):
        self.pairs += len(u) * len(v)
        return self.scorer(u, v)


def search(scorer, u, v, k, blocks):
    best = scoring.BestProducts(scorer, np.arange(len(u), dtype=np.int32), u, k, 16)
    for part in np.array_split(np.arange(len(v), dtype=np.int32), blocks):
        order = part[scoring.cell_order(v[part])]
        best.meet(order, v[order], None)
    return [x for batch in best.lists() for x in batch["items"].to_pylist()]


@pytest.mark.parametrize("scorer", [scoring.dot_scorer, neural.HeadScorer(small_head(3))])
@pytest.mark.parametrize("n_items", [50, 9_000])
def test_lists_equal_a_full_search(scorer, n_items):
    rng = np.random.default_rng(3)
    u, v = rng.integers(-40, 200, (30, 3)) / 64, rng.integers(-40, 200, (n_items, 3)) / 64
    v[rng.integers(0, n_items, n_items // 2)] = v[0]  # many ties
    k = rng.integers(1, 120, 30)
    full = np.argsort(-scorer(u, v), axis=1, kind="stable")
    assert search(scorer, u, v, k, 3) == [full[r, :k[r]].tolist() for r in range(30)]


def test_most_products_are_not_scored():
    rng = np.random.default_rng(4)
    u, v = rng.random((50, 4)), rng.random((100_000, 4))
    scorer = Counting(scoring.dot_scorer)
    search(scorer, u, v, np.full(50, 10), 2)
    assert scorer.pairs < 0.2 * len(u) * len(v)


def test_a_network_scores_few_pairs():
    """What a list must reach is found from few products."""
    rng = np.random.default_rng(5)
    u, v = rng.integers(0, 250, (64, 3)) / 64, rng.integers(0, 250, (200_000, 3)) / 64
    scorer = Counting(neural.HeadScorer(small_head(3)))
    search(scorer, u, v, np.full(64, 10), 1)
    assert scorer.pairs < 0.01 * len(u) * len(v)


def test_ranking_reads_the_lists_once(spark):
    """They may be the result of a search of the whole catalogue."""
    searched = spark.sparkContext.accumulator(0)

    def search_once(batches):
        for batch in batches:
            searched.add(batch.num_rows)
            yield batch

    lists = spark.createDataFrame([(0, [(1,), (2,)]), (1, [(3,)]), (2, []), (2, [(5,)]), (3, [(1,)])],
                                  "user_idx int, recommendations array<struct<item_idx:int>>")
    lists = lists.mapInArrow(search_once, lists.schema)
    test = spark.createDataFrame([(0, 1, 5.0), (0, 1, 4.0), (0, 7, 4.0), (1, 3, 3.0), (2, 5, 5.0), (4, 1, 5.0)],
                                 "user_idx int, item_idx int, rating double")
    found = evaluate.ranking_per_user(lists, test, 2).collect()
    assert sorted(tuple(r) for r in found) == [(0, 1, 0.5, 1 / 3), (2, 1, 0.5, 1.0)]
    assert searched.value == 5


def test_lists_carry_the_ids_of_their_users(spark):
    """So they aren't shuffled to be joined to the users again."""
    def table(n, name):
        return spark.range(n).select(F.col("id").cast("int").alias("idx"), F.concat(F.lit(name), "id").alias("id"),
                                     F.array(F.col("id") / 64.0, F.lit(1.0)).alias("vec"))

    users, items = table(9, "u"), table(20, "p")
    dictionaries = users.drop("vec"), items.drop("vec")
    expected = indexing.decode_lists(scoring.top_k_lists(users.drop("id"), items, 3), *dictionaries)
    found = scoring.top_k_lists(users, items, 3)
    assert found.exceptAll(scoring.top_k_lists(users, items, 3, item_block_rows=7)).count() == 0
    decoded = indexing.decode_lists(found.checkpoint(), *dictionaries)
    assert "Join" not in decoded._jdf.queryExecution().toString()
    assert sorted(decoded.collect()) == sorted(expected.collect()) and decoded.count() == 9


def test_decoding_groups_entries_by_number(spark):
    """Ids are long, so one of a list's entries carries it, even if the list is empty."""
    lists = spark.createDataFrame([(0, [(1, 2.0), (0, 1.0)]), (1, [])],
                                  "user_idx int, recommendations array<struct<item_idx:int,rating:double>>")
    names = spark.createDataFrame([("a", 0), ("b", 1)], "id string, idx int")
    decoded = indexing.decode_lists(lists, names, names)
    grouping = decoded._jdf.queryExecution().optimizedPlan().toString().split("Aggregate [")[1].split("]")[0]
    assert "user_idx" in grouping and "user_id#" not in grouping
    assert sorted((r.user_id, [tuple(e) for e in r["items"]]) for r in decoded.collect()) == [
        ("a", [("b", 2.0), ("a", 1.0)]), ("b", [])]
