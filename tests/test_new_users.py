"""Vectors of users who came after training, and the store that takes their lists."""

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.operators import foldin
from ratewise.session import new_path
from ratewise.sources import buckets


def best_of_all_subsets(a, b):
    """Non-negative least squares by trying every set of entries that may differ
    from zero."""
    found = []
    for n in range(len(b) + 1):
        for free in map(list, itertools.combinations(range(len(b)), n)):
            x = np.zeros(len(b))
            x[free] = np.linalg.solve(a[np.ix_(free, free)], b[free])
            if (x >= 0).all():
                found.append((x @ a @ x / 2 - b @ x, x.tolist()))
    return min(found)[1]


def test_least_squares_equal_the_best_of_all_subsets():
    rng = np.random.default_rng(0)
    half = rng.normal(size=(200, 5, 6))
    a, b = half @ half.transpose(0, 2, 1) + 0.01 * np.eye(5), rng.normal(size=(200, 5))
    found = foldin.nonnegative_least_squares(a, b)
    assert np.allclose(found, [best_of_all_subsets(x, y) for x, y in zip(a, b)], atol=1e-9)


def test_folded_users_equal_a_plain_solver(spark):
    """Made-up ratings: most of them by one user, over many partitions."""
    rng = np.random.default_rng(1)
    vectors = rng.random((30, 4)) * 3 - 0.5
    rows = [("hot" if i % 3 else f"u{i % 40}", int(rng.integers(32)), float(rng.integers(1, 6))) for i in range(6000)]
    ratings = spark.createDataFrame([*rows, (None, 1, 3.0), ("none", 99, 3.0), ("u0", 1, None)],
                                    "user_id string, item_idx int, rating double").repartition(13)
    factors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "idx int, vec array<double>")
    found = {r.user_id: r for r in foldin.fold_in(ratings, factors, 0.2).collect()}
    assert found.keys() == {u for u, i, _ in rows if i < 30}
    for user, r in found.items():
        own = [(i, x) for u, i, x in rows if u == user and i < 30]
        v, x = vectors[[i for i, _ in own]], np.array([x for _, x in own])
        assert r.n_ratings == len(own)
        assert np.allclose(r.features, best_of_all_subsets(v.T @ v + 0.2 * len(own) * np.eye(4), v.T @ x), atol=1.1e-4)
    assert foldin.fold_in(ratings.limit(0), factors).count() == 0


def content(folder):
    return {f"{at}/{name}": os.stat(f"{at}/{name}").st_mtime_ns for at, _, names in os.walk(folder.removeprefix("file:"))
            if "/bucket=" in at and "/_" not in at for name in names if name.endswith(".parquet")}


@pytest.fixture
def store(spark):
    path = new_path(spark, "test")
    old = spark.range(500).select(F.concat(F.lit("k"), "id").alias("key"), F.lit("[]").alias("value"),
                                  F.lit(None).cast("timestamp").alias("written_at"), F.lit(None).cast("timestamp").alias("expires_at"))
    buckets.create_store(old, path, 32)
    return path


def new_records(spark):
    return spark.createDataFrame([("k7", "[1]", None), ("new", "[2]", None)], "key string, value string, expires_at timestamp")


def values(spark, path):
    rows = buckets.read_store(spark, path).collect()
    assert len(rows) == len({r.key for r in rows})
    return {r.key: r.value for r in rows}


def test_update_leaves_other_buckets_alone(spark, store):
    before = content(store)
    for _ in range(2):
        assert buckets.update_store(spark, store, new_records(spark), F.lit("2024-01-01")) == 2
        assert values(spark, store) == {f"k{i}": "[]" for i in range(500)} | {"k7": "[1]", "new": "[2]"}
    kept = before.items() & content(store).items()
    assert len(before) - len(kept) <= 2 < len(kept)


@pytest.mark.parametrize("stopped_in,changed", [("_note", False), ("_place", True)])
def test_stopped_update_is_finished_or_without_effect(spark, store, stopped_in, changed):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(buckets, stopped_in, lambda *_: (_ for _ in ()).throw(InterruptedError))
        buckets.update_store(spark, store, new_records(spark), F.lit("2024-01-01"))
    assert values(spark, store).get("new") == ("[2]" if changed else None)
    buckets.update_store(spark, store, new_records(spark), F.lit("2024-01-01"))
    assert values(spark, store) == {f"k{i}": "[]" for i in range(500)} | {"k7": "[1]", "new": "[2]"}
