"""Products liked by the same users, against counting every pair."""

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from ratewise.operators import similar


def all_pairs(rows, k):
    users, sizes = {}, Counter(i for _, i in rows)
    for user, item in rows:
        users.setdefault(user, []).append(item)
    common = Counter(p for items in users.values() for p in permutations(items, 2))
    scored = {}
    for (a, b), n in common.items():
        scored.setdefault(a, []).append((-n / (sizes[a] + sizes[b] - n), -n, b))
    return sorted((a, rank, b, -n, -s) for a, found in scored.items() for rank, (s, n, b) in enumerate(sorted(found)[:k], 1))


@pytest.fixture(scope="module")
def liked():
    """Made-up likes: one product with a third of them, and a few accounts that like
    nearly everything, so that many pairs have nobody else in common."""
    rng = random.Random(2)
    rows = {(f"u{rng.randrange(400)}", "hot" if rng.random() < 0.33 else f"p{rng.randrange(150)}") for _ in range(700)}
    return sorted(rows | {(f"robot{r}", f"p{i}") for r in range(4) for i in range(150) if rng.random() < 0.8})


@pytest.mark.parametrize("longest,block_rows", [(10_000, 8192), (20, 8192), (2, 37), (1, 50)])
def test_long_lists_give_the_same_result(spark, liked, longest, block_rows):
    df = spark.createDataFrame([*liked, *liked[:50], (None, "p1"), ("u1", None)], "user_id string, item_id string")
    found = similar.also_liked(df, 5, longest, block_rows).collect()
    assert sorted(map(tuple, found)) == all_pairs(liked, 5)


def test_no_common_users(spark):
    df = spark.createDataFrame([("u1", "a"), ("u2", "b")], "user_id string, item_id string")
    assert similar.also_liked(df).count() == similar.also_liked(df, longest_paired=0).count() == similar.also_liked(df.limit(0)).count() == 0


def test_best_columns_break_ties_by_common_users_then_place():
    sizes = np.array([8, 4, 4, 4, 2, 2])
    common = np.array([[4.0, 0, 3, 2, 2, 2]])
    similarity = common[0] / (4 + sizes - common[0])
    order = sorted(range(6), key=lambda i: (-similarity[i], -common[0, i], i))
    for k in range(1, 6):
        assert set(similar.best_columns(common, np.array([4]), sizes, k)[1]) == set(order[:k]) - {1}
