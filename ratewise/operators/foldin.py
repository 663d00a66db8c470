"""Factor vectors for users who came after the last training.

With the product vectors fixed, a user's vector is the answer to a small least
squares problem with non-negative entries, the same one that the factorisation
solves for its own users.  A user's ratings enter only through sums of outer
products, and any number of ratings can be replaced by one more row than the
vector is long that have the same sums (the triangular factor of their matrix).
Every task shortens its users in that way before the shuffle, so a user with a
large share of all ratings is no burden to anyone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators import als
from ratewise.operators.common import join_sized
from ratewise.operators.indexing import dense_rank_ids
from ratewise.session import ship_package

REG_PARAM = 0.1
# Smaller entries are given as zero.
LEAST_ENTRY = 1e-4
# Users that a task shortens before it passes them on.
HELD_USERS = 1024
SOLVED_AT_ONCE = 1024

_ROWS = "user_id string, n long, row array<double>"


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each positive definite ``a[i]``, the ``x >= 0`` with the least
    ``x'ax / 2 - b'x``.

    Entries are either free or zero.  Those on the wrong side change places, all
    at once as long as that leaves fewer wrong ones, else only the last, which
    comes to an end (block principal pivoting)."""
    free = np.zeros(b.shape, dtype=bool)
    fewest, tries = np.full(len(b), b.shape[1] + 1), np.full(len(b), 3)
    slack = 1e-12 * np.abs(b).max(axis=1, initial=0)[:, None]
    while True:
        system = np.where(free[:, :, None] & free[:, None, :], a, 0) + np.eye(b.shape[1]) * ~free[:, :, None]
        x = np.linalg.solve(system, np.where(free, b, 0)[:, :, None])[:, :, 0]
        slope = (a @ x[:, :, None])[:, :, 0] - b
        wrong = np.where(free, x < 0, slope < -slack)
        count = wrong.sum(axis=1)
        if not count.any():
            return x
        better = count < fewest
        fewest, tries = np.where(better, count, fewest), np.where(better, 3, tries - 1)
        last = wrong & (np.cumsum(wrong, axis=1) == count[:, None])
        free ^= np.where(tries[:, None] < 0, last, wrong)


def _users(batch: pa.RecordBatch) -> Iterator[tuple[str, int, np.ndarray]]:
    """``(user, ratings, matrix)`` for every run of rows with the same user."""
    matrix = batch["row"].flatten().to_numpy().reshape(batch.num_rows, -1)
    counts = batch["n"].to_numpy()
    runs, start = pc.run_end_encode(batch["user_id"]), 0
    for user, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
        yield user, int(counts[start:end].sum()), matrix[start:end]
        start = end


def _shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace many rows of a user by few with the same sums of products."""
    def rows(users):
        out = [(user, n if i == 0 else 0, row) for user, (n, matrix) in users for i, row in enumerate(matrix.tolist())]
        columns = zip(*out) if out else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            columns, (pa.string(), pa.int64(), pa.list_(pa.float64())))], names=["user_id", "n", "row"])

    held: dict[str, tuple[int, np.ndarray]] = {}
    for batch in batches:
        few = []
        for user, n, matrix in _users(batch.take(pc.sort_indices(batch["user_id"]))):
            if user in held:
                n, matrix = n + held[user][0], np.concatenate([held[user][1], matrix])
            if len(matrix) > matrix.shape[1]:
                held[user] = n, np.linalg.qr(matrix, mode="r")
            elif user in held:
                held[user] = n, matrix
            else:
                few.append((user, (n, matrix)))
        yield rows(few)
        if len(held) > HELD_USERS:
            yield rows(held.items())
            held = {}
    yield rows(held.items())


def _solver(reg_param: float):
    def solved(users: list[tuple[str, int, np.ndarray]]) -> pa.RecordBatch:
        sums, counts = np.array([s for _, _, s in users]), np.array([n for _, n, _ in users])
        weight = reg_param * counts[:, None, None] * np.eye(sums.shape[1] - 1)
        found = nonnegative_least_squares(sums[:, :-1, :-1] + weight, sums[:, :-1, -1])
        found[found < LEAST_ENTRY] = 0
        return pa.RecordBatch.from_arrays([pa.array([u for u, _, _ in users]), pa.array(counts), pa.array(found.tolist())],
                                          names=["user_id", "n_ratings", "features"])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by user, who may go on in the next batch."""
        users: list[tuple[str, int, np.ndarray]] = []
        for batch in batches:
            for user, n, matrix in _users(batch):
                sums = matrix.T @ matrix
                if users and users[-1][0] == user:
                    n, sums = n + users[-1][1], sums + users[-1][2]
                    users.pop()
                elif len(users) >= SOLVED_AT_ONCE:
                    yield solved(users)
                    users = []
                users.append((user, n, sums))
        if users:
            yield solved(users)

    return solve


def new_user_ratings(train: DataFrame, later: DataFrame) -> DataFrame:
    """The ``later`` ratings of users without a rating in ``train``."""
    return later.join(train.select("user_id").distinct(), "user_id", "left_anti")


def fold_in(ratings: DataFrame, item_factors: DataFrame, reg_param: float = REG_PARAM) -> DataFrame:
    """``(user_id, n_ratings, features)`` for every user of ``ratings(user_id,
    item_idx, rating)`` who rated a product in ``item_factors(idx, vec)``.

    ``features`` is the vector without negative entries that minimises the squared
    error over the user's ratings plus ``reg_param`` times their number times its
    squared length.  ``n_ratings`` counts the ratings used: those of products
    without a vector, without a user and without a value are left out, and repeated
    ones count each time.  ``reg_param`` must be above zero."""
    if reg_param <= 0:
        raise ValueError("reg_param must be above zero")
    ship_package(ratings.sparkSession)
    factors = item_factors.select(F.col("idx").alias("item_idx"), F.col("vec").cast("array<double>").alias("_vec"))
    known = join_sized(ratings.where("user_id is not null and rating is not null").select("user_id", "item_idx", "rating"),
                       factors, "item_idx")
    rows = known.select("user_id", F.lit(1).cast("long").alias("n"), F.concat("_vec", F.array(F.col("rating").cast("double"))).alias("row"))
    return (rows.mapInArrow(_shorten, _ROWS).repartition("user_id").sortWithinPartitions("user_id")
            .mapInArrow(_solver(reg_param), "user_id string, n_ratings long, features array<double>"))


def recommend_folded(folded: DataFrame, item_factors: DataFrame, k: int = 100) -> tuple[DataFrame, DataFrame]:
    """The ``k`` best products of every folded-in user, and the dictionary that
    numbers these users from 0, as ``export.user_records`` takes them."""
    users = dense_rank_ids(folded.select(F.col("user_id").alias("id"), F.col("n_ratings").alias("n")))
    vectors = folded.join(users.select(F.col("id").alias("user_id"), "idx"), "user_id").select(
        "idx", F.col("user_id").alias("id"), F.col("features").alias("vec"))
    return als.recommend(vectors, item_factors, k), users
