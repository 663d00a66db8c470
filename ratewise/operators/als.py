"""Explicit-rating, non-negative matrix factorisation (alternating least
squares from Spark MLlib) and factor-table scoring.

A fitted model is kept as two factor tables, ``(idx, features)`` per user
and per product, so prediction, ranking and export are ordinary joins and
block scoring that work the same for any factor source.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.columns import dot
from ratewise.operators.evaluate import rating_errors
from ratewise.operators.scoring import dot_scorer, top_k_lists
from ratewise.session import shared_dir

# The four (rank, regParam) settings compared by the grid search, in order.
GRID = [(10, 0.01), (50, 0.1), (100, 0.1), (50, 0.5)]
MAX_ITER = 10
# After every so many iterations the product factors are stored and the shuffle files
# of the iterations before are deleted.
CHECKPOINT_INTERVAL = 2


def run_name(rank: int, reg_param: float) -> str:
    return f"ALS_r{rank}_reg{reg_param}"


def als_estimator(rank: int, reg_param: float, max_iter: int = MAX_ITER, seed: int = 42,
                  num_blocks: int = 10) -> ALS:
    return ALS(
        rank=rank, regParam=reg_param, maxIter=max_iter, seed=seed,
        userCol="user_idx", itemCol="item_idx", ratingCol="rating",
        nonnegative=True, implicitPrefs=False, coldStartStrategy="drop",
        numUserBlocks=num_blocks, numItemBlocks=num_blocks, checkpointInterval=CHECKPOINT_INTERVAL,
    )


def fit(train: DataFrame, rank: int = 50, reg_param: float = 0.1, max_iter: int = MAX_ITER,
        seed: int = 42, num_blocks: int = 10) -> ALSModel:
    """Fit on ``(user_idx, item_idx, rating)`` training rows.  The starting
    vectors depend on ``num_blocks``, so it never follows the cluster's cores;
    raise it for large tables, and keep it for equal results."""
    shared_dir(train.sparkSession)
    return als_estimator(rank, reg_param, max_iter, seed, num_blocks).fit(
        train.select("user_idx", "item_idx", F.col("rating").cast("float")))


def factor_tables(model: ALSModel) -> DataFrame:
    """``(side, idx, features array<float>)`` for users and products."""
    u = model.userFactors.select(F.lit("user").alias("side"), F.col("id").cast("int").alias("idx"), "features")
    i = model.itemFactors.select(F.lit("item").alias("side"), F.col("id").cast("int").alias("idx"), "features")
    return u.unionByName(i)


def side(factors: DataFrame, which: str) -> DataFrame:
    return factors.where(F.col("side") == which).select("idx", F.col("features").alias("vec"))


def predict(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Dot product of the two factor vectors of each pair; pairs whose user
    or product has no factors are dropped.  Factor frames are ``(idx, vec)``;
    adaptive execution broadcasts the product factors when they measure
    small."""
    u = user_factors.select(F.col("idx").alias("user_idx"), F.col("vec").alias("_u"))
    i = item_factors.select(F.col("idx").alias("item_idx"), F.col("vec").alias("_v"))
    joined = pairs.join(u, "user_idx").join(i, "item_idx")
    return joined.withColumn("prediction", dot("_u", "_v")).drop("_u", "_v")


def recommend(user_factors: DataFrame, item_factors: DataFrame, k: int = 100) -> DataFrame:
    """Top ``k`` products for every user with factors, by dot product
    (ties by product index), already-rated products included:
    ``(user_idx, recommendations array<struct<item_idx:int,rating:float>>)``."""
    return top_k_lists(user_factors, item_factors, k, dot_scorer, score_type="float")


@dataclass
class GridResult:
    results: DataFrame      # one row per setting
    best_model: ALSModel
    best_index: int
    models: list


def grid_search(train: DataFrame, test: DataFrame, grid=GRID, max_iter: int = MAX_ITER, seed: int = 42,
                on_run=None, parallelism: int = 1) -> GridResult:
    """Fit each setting on ``train``, score the ``test`` rows whose user and
    product occur in train, and pick the lowest RMSE (first on a tie).

    Up to ``parallelism`` settings are fitted at once from driver threads
    (each fit is seeded, so the results do not depend on it), each with shuffle files
    of its own on disk; scoring and
    ``on_run(rank, reg_param, model, metrics_row)`` -- for instance logging
    the run and saving the model -- follow in grid order.
    """
    spark = train.sparkSession
    data = train.select("user_idx", "item_idx", F.col("rating").cast("float"))
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(grid)))) as pool:
        models = list(pool.map(lambda cfg: fit(data, cfg[0], cfg[1], max_iter, seed), grid))
    rows = []
    for (rank, reg), model in zip(grid, models):
        f = factor_tables(model)
        pred = predict(test, side(f, "user"), side(f, "item"))
        m = rating_errors(pred).first()
        rows.append((run_name(rank, reg), int(rank), float(reg), m["rmse"], m["mae"], int(m["n_rows"])))
        if on_run is not None:
            on_run(rank, reg, model, m)
    best = min(range(len(rows)), key=lambda j: (float("inf") if rows[j][3] is None else rows[j][3], j))
    out = spark.createDataFrame(
        [r + (j == best,) for j, r in enumerate(rows)],
        "run_name string, rank int, reg_param double, rmse double, mae double, "
        "n_predictions bigint, is_best boolean",
    )
    return GridResult(out, models[best], best, models)
