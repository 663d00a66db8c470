"""The neural rating model: one vector per user and per product, and a small
dense network (the head) over ``[u, v, u.v]``.

The default network is dense 128, ReLU, dropout 0.3, dense 64, ReLU, dropout
0.2, dense 1, with no clamp on the output.  Vectors live in Spark tables
``(idx, vec)``; the head has about 25 thousand weights and is the only part
of the model that is shipped whole to the tasks.

Scoring runs in Arrow-batched NumPy on the executors.  For whole-catalogue
scoring the first layer is split into a user term, a product term and a
dot-product term, so the two vector terms are computed once per vector
instead of once per pair.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.columns import dot
from ratewise.operators.scoring import top_k_lists
from ratewise.session import ship_package

HIDDEN = (128, 64)
DROPOUT = (0.3, 0.2)
HEAD_SCHEMA = "layer int, weight array<array<double>>, bias array<double>"


@dataclass
class Head:
    """Dense layers; ``weights[l][r, c]`` connects input ``c`` to output
    ``r`` of layer ``l``.  ReLU follows every layer but the last."""

    weights: list[np.ndarray]
    biases: list[np.ndarray]
    dropout: tuple = field(default=DROPOUT)

    @property
    def dim(self) -> int:
        return (self.weights[0].shape[1] - 1) // 2

    def forward(self, x: np.ndarray) -> np.ndarray:
        h = x
        last = len(self.weights) - 1
        for layer, (w, b) in enumerate(zip(self.weights, self.biases)):
            h = h @ w.T + b
            if layer < last:
                h = np.maximum(h, 0.0)
        return h[:, 0]

    def n_weights(self) -> int:
        return int(sum(w.size + b.size for w, b in zip(self.weights, self.biases)))


def init_head(dim: int = 64, hidden=HIDDEN, seed: int = 42) -> Head:
    """Dense layers drawn uniformly in +-1/sqrt(fan_in), seeded."""
    rng = np.random.default_rng(seed)
    sizes = [2 * dim + 1, *hidden, 1]
    ws, bs = [], []
    for fan_in, fan_out in zip(sizes[:-1], sizes[1:]):
        bound = 1.0 / np.sqrt(fan_in)
        ws.append(rng.uniform(-bound, bound, size=(fan_out, fan_in)))
        bs.append(rng.uniform(-bound, bound, size=fan_out))
    return Head(ws, bs)


def pair_features_np(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """``[u, v, u.v]`` for aligned rows of user and product vectors."""
    return np.concatenate([u, v, np.einsum("ij,ij->i", u, v)[:, None]], axis=1)


class HeadScorer:
    """Block scorer for ``ratewise.operators.scoring``: scores of every user
    row against every product row, with the first layer decomposed.  The
    hidden activations are built for slices of users so that about
    ``max_cells`` values are held at once, few enough for a core's cache."""

    def __init__(self, head: Head, max_cells: int = 100_000):
        self.head = head
        self.max_cells = max_cells

    def _slices(self, n: int, width: int):
        step = max(1, self.max_cells // max(1, width * self.head.weights[0].shape[0]))
        return [slice(s, s + step) for s in range(0, n, step)]

    def __call__(self, u: np.ndarray, v: np.ndarray) -> np.ndarray:
        w0, b0 = self.head.weights[0], self.head.biases[0]
        d = u.shape[1]
        a = w0[:, :d] @ u.T + b0[:, None]        # user term, h x n_u
        c = w0[:, d:2 * d] @ v.T                 # product term, h x n_i
        wd = w0[:, 2 * d][:, None, None]         # dot-product weights, h
        out = np.empty((len(u), len(v)))
        for some in self._slices(len(u), len(v)):
            h = wd * (u[some] @ v.T)
            h += a[:, some, None]
            h += c[:, None, :]
            h = h.reshape(len(w0), -1)
            for w, b in zip(self.head.weights[1:], self.head.biases[1:]):
                h = w @ np.maximum(h, 0.0, out=h)
                h += b[:, None]
            out[some] = h[0].reshape(-1, len(v))
        return out

    def upper(self, u: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Bounds go through the network layer by layer, as a middle and a spread to both
        sides.  For one user, the first layer is linear in the product vector, dot product
        included."""
        w0, b0 = self.head.weights[0], self.head.biases[0]
        d = u.shape[1]
        a = w0[:, :d] @ u.T + b0[:, None]
        centre, reach = (high + low).T / 2, (high - low).T / 2
        out = np.empty((len(u), len(low)))
        for some in self._slices(len(u), max(d, len(low))):
            slope = (w0[:, None, d:2 * d] + w0[:, 2 * d][:, None, None] * u[some]).reshape(-1, d)
            middle = slope @ centre
            middle += a[:, some].reshape(-1, 1)
            spread = np.abs(slope, out=slope) @ reach
            middle, spread = middle.reshape(len(w0), -1), spread.reshape(len(w0), -1)
            for w, b in zip(self.head.weights[1:], self.head.biases[1:]):
                most = middle + spread
                least = np.subtract(middle, spread, out=middle)
                np.maximum(most, 0, out=most)
                np.maximum(least, 0, out=least)
                middle = w / 2 @ np.add(most, least, out=spread)
                middle += b[:, None]
                spread = np.abs(w) / 2 @ np.subtract(most, least, out=most)
            out[some] = (middle + spread)[0].reshape(-1, len(low))
        return out


# ---------------------------------------------------------------- tables


def head_to_frame(spark: SparkSession, head: Head) -> DataFrame:
    rows = [(i, w.tolist(), b.tolist()) for i, (w, b) in enumerate(zip(head.weights, head.biases))]
    return spark.createDataFrame(rows, HEAD_SCHEMA)


def head_from_frame(frame: DataFrame) -> Head:
    """Read a head table (a few rows of at most ~25 thousand weights)."""
    rows = sorted(frame.collect(), key=lambda r: r["layer"])
    return Head([np.array(r["weight"], dtype=np.float64) for r in rows],
                [np.array(r["bias"], dtype=np.float64) for r in rows])


def save_model(spark: SparkSession, vectors: DataFrame, head: Head, path: str) -> str:
    """Store the vectors ``(side, idx, vec)`` and the head as two tables."""
    vectors.select("side", "idx", "vec").write.mode("overwrite").parquet(f"{path}/vectors")
    head_to_frame(spark, head).write.mode("overwrite").parquet(f"{path}/head")
    return path


def load_model(spark: SparkSession, path: str) -> tuple[DataFrame, Head]:
    return spark.read.parquet(f"{path}/vectors"), head_from_frame(spark.read.parquet(f"{path}/head"))


def vectors_of(vectors: DataFrame, which: str) -> DataFrame:
    return vectors.where(F.col("side") == which).select("idx", "vec")


# ---------------------------------------------------------------- init


def _uniform(seed: int, side: str, idx: F.Column, j: F.Column, stream: int) -> F.Column:
    """A uniform number in (0, 1) from a 64-bit hash of its coordinates."""
    h = F.xxhash64(F.lit(seed), F.lit(side), idx, j, F.lit(stream))
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(float(2 ** 53))


def init_vectors(dictionary: DataFrame, side: str, dim: int = 64, seed: int = 42) -> DataFrame:
    """Standard normal starting vectors ``(side, idx, vec array<float>)`` for
    every dictionary entry, by Box-Muller over hashed uniforms: the values
    depend only on (seed, side, idx, position), never on partitioning."""
    idx = F.col("idx")

    def normal(j):
        u1 = _uniform(seed, side, idx, j, 0)
        u2 = _uniform(seed, side, idx, j, 1)
        return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * np.pi) * u2)

    return dictionary.select(
        F.lit(side).alias("side"), idx.cast("int").alias("idx"),
        F.transform(F.sequence(F.lit(0), F.lit(dim - 1)), normal).cast("array<float>").alias("vec"))


# ---------------------------------------------------------------- scoring


def attach_vectors(pairs: DataFrame, user_vecs: DataFrame, item_vecs: DataFrame,
                   how: str = "inner") -> DataFrame:
    """Add ``u`` and ``v``, the vectors of each pair's user and product.
    Adaptive execution turns the product join into a broadcast at run time
    when the measured product side is small."""
    u = user_vecs.select(F.col("idx").alias("user_idx"), F.col("vec").alias("u"))
    v = item_vecs.select(F.col("idx").alias("item_idx"), F.col("vec").alias("v"))
    return pairs.join(u, "user_idx", how).join(v, "item_idx", how)


def pair_features(with_vectors: DataFrame) -> DataFrame:
    """``features = u ++ v ++ [u.v]``, in double."""
    return with_vectors.withColumn(
        "features",
        F.concat(F.col("u").cast("array<double>"), F.col("v").cast("array<double>"),
                 F.array(dot("u", "v"))))


def head_udf(head: Head):
    """A vectorised (Arrow) UDF scoring ``(u, v)`` array columns."""

    @F.pandas_udf("double")
    def score(u: pd.Series, v: pd.Series) -> pd.Series:
        if len(u) == 0:
            return pd.Series([], dtype="float64")
        U = np.stack(u.to_numpy()).astype(np.float64)
        V = np.stack(v.to_numpy()).astype(np.float64)
        return pd.Series(head.forward(pair_features_np(U, V)))

    return score


def predict(pairs: DataFrame, user_vecs: DataFrame, item_vecs: DataFrame, head: Head) -> DataFrame:
    """Score ``(user_idx, item_idx, ...)`` pairs with dropout off; pairs
    whose user or product has no vector are dropped."""
    ship_package(pairs.sparkSession)
    joined = attach_vectors(pairs, user_vecs, item_vecs)
    return joined.withColumn("prediction", head_udf(head)("u", "v")).drop("u", "v")


def recommend(user_vecs: DataFrame, item_vecs: DataFrame, head: Head, k: int = 10) -> DataFrame:
    """Top ``k`` products by network score over the whole catalogue for
    every user in ``user_vecs``: ``(user_idx, recommendations)``."""
    return top_k_lists(user_vecs, item_vecs, k, HeadScorer(head), score_type="double")
