"""Exact top-k search by inner product over vector approximations.

Vectors lie in blocks.  A block's approximation file keeps each component as the
number of one of 16 cells, whose edges bound every inner product.  A query scans
the cells, then reads exact vectors in the order of their bounds and stops when
the next bound is below its k-th score.  Query blocks meet vector blocks in
separate tasks, and each query's best of all blocks are ranked at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.session import ship_package
from ratewise.sources.tables import read_input

K = 20
CELLS = 16
BLOCK_ROWS = 8192
SCALE = 64


class VectorApproximation:
    """One block of vectors with its quantised cells."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, cells: int = CELLS):
        self.ids, self.vectors = ids, vectors
        low, high = vectors.min(axis=0), vectors.max(axis=0)
        self.edges = low + (high - low) * np.arange(cells + 1)[:, None] / cells
        width = np.where(high > low, (high - low) / cells, 1)
        self.cells = np.clip((vectors - low) // width, 0, cells - 1).astype(np.uint8)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """No inner product of a query with a vector is above its bound."""
        axis = np.arange(self.cells.shape[1])
        low, high = self.edges[self.cells, axis], self.edges[self.cells + 1, axis]
        # A value on an edge may be rounded into the cell beside it.
        slack = 1e-6 * (1 + np.abs(low) + np.abs(high))
        return np.maximum(queries, 0) @ (high + slack).T + np.minimum(queries, 0) @ (low - slack).T

    def search(self, queries: np.ndarray, query_ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each query's best ids and scores, itself left out."""
        for query_id, query, bounds in zip(query_ids, queries, self.bounds(queries)):
            bounds[self.ids == query_id] = -np.inf
            order = np.argsort(-bounds)
            order = order[: np.count_nonzero(bounds > -np.inf)]
            scores, read = np.zeros(0), 0
            while read < len(order) and (read < k or bounds[order[read]] >= np.partition(scores, -k)[-k]):
                more = order[read : max(4 * k, 2 * read)]
                scores, read = np.concatenate([scores, self.vectors[more] @ query]), read + len(more)
            best = np.lexsort((self.ids[order[:read]], -scores))[:k]
            yield query_id, self.ids[order[best]], scores[best]


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table["id"].to_numpy()
    return ids, table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)


def top_k(queries: DataFrame, candidates: DataFrame, k: int = K, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(query_id, rank, id, score)``: each query's ``k`` best candidates.

    Both inputs hold ``(id, vector)`` with whole numbers as doubles.  A query
    doesn't find itself; ties go to the smaller id; a query meets candidates of
    its own length only.  Vectors that are null, empty or hold a null or
    non-finite component take no part, nor do rows without id; rows that share
    an id are separate candidates.  Sums up to 2**53 are exact."""
    ship_package(queries.sparkSession)
    ok = F.col("id").isNotNull() & (F.size("vector") > 0) & F.forall(
        "vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    queries, candidates = (x.select("id", "vector").where(ok) for x in (queries, candidates))
    blocks = [max(1, -(-x.count() // block_rows)) for x in (queries, candidates)]
    own = [F.pmod(F.xxhash64("id"), F.lit(n)).cast("int") for n in blocks]
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in blocks]
    left = queries.select(own[0].alias("q"), every[1].alias("c"), F.size("vector").alias("size"), "id", "vector")
    right = candidates.select(every[0].alias("q"), own[1].alias("c"), F.size("vector").alias("size"), "id", "vector")

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and block.num_rows:
            query_ids, vectors = _matrix(asked)
            found = list(VectorApproximation(*_matrix(block)).search(vectors, query_ids, k))
        ids = [np.full(len(x[1]), x[0], dtype=np.int64) for x in found]
        join = lambda parts, kind: pa.array(np.concatenate([np.zeros(0), *parts]).astype(kind))
        return pa.table({"query_id": join(ids, np.int64), "id": join([x[1] for x in found], np.int64),
                         "score": join([x[2] for x in found], np.int64)})

    keys = ["q", "c", "size"]
    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str, every: int = 20, k: int = K) -> DataFrame:
    """The best matches of every 20th embedding among all others, by the inner
    product of components rounded down to 64ths."""
    vectors = read_input(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"),
        F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * SCALE).cast("double"))).alias("vector"))
    found = top_k(vectors.where(F.col("id") % every == 0), vectors, k)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
