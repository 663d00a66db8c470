"""Whole-catalogue top-k scoring by blocks.

Scoring every (user, product) pair would take years for millions of users and
products, and one row per pair would fill any disk.  Instead each task holds one block
of users with their ``k`` best products so far, and meets the catalogue block by block,
so that one row per user leaves it.

Within a product block, similar products lie together in cells.  A scorer tells how
high any product within a cell's bounds can score for a user, and a cell is scored only
for the users whose ``k``-th best product it may beat.  Nothing is skipped that could
enter a list, so the lists are those of a full search.  The order is score descending,
then product index ascending.

Product blocks are broadcast, one range of bounded size at a time.  When there are
several ranges, each user's lists (one per range) are merged by one sort.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.session import new_path, ship_package

# Products in a cell, and cells in a group, which is looked at first.
CELL = 64
GROUP = 16
# Scores that differ by less than this share of the highest bound may differ by rounding.
ROUNDING = 1e-10
# Candidates that a task gathers before it keeps the best of them, in lists and at least.
GATHERED = 2
LEAST_GATHERED = 100_000
# Users in one batch of finished lists.
USERS_A_BATCH = 1024


class Scorer(Protocol):
    def __call__(self, u: np.ndarray, v: np.ndarray) -> np.ndarray:
        """Scores (n_u x n_i, double) of user vectors with product vectors."""

    def upper(self, u: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """For each user and each pair of bounds (rows of ``low`` and ``high``), a score
        that no product vector between them exceeds but for rounding."""


class DotScorer:
    def __call__(self, u: np.ndarray, v: np.ndarray) -> np.ndarray:
        return u @ v.T

    def upper(self, u: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return np.maximum(u, 0) @ high.T + np.minimum(u, 0) @ low.T


dot_scorer = DotScorer()


def _blocks(vectors: DataFrame, block: F.Column, prefix: str, *others: str) -> DataFrame:
    """Group ``(idx, vec)`` rows into blocks: ``(block, <p>_idx array<int>,
    <p>_flat array<double>)`` with vectors concatenated in idx order, and one
    array ``<p>_<name>`` for each column named in ``others``."""
    grouped = vectors.groupBy(block.alias("_block")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("idx").cast("int").alias("idx"),
                                             F.col("vec").cast("array<double>").alias("vec"), *others))).alias("_l"))
    return grouped.select(
        "_block",
        F.transform("_l", lambda x: x["idx"]).alias(f"{prefix}_idx"),
        F.flatten(F.transform("_l", lambda x: x["vec"])).alias(f"{prefix}_flat"),
        *[F.col("_l")[name].alias(f"{prefix}_{name}") for name in others],
    )


def cell_order(vectors: np.ndarray) -> np.ndarray:
    """An order of the rows in which every ``CELL`` rows, and every ``GROUP`` cells, lie
    close together: halves by the dimension with the widest range, halved again.  Equal
    rows keep their order."""
    def split(rows: np.ndarray) -> list[np.ndarray]:
        if len(rows) <= CELL:
            return [rows]
        unit = CELL * GROUP if len(rows) > CELL * GROUP else CELL
        half = unit * (math.ceil(len(rows) / unit) // 2)
        own = vectors[rows]
        ranges = np.ptp(own, axis=0)
        if not ranges.any():
            return [rows]
        order = np.argsort(own[:, ranges.argmax()], kind="stable")
        return split(rows[order[:half]]) + split(rows[order[half:]])

    return np.concatenate(split(np.arange(len(vectors))))


def kth_best(scores: np.ndarray, items: np.ndarray, k: np.ndarray, slack: np.ndarray):
    """Score and product of each row's ``k``-th best column, by score descending, then
    product ascending.  ``items`` ascend; scores within ``slack`` count as equal."""
    most = int(k.max())
    top = np.sort(np.partition(scores, scores.shape[1] - most, axis=1)[:, -most:], axis=1)
    kth = top[np.arange(len(k)), most - k]
    above = scores > (kth + slack)[:, None]
    equal = (scores >= kth[:, None]) & ~above
    missing = k - above.sum(axis=1)
    return kth, items[(np.cumsum(equal, axis=1, dtype=np.int32) >= missing[:, None]).argmax(axis=1)]


class BestProducts:
    """The best products that a block of users has met so far."""

    def __init__(self, scorer: Scorer, idx: np.ndarray, vectors: np.ndarray, k: np.ndarray, chunk: int,
                 user_ids: pa.Array | None = None):
        self.scorer, self.idx, self.u, self.k, self.chunk, self.user_ids = scorer, idx, vectors, k, chunk, user_ids
        # Per entry: the user's row, score, product, and the product's place among all met.
        self.row_type = np.min_scalar_type(len(idx))
        self.held = [[np.empty(0, t) for t in (self.row_type, np.float64, np.int32, np.int64)]]
        self.gathered = 0
        # What a product must reach: each user's k-th best score, and its product on a tie.
        self.score = np.full(len(idx), -np.inf)
        self.item = np.full(len(idx), np.iinfo(np.int32).max)
        self.names: list[pa.Array] = []
        self.met = 0

    def meet(self, items: np.ndarray, v: np.ndarray, names: pa.Array | None) -> None:
        """Take in a block of products, which lie in ``cell_order``."""
        cells = np.arange(0, len(items), CELL)
        low, high = np.minimum.reduceat(v, cells), np.maximum.reduceat(v, cells)
        groups = np.arange(0, len(cells), GROUP)
        hope = self.scorer.upper(self.u, np.minimum.reduceat(low, groups), np.maximum.reduceat(high, groups))
        self.slack = ROUNDING * np.abs(hope).max(axis=1)
        if not self.met:
            self._start(items, v, hope)
        lowest = np.minimum.reduceat(items, cells)
        for g in np.argsort(-hope.mean(axis=0), kind="stable"):
            first = groups[g]
            own = slice(first, first + GROUP)
            everyone = np.arange(len(self.k))
            asking = everyone[self._may_enter(everyone, hope[:, g:g + 1], lowest[own].min())[:, 0]]
            if len(asking) == 0:
                continue
            chance = self._may_enter(asking, self.scorer.upper(self.u[asking], low[own], high[own]), lowest[own])
            for c in np.nonzero(chance.any(axis=0))[0]:
                at = cells[first + c]
                self._score(asking[chance[:, c]], items[at:at + CELL], v[at:at + CELL], self.met + at)
                if self.gathered > max(GATHERED * self.k.sum(), LEAST_GATHERED):
                    self._keep_best()
        self._keep_best()
        self.met += len(items)
        if names is not None:
            self.names.append(names)

    def _may_enter(self, users: np.ndarray, upper: np.ndarray, lowest: np.ndarray) -> np.ndarray:
        """Whether products with these bounds, the first of them ``lowest``, can enter."""
        ahead, slack = upper - self.score[users][:, None], self.slack[users][:, None]
        return (ahead > slack) | ((ahead >= -slack) & (lowest <= self.item[users][:, None]))

    def _start(self, items: np.ndarray, v: np.ndarray, hope: np.ndarray) -> None:
        """Find what to reach: from the first products, which win ties, and from the most
        promising group of each user."""
        size = CELL * GROUP
        sizes = np.minimum(size, len(items) - np.arange(hope.shape[1]) * size)
        best = np.where(sizes >= self.k[:, None], hope, -np.inf).argmax(axis=1)
        some = [(np.argsort(items)[:max(4 * CELL, self.k.max())], np.full(len(best), True))]
        some += [(g * size + np.argsort(items[g * size:(g + 1) * size]), best == g) for g in np.unique(best)]
        for order, users in some:
            asking = np.nonzero(users & (self.k <= len(order)))[0]
            step = max(1, self.chunk * CELL // len(order))
            for s in range(0, len(asking), step):
                who = asking[s:s + step]
                score, item = kth_best(self.scorer(self.u[who], v[order]), items[order], self.k[who], self.slack[who])
                better = (score > self.score[who]) | ((score == self.score[who]) & (item < self.item[who]))
                self.score[who[better]], self.item[who[better]] = score[better], item[better]

    def _score(self, asking: np.ndarray, items: np.ndarray, v: np.ndarray, place: int) -> None:
        for s in range(0, len(asking), self.chunk):
            who = asking[s:s + self.chunk]
            scores = self.scorer(self.u[who], v)
            rows, cols = np.divmod(np.flatnonzero(scores >= (self.score - self.slack)[who][:, None]), len(items))
            found, users = scores[rows, cols], who[rows]
            good = (found != self.score[users]) | (items[cols] <= self.item[users])
            self.held.append([users[good].astype(self.row_type), found[good], items[cols[good]], place + cols[good]])
            self.gathered += len(self.held[-1][0])

    def _keep_best(self) -> None:
        """Drop what is below each user's ``k``-th best score."""
        users, scores, items, places = (np.concatenate(x) for x in zip(*self.held))
        order = np.argsort(-scores)
        order = order[np.argsort(users[order], kind="stable")]
        counts = np.bincount(users, minlength=len(self.k))
        full = np.nonzero(counts >= self.k)[0]
        kth = scores[order[(np.cumsum(counts) - counts + self.k - 1)[full]]]
        self.item[full[kth > self.score[full]]] = np.iinfo(np.int32).max
        self.score[full] = kth
        good = (scores > self.score[users]) | ((scores == self.score[users]) & (items <= self.item[users]))
        self.held, self.gathered = [[x[good] for x in (users, scores, items, places)]], 0
        users, scores, items, _ = self.held[0]
        level = scores == self.score[users]
        last = np.full(len(self.k), -1, np.int32)
        np.maximum.at(last, users[level], items[level])
        self.item[full] = last[full]

    def lists(self) -> Iterator[pa.RecordBatch]:
        """One row per user: the best products in order."""
        users, scores, items, places = self.held[0]
        order = np.lexsort((items, -scores, users))
        counts = np.bincount(users, minlength=len(self.k))
        order = order[np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts) < np.repeat(self.k, counts)]
        users, scores, items, places = (x[order] for x in self.held[0])
        names = pa.chunked_array(self.names).combine_chunks() if self.names else None
        for s in range(0, len(self.idx), USERS_A_BATCH):
            some = slice(s, s + USERS_A_BATCH)
            bounds = np.searchsorted(users, np.arange(s, s + len(self.idx[some]) + 1, dtype=self.row_type))
            own = slice(bounds[0], bounds[-1])
            lists = {"items": pa.array(items[own], pa.int32()), "scores": pa.array(scores[own], pa.float64())}
            if names is not None:
                lists["ids"] = names.take(pa.array(places[own]))
            users_own = {} if self.user_ids is None else {"user_id": self.user_ids[some]}
            offsets = pa.array((bounds - bounds[0]).astype(np.int32))
            yield pa.RecordBatch.from_pydict(
                {"user_idx": pa.array(self.idx[some], pa.int32()), "k": pa.array(self.k[some], pa.int32())}
                | {name: pa.ListArray.from_arrays(offsets, x) for name, x in lists.items()} | users_own)


def _values(batch: pa.RecordBatch, name: str, row: int) -> np.ndarray:
    return batch.column(name)[row].values.to_numpy(zero_copy_only=False)


def _arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the products of each block into ``cell_order``."""
    for batch in batches:
        for r in range(batch.num_rows):
            idx = _values(batch, "i_idx", r)
            v = _values(batch, "i_flat", r).reshape(len(idx), -1)
            order = cell_order(v)
            new = {"i_idx": pa.array(idx[order]), "i_flat": pa.array(v[order].ravel())}
            if "i_id" in batch.schema.names:
                new["i_id"] = batch.column("i_id")[r].values.take(pa.array(order))
            yield pa.RecordBatch.from_pydict({"_iblock": batch.column("_iblock").slice(r, 1)} | {
                name: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for name, x in new.items()})


def _search(scorer: Scorer, user_chunk: int, named: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The first row of a user block holds its users, every row a product block."""
        best = None
        for batch in batches:
            for r in range(batch.num_rows):
                if batch.column("u_idx")[r].is_valid:
                    if best is not None:
                        yield from best.lists()
                    idx = _values(batch, "u_idx", r)
                    best = BestProducts(scorer, idx, _values(batch, "u_flat", r).reshape(len(idx), -1),
                                        _values(batch, "u_k", r).astype(np.int64), user_chunk,
                                        batch.column("u_id")[r].values if "u_id" in batch.schema.names else None)
                if not batch.column("i_idx")[r].is_valid:  # no product fell into this block
                    continue
                items = _values(batch, "i_idx", r)
                best.meet(items, _values(batch, "i_flat", r).reshape(len(items), -1),
                          batch.column("i_id")[r].values if named else None)
        if best is not None:
            yield from best.lists()

    return run


# Product vectors are broadcast in ranges of at most this many bytes, as doubles.
BROADCAST_MAX_BYTES = 256 * 1024 * 1024
# Vectors of one block, as doubles.
BLOCK_MAX_BYTES = 32 * 1024 * 1024


def top_k_arrays(users: DataFrame, items: DataFrame, k: int, scorer: Scorer = dot_scorer,
                 user_block_rows: int = 16384, item_block_rows: int = 262144,
                 user_chunk: int = 4096) -> DataFrame:
    """Each user's ``k`` best products as aligned arrays in rank order:
    ``(user_idx, items array<int>, scores array<double>)``.  ``users`` and
    ``items`` are ``(idx, vec)`` frames; their counts size the blocks.  A column
    ``k`` of ``users`` gives each user a length of their own, and a column ``id``
    of ``items`` adds the aligned array ``ids``, so that lists needn't be joined
    to the products again.  Likewise, a column ``id`` of ``users`` is returned as
    ``user_id``."""
    spark = users.sparkSession
    ship_package(spark)
    named = "id" in items.columns
    lists = ["items", "scores"] + ["ids"] * named
    whose = ["id"] * ("id" in users.columns)
    schema = ("user_idx int, k int, items array<int>, scores array<double>" + ", ids array<string>" * named
              + ", user_id string" * len(whose))
    if "k" not in users.columns:
        users = users.withColumn("k", F.lit(k))
    users = users.where(F.col("k") > 0).withColumn("k", F.col("k").cast("int"))
    n_users = users.count()
    item_stats = items.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vec")).alias("d"), F.max("idx").alias("last")).first()
    n_items, dim = item_stats["n"], item_stats["d"] or 0
    if n_users == 0 or n_items == 0:
        return spark.createDataFrame([], schema).drop("k")
    # At least two user blocks per core (of at least 64 users), so that the
    # scoring spreads over the cluster even when few users are scored.
    cores = spark.sparkContext.defaultParallelism
    block_rows = max(1, BLOCK_MAX_BYTES // (8 * max(1, dim)))
    n_ub = max(1, math.ceil(n_users / min(user_block_rows, block_rows)), min(2 * cores, math.ceil(n_users / 64)))
    n_ib = max(1, math.ceil(n_items / min(item_block_rows, block_rows)))
    n_ranges = min(n_ib, math.ceil(n_items * dim * 8 / BROADCAST_MAX_BYTES) or 1)
    ub = _blocks(users, F.pmod(F.xxhash64("idx"), F.lit(n_ub)).cast("int"), "u", "k", *whose).withColumnRenamed("_block", "_ublock")
    ub = ub.repartitionById(n_ub, F.col("_ublock")).drop("_ublock")
    # Products with neighbouring indexes, the lowest first: they win ties.
    item_block = F.floor(F.col("idx") * F.lit(n_ib) / F.lit(item_stats["last"] + 1)).cast("int")
    products = "_iblock int, i_idx array<int>, i_flat array<double>" + ", i_id array<string>" * named

    def best_of(number: int) -> DataFrame:
        """Every user block meets the product blocks of one range."""
        own = items.where(F.pmod(item_block, F.lit(n_ranges)) == number)
        ib = _blocks(own, item_block, "i", *["id"] * named).withColumnRenamed("_block", "_iblock").mapInArrow(_arrange, products)
        blocks = F.array(*[F.lit(b) for b in range(number, n_ib, n_ranges)])
        wanted = ub.select("*", F.posexplode(blocks).alias("_at", "_iblock"))
        # Users are sent to the task once, with their first product block.
        wanted = wanted.select("_iblock", *[F.when(F.col("_at") == 0, F.col(c)).alias(c) for c in ub.columns])
        return wanted.join(F.broadcast(ib), "_iblock", "left").drop("_iblock").mapInArrow(_search(scorer, user_chunk, named), schema)

    if n_ranges == 1:
        return best_of(0).drop("k")
    # One range after the other, so that only one is in memory at a time.
    folder = new_path(spark, "best-products")
    for number in range(n_ranges):
        best_of(number).write.parquet(f"{folder}/range={number}")
    found = spark.read.schema(schema).parquet(folder).drop("range")
    # Merge a user's lists: at most k x (ranges) entries.
    merged = found.groupBy("user_idx").agg(
        F.max("k").alias("k"), F.flatten(F.collect_list(F.arrays_zip(*lists))).alias("_c"),
        *[F.max("user_id").alias("user_id") for _ in whose])
    ranked = merged.select(*[c for c in merged.columns if c not in ("k", "_c")], F.slice(F.array_sort(
        "_c", lambda a, b: F.when(a["scores"] > b["scores"], -1).when(a["scores"] < b["scores"], 1)
        .when(a["items"] < b["items"], -1).when(a["items"] > b["items"], 1).otherwise(0)), F.lit(1), F.col("k"))
        .alias("_c"))
    return ranked.select("user_idx", *[F.col("_c")[name].alias(name) for name in lists], *["user_id" for _ in whose])


def top_k_lists(users: DataFrame, items: DataFrame, k: int, scorer: Scorer = dot_scorer,
                score_type: str = "double", **block_args) -> DataFrame:
    """Each user's ranked list: ``(user_idx, recommendations
    array<struct<item_idx:int, rating:score_type>>)`` in rank order; the entries
    also hold ``item_id`` when ``items`` has a column ``id``, and the rows ``user_id``
    when ``users`` has one."""
    arrays = top_k_arrays(users, items, k, scorer, **block_args)

    def entry(e):
        named = [e["ids"].alias("item_id")] if "ids" in arrays.columns else []
        return F.struct(e["items"].alias("item_idx"), e["scores"].cast(score_type).alias("rating"), *named)

    whose = [c for c in arrays.columns if c in ("user_idx", "user_id")]
    zipped = F.arrays_zip(*[c for c in arrays.columns if c not in whose])
    return arrays.select(*whose, F.transform(zipped, entry).alias("recommendations"))
