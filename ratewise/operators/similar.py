"""Products liked by the same users, ranked by set similarity.

Two products are alike when much of the union of their users likes both.  Common
users are counted from pairs of products in each user's list.  That grows with the
square of the list, so only lists up to a fixed length are paired; the few longer
ones, from shops' own accounts and robots, are compared the other way round, product
by product:

* pairs that some ordinary user likes are listed anyway, and the active users that
  they share are added to their count;
* any other pair shares active users only.  Blocks of products are multiplied as
  matrices over these users, and every product keeps its best ``k`` of each block.
  Leaving out ordinary users can only lower a similarity, so no pair of this kind
  that belongs to the true best ``k`` is crowded out.

The result is exact, whatever the length at which lists count as long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.operators.common import join_sized
from ratewise.operators.indexing import global_positions
from ratewise.session import ship_package

K = 10
LIKED = 4.0
# Longer lists aren't paired: a list of this length gives 45,000 pairs.
LONGEST_PAIRED = 300
BLOCK_ROWS = 8192
ROWS_AT_ONCE = 128
USERS_AT_ONCE = 1024

_FOUND = "item int, other int, n_common long"


def likes(ratings: DataFrame, least: float = LIKED) -> DataFrame:
    """``(user_id, item_id)``: who rated what at least ``least``, each once."""
    return ratings.where(F.col("rating") >= least).select("user_id", "item_id").distinct()


def best_columns(common: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` most similar pairs of each row with something in
    common.  Columns come with the largest sets first: of two pairs equally similar,
    the one with more in common has the larger set, so their order settles ties."""
    similar = common / (sizes[:, None] + other_sizes - common)
    if common.shape[1] <= k:
        return np.nonzero(common)
    kth = np.partition(similar, -k, axis=1)[:, -k, None]
    above, equal = similar > kth, (similar == kth) & (common > 0)
    room = k - above.sum(axis=1)
    return np.nonzero(above | (equal & (np.cumsum(equal, axis=1) <= room[:, None])))


def _common(rows: list, columns: list, users: int) -> np.ndarray:
    """How many users each of ``rows`` shares with each of ``columns``."""
    out = np.zeros((len(rows), len(columns)))
    for first in range(0, users, USERS_AT_ONCE):
        sides = []
        for lists in (rows, columns):
            side = np.zeros((len(lists), USERS_AT_ONCE), dtype=np.float32)
            at, user = np.repeat(np.arange(len(lists)), [len(x) for x in lists]), np.concatenate(lists) - first
            own = (user >= 0) & (user < USERS_AT_ONCE)
            side[at[own], user[own]] = 1
            sides.append(side)
        out += sides[0] @ sides[1].T
    return out


def _pairs_of_active_users(items: DataFrame, rows: int, users: int, k: int, block_rows: int) -> DataFrame:
    """``(item, other, n_common)``: for every one of ``items(item, n, active)``, the
    ``k`` best products of each block, by the active users that they share."""
    blocks = -(-rows // block_rows)
    asking = items.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("asks", F.lit(True))
    held = items.withColumn("block", F.pmod(F.xxhash64("item"), F.lit(blocks)).cast("int")).withColumn("asks", F.lit(False))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted: those of the block with the largest sets first, then
        those that ask."""
        block: list[pa.RecordBatch] = []
        known = None
        for batch in batches:
            split = batch.num_rows - batch["asks"].true_count
            if split:
                block.append(batch.slice(0, split))
            for at in range(split, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                if known is None:
                    if not block:
                        return
                    table = pa.Table.from_batches(block)
                    known = table["item"].to_numpy(), table["n"].to_numpy(), list(table["active"].to_numpy())
                ids, sizes, lists = known
                own = part["item"].to_numpy()
                common = _common(list(part["active"].to_numpy(zero_copy_only=False)), lists, users)
                common[own[:, None] == ids] = 0
                row, column = best_columns(common, part["n"].to_numpy(), sizes, k)
                yield pa.RecordBatch.from_arrays([pa.array(own[row]), pa.array(ids[column]), pa.array(common[row, column].astype(np.int64))],
                                                 names=["item", "other", "n_common"])

    dealt = held.unionByName(asking).repartitionById(blocks, F.col("block"))
    return dealt.sortWithinPartitions("asks", F.desc("n"), "item").select("asks", "item", "n", "active").mapInArrow(search, _FOUND)


def also_liked(liked: DataFrame, k: int = K, longest_paired: int = LONGEST_PAIRED, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(item_id, rank, similar_item_id, n_common, similarity)``: for each product
    of ``liked(user_id, item_id)``, the ``k`` others with the highest share of common
    users among all users of the two.

    Ties go to more common users, then to the smaller id.  Products without a common
    user with any other are absent.  Repeated rows count once; rows without a user or
    product are left out."""
    ship_package(liked.sparkSession)
    liked = liked.where("user_id is not null and item_id is not null").select("user_id", "item_id").distinct()
    # Products are numbered in the order of their ids, so numbers settle ties.
    items = global_positions(liked.groupBy("item_id").agg(F.count("*").alias("n")), [F.col("item_id").asc()], name="item")
    items = items.withColumn("item", F.col("item").cast("int")).checkpoint()
    listed = join_sized(liked, items.select("item_id", "item"), "item_id").select("user_id", "item").checkpoint()

    active = listed.groupBy("user_id").agg(F.count("*").alias("n")).where(F.col("n") > longest_paired)
    active = global_positions(active.select("user_id"), [F.col("user_id").asc()], name="user").checkpoint()
    n_active = active.count()
    paired = join_sized(listed, active, "user_id", "left_anti", small_rows=n_active)
    lists = paired.groupBy("user_id").agg(F.array_sort(F.collect_list("item")).alias("l")).where(F.size("l") > 1)
    pairs = lists.select(F.explode(F.flatten(F.transform("l", lambda a, i: F.transform(
        F.slice("l", i + 2, F.size("l")), lambda b: F.struct(a.alias("a"), b.alias("b")))))).alias("p"))
    pairs = pairs.groupBy("p.a", "p.b").agg(F.count("*").alias("n_common"))
    about = items.select("item", "n")
    if n_active:
        of_active = join_sized(listed, active, "user_id", small_rows=n_active)
        of_active = of_active.groupBy("item").agg(F.collect_list(F.col("user").cast("int")).alias("active"))
        about = about.join(of_active, "item", "left").checkpoint()
    size = about.count()
    for end in ("a", "b"):
        pairs = join_sized(pairs, about.withColumnsRenamed({c: f"{end}_{c}" for c in about.columns}).withColumnRenamed(f"{end}_item", end),
                           end, small_rows=size)
    if n_active:
        shared = F.size(F.array_intersect("a_active", "b_active"))
        pairs = pairs.withColumn("n_common", F.col("n_common") + F.when(shared > 0, shared).otherwise(0))
    ends = [F.struct(F.col(x).alias("item"), F.col(y).alias("other")) for x, y in ("ab", "ba")]
    found = pairs.select(F.explode(F.array(*ends)).alias("p"), "n_common", (F.col("a_n") + F.col("b_n")).alias("both"))
    found = found.select("p.item", "p.other", "n_common", "both")
    if n_active:
        wide = about.where("active is not null").checkpoint()
        more = _pairs_of_active_users(wide, wide.count(), n_active, k, block_rows)
        for end in ("item", "other"):
            more = join_sized(more, about.select(F.col("item").alias(end), F.col("n").alias(f"{end}_n")), end, small_rows=size)
        found = found.unionByName(more.select("item", "other", "n_common", (F.col("item_n") + F.col("other_n")).alias("both")))
        # A pair may come from both ways; the larger count is the whole one.
        found = found.groupBy("item", "other", "both").agg(F.max("n_common").alias("n_common"))
    found = found.withColumn("similarity", F.col("n_common") / (F.col("both") - F.col("n_common")))
    best = Window.partitionBy("item").orderBy(F.desc("similarity"), F.desc("n_common"), "other")
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    names = items.select("item", "item_id")
    found = join_sized(found, names, "item", small_rows=size)
    found = join_sized(found, names.select(F.col("item").alias("other"), F.col("item_id").alias("similar_item_id")), "other", small_rows=size)
    return found.select("item_id", "rank", "similar_item_id", "n_common", "similarity")
