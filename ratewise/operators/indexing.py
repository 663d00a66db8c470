"""Dense integer dictionaries of user and product ids.

The models need ids numbered 0..n-1.  A dictionary numbers each distinct id
by descending number of ratings, ties by ascending id (byte order), so the
most active users and the most rated products get the smallest indexes.

Numbering is done without the driver and without a single-partition window:
the per-id counts are range-partitioned on the sort order, each range is
sorted and numbered locally, the numbered ranges are checkpointed (so the
sampled range bounds and positions cannot move on recomputation), and each
range's offset is the total size of the ranges before it -- a table with one
row per range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.operators.common import join_sized
from ratewise.session import shared_dir, shuffle_partitions

_POS_BITS = 33  # monotonically_increasing_id(): partition index << 33 | row position


def global_positions(df: DataFrame, order: list, num_ranges: int | None = None,
                     name: str = "position") -> DataFrame:
    """``df`` with ``name``, each row's 0-based position in the total
    ``order`` (which must break all ties), computed by ranges: no task ever
    holds more than one range of rows."""
    spark = df.sparkSession
    shared_dir(spark)
    p = num_ranges or shuffle_partitions(spark)
    cols = df.columns
    numbered = (
        df.repartitionByRange(p, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .select(
            *cols,
            F.shiftright("_mid", _POS_BITS).alias("_range"),
            F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1)).alias("_pos"),
        )
        .checkpoint()
    )
    # One row per range: bounded by the number of ranges, so it is broadcast.
    sizes = numbered.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_range",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return numbered.join(F.broadcast(offsets), "_range").select(
        *cols, (F.col("_offset") + F.col("_pos")).alias(name))


def dense_rank_ids(counts: DataFrame, num_ranges: int | None = None) -> DataFrame:
    """``counts(id, n)`` -> ``(id, idx, n)`` with ``idx`` the 0-based position
    in the order (n desc, id asc)."""
    ranked = global_positions(counts.select("id", "n"), [F.col("n").desc(), F.col("id").asc()], num_ranges, "_idx")
    return ranked.select("id", F.col("_idx").cast("int").alias("idx"), "n")


def fit_id_dictionary(ratings: DataFrame, column: str, num_ranges: int | None = None) -> DataFrame:
    """Dictionary ``(id, idx, n)`` of the distinct non-null values of
    ``column``; ``n`` is the number of rows holding the id."""
    counts = (ratings.where(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("id")).agg(F.count(F.lit(1)).alias("n")))
    return dense_rank_ids(counts, num_ranges)


def fit_dictionaries(ratings: DataFrame, num_ranges: int | None = None) -> tuple[DataFrame, DataFrame]:
    """User and product dictionaries of the ratings."""
    return (fit_id_dictionary(ratings, "user_id", num_ranges),
            fit_id_dictionary(ratings, "item_id", num_ranges))


def encode_ids(ratings: DataFrame, users: DataFrame, items: DataFrame, on_missing: str = "error") -> DataFrame:
    """Attach ``user_idx`` and ``item_idx`` to every rating.

    ``on_missing="error"`` fails the job on an id the dictionary lacks;
    ``"drop"`` drops such rows.  The product dictionary is broadcast when its
    size allows, which also takes the hot products out of the shuffle; the
    user side is a shuffled join with adaptive skew splitting.
    """
    how = "left" if on_missing == "error" else "inner"
    u = users.select(F.col("id").alias("user_id"), F.col("idx").alias("user_idx"))
    i = items.select(F.col("id").alias("item_id"), F.col("idx").alias("item_idx"))
    out = join_sized(ratings.join(u, "user_id", how), i, "item_id", how)
    if on_missing == "error":
        out = out.withColumn(
            "user_idx",
            F.coalesce("user_idx", F.raise_error(F.lit("user id missing from the dictionary")).cast("int")),
        ).withColumn(
            "item_idx",
            F.coalesce("item_idx", F.raise_error(F.lit("item id missing from the dictionary")).cast("int")),
        )
    return out


def decode_lists(lists: DataFrame, users: DataFrame, items: DataFrame,
                 list_col: str = "recommendations") -> DataFrame:
    """Turn ``(user_idx, [(item_idx, rating)...])`` lists back into
    ``(user_id, [(item_id, score)...])``, keeping list order.

    Users missing from the dictionary are dropped; entries whose product is
    missing are dropped, and a user left with none keeps an empty list.
    Entries that already hold their ``item_id`` are only renamed, and lists that
    hold their ``user_id`` aren't joined to the users.  Other entries are
    exploded with their position, joined to the product dictionary and
    regrouped per user (groups are bounded by the list length).
    """
    u = users.select(F.col("idx").alias("user_idx"), F.col("id").alias("user_id"))
    known = lists if "user_id" in lists.columns else lists.join(u, "user_idx", "inner")
    if "item_id" in lists.schema[list_col].dataType.elementType.names:
        return known.select("user_id", F.transform(list_col, lambda e: F.struct(
            e["item_id"].alias("item_id"), e["rating"].cast("double").alias("score"))).alias("items"))
    # Only a list's first entry carries the user's id through the shuffles.
    flat = known.select("user_idx", "user_id", F.posexplode_outer(list_col).alias("_pos", "_e")).select(
        "user_idx", F.when(F.coalesce("_pos", F.lit(0)) == 0, F.col("user_id")).alias("user_id"), "_pos",
        F.col("_e.item_idx").alias("item_idx"), F.col("_e.rating").cast("double").alias("score"))
    i = items.select(F.col("idx").alias("item_idx"), F.col("id").alias("item_id"))
    named = flat.join(i, "item_idx", "left")
    entry = F.when(F.col("item_id").isNotNull(), F.struct("_pos", "item_id", "score"))
    grouped = named.groupBy("user_idx").agg(F.max("user_id").alias("user_id"), F.sort_array(F.collect_list(entry)).alias("_l"))
    return grouped.select(
        "user_id",
        F.transform("_l", lambda e: F.struct(e["item_id"].alias("item_id"), e["score"].alias("score")))
        .alias("items"),
    )


def dictionary_stats(users: DataFrame, items: DataFrame) -> DataFrame:
    """Size and largest index of each dictionary (null index when empty)."""
    def one(side: str, d: DataFrame) -> DataFrame:
        return d.agg(F.count(F.lit(1)).alias("size"), F.max("idx").cast("int").alias("max_idx")) \
            .select(F.lit(side).alias("side"), "size", "max_idx")
    return one("user", users).unionByName(one("item", items))


def most_active_users(users: DataFrame, n: int = 200) -> DataFrame:
    """The first ``n`` users of the dictionary, which are the most active."""
    return (users.where(F.col("idx") < F.lit(n))
            .select("idx", F.col("id").alias("user_id"), F.col("n").alias("n_ratings"))
            .orderBy("idx"))
