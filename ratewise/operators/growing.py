"""Dictionaries and profiles that grow with new reviews.

A version holds one row per user and product: its index, and the count, sum, squared
deviation and latest time of its ratings.  These merge with the measures of new
ratings alone, so an update reads the last version and the new reviews, never the old
ones.  Ids keep their index for good and new ones are numbered after them, so vectors
trained on an earlier version stay valid.

An update writes a new version and leaves the last one as it is.  Repeated or started
again, it gives the same version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.indexing import dense_rank_ids

_MEASURES = ["n_ratings", "sum_ratings", "squares", "last_activity"]
STATE = ["side", "id", "idx", *_MEASURES]


def measures(ratings: DataFrame) -> DataFrame:
    """The mergeable measures of every user and product of ``ratings(user_id,
    item_id, rating, ts)``."""
    sides = F.explode(F.array(*[F.struct(F.lit(side).alias("side"), F.col(f"{side}_id").alias("id")) for side in ("user", "item")]))
    return ratings.select(sides.alias("_s"), "rating", "ts").groupBy("_s.side", "_s.id").agg(
        F.count("*").alias("n_ratings"), F.sum("rating").alias("sum_ratings"),
        (F.var_pop("rating") * F.count("*")).alias("squares"), F.max("ts").alias("last_activity"))


def merge(old: DataFrame, new: DataFrame) -> DataFrame:
    """``(side, id, idx, measures)`` of old and new ratings together; ids that are
    new have no ``idx`` yet."""
    both = old.join(new.withColumnsRenamed({c: f"new_{c}" for c in _MEASURES}), ["side", "id"], "full")
    n, m = F.coalesce("n_ratings", F.lit(0)), F.coalesce("new_n_ratings", F.lit(0))
    apart = F.coalesce(F.col("sum_ratings") / F.col("n_ratings") - F.col("new_sum_ratings") / F.col("new_n_ratings"), F.lit(0.0))
    zero = F.lit(0.0)
    return both.select(
        "side", "id", "idx", (n + m).alias("n_ratings"),
        (F.coalesce("sum_ratings", zero) + F.coalesce("new_sum_ratings", zero)).alias("sum_ratings"),
        (F.coalesce("squares", zero) + F.coalesce("new_squares", zero) + apart * apart * n * m / (n + m)).alias("squares"),
        F.greatest("last_activity", "new_last_activity").alias("last_activity"))


def next_version(last: DataFrame | None, ratings: DataFrame) -> DataFrame:
    """The version after ``last``, or the first, with ``ratings`` added.

    New ids follow the old without a gap, by falling number of new ratings, then by
    id.  Without new ratings nothing changes."""
    new = measures(ratings)
    if last is None:
        merged, first = new.withColumn("idx", F.lit(None).cast("int")), {}
    else:
        merged = merge(last, new)
        first = {r["side"]: r["n"] for r in last.groupBy("side").agg((F.max("idx") + 1).alias("n")).collect()}
    merged = merged.checkpoint()
    out = merged.where("idx is not null").select(*STATE)
    for side in ("user", "item"):
        fresh = merged.where((F.col("side") == side) & F.col("idx").isNull()).drop("idx")
        numbers = dense_rank_ids(fresh.select("id", F.col("n_ratings").alias("n")))
        numbers = numbers.select("id", (F.col("idx") + first.get(side, 0)).cast("int").alias("idx"))
        out = out.unionByName(fresh.join(numbers, "id").select(*STATE))
    return out


def profiles(version: DataFrame) -> DataFrame:
    """``(side, id, idx, n_ratings, avg_rating, std_rating, last_activity)``, with the
    sum of ratings; the deviation of one rating is 0.0."""
    return version.select(
        "side", "id", "idx", "n_ratings", (F.col("sum_ratings") / F.col("n_ratings")).alias("avg_rating"),
        F.when(F.col("n_ratings") > 1, F.sqrt(F.col("squares") / (F.col("n_ratings") - 1))).otherwise(0.0).alias("std_rating"),
        "last_activity", "sum_ratings")
