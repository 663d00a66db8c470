"""The time split: one global cutoff sends earlier ratings to train and the
rest (the cutoff itself included) to test.

The cutoff is a quantile of the rating times.  The approximate version is
Spark's Greenwald-Khanna sketch (``percentile_approx``), one pass with
partial sketches merged per partition.  The exact version is a distributed
selection: sketches narrow the candidate rows around the wanted rank until a
small, counted remainder can be ranked exactly -- no sort or shuffle of the
whole time column.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def approx_cutoff(ratings: DataFrame, q: float = 0.8, rel_err: float = 0.02) -> int | None:
    """A time value whose rank is within ``rel_err * n`` of ``q * n``."""
    if rel_err <= 0:
        return exact_cutoff(ratings, q)
    accuracy = int(math.ceil(1.0 / rel_err))
    row = ratings.where(F.col("ts").isNotNull()).agg(
        F.percentile_approx("ts", F.lit(q), F.lit(accuracy)).alias("c")).first()
    return None if row is None or row["c"] is None else int(row["c"])


def exact_cutoff(ratings: DataFrame, q: float = 0.8, exact_rows: int = 1_000_000,
                 accuracy: int = 10_000, max_rounds: int = 8) -> int | None:
    """The smallest time ``t`` such that at least ``q * n`` ratings have
    ``ts <= t`` (``q * n`` computed exactly in decimal).

    Distributed selection: while more than ``exact_rows`` candidate rows
    remain, a quantile sketch (rank error ``1/accuracy``) brackets the wanted
    rank, the rows below the bracket are counted, and only the rows inside it
    are kept -- each round shrinks the candidates about ``accuracy / 4``
    times and costs two scans of the time column, with no shuffle.  The last
    few candidates (a checked count) are ranked exactly."""
    ts = ratings.where(F.col("ts").isNotNull()).select("ts")
    n = ts.count()
    if n == 0:
        return None
    target = max(1, math.ceil(Decimal(str(q)) * n))
    eps = 1.0 / accuracy
    below = 0            # rows known to lie below the candidates
    cand = ts
    m = n
    for _ in range(max_rounds):
        if m <= exact_rows:
            break
        f = (target - below) / m
        lo_q, hi_q = max(0.0, f - 2 * eps), min(1.0, f + 2 * eps)
        bounds = cand.agg(F.percentile_approx("ts", F.array(F.lit(lo_q), F.lit(hi_q)), F.lit(accuracy))
                          .alias("b")).first()["b"]
        lo, hi = int(bounds[0]), int(bounds[1])
        if lo == hi:
            # The wanted rank lies between two equal values: that value.
            return lo
        counts = cand.agg(F.count_if(F.col("ts") < F.lit(lo)).alias("lt"),
                          F.count_if(F.col("ts").between(lo, hi)).alias("inside")).first()
        below += int(counts["lt"])
        m = int(counts["inside"])
        cand = cand.where(F.col("ts").between(lo, hi))
    # At most exact_rows candidates (checked above): their per-time counts
    # are ranked in one ordered window.
    per_ts = cand.groupBy("ts").agg(F.count(F.lit(1)).alias("c"))
    ranked = per_ts.withColumn(
        "_cum", F.lit(below) + F.sum("c").over(Window.orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)))
    row = ranked.where(F.col("_cum") >= F.lit(target)).agg(F.min("ts")).first()
    return None if row[0] is None else int(row[0])


def cutoff_frame(spark, cutoff: int | None) -> DataFrame:
    """One row: the cutoff and its UTC calendar date (yyyy-MM-dd), computed
    from the epoch milliseconds so the session time zone plays no part."""
    c = F.lit(cutoff).cast("long")
    day = F.date_from_unix_date(F.floor(c / F.lit(86_400_000)).cast("int"))
    return spark.range(1).select(c.alias("cutoff"), day.cast("string").alias("cutoff_date"))


def split_label(cutoff: int) -> F.Column:
    return F.when(F.col("ts") < F.lit(cutoff), F.lit("train")).when(
        F.col("ts") >= F.lit(cutoff), F.lit("test"))


def temporal_split(ratings: DataFrame, cutoff: int) -> DataFrame:
    """Label each rating ``train`` (ts < cutoff) or ``test`` (ts >= cutoff)."""
    return ratings.withColumn("split", split_label(cutoff))


def train_rows(ratings: DataFrame, cutoff: int) -> DataFrame:
    return ratings.where(F.col("ts") < F.lit(cutoff))


def test_rows(ratings: DataFrame, cutoff: int) -> DataFrame:
    return ratings.where(F.col("ts") >= F.lit(cutoff))


def split_summary(split: DataFrame) -> DataFrame:
    """Rows and percentage on each side of the split (both sides always
    present), from one conditional aggregate."""
    s = split.agg(
        F.count_if(F.col("split") == "train").alias("train"),
        F.count_if(F.col("split") == "test").alias("test"),
    )
    total = F.col("train") + F.col("test")
    rows = s.select(F.explode(F.array(
        F.struct(F.lit("train").alias("split"), F.col("train").alias("n_rows"), total.alias("_t")),
        F.struct(F.lit("test").alias("split"), F.col("test").alias("n_rows"), total.alias("_t")),
    )).alias("r"))
    return rows.select(
        F.col("r.split").alias("split"), F.col("r.n_rows").alias("n_rows"),
        F.try_divide(F.col("r.n_rows") * F.lit(100.0), F.col("r._t")).alias("pct"))


def training_triples(indexed_train: DataFrame) -> DataFrame:
    """Model input: ``(user_idx, item_idx, rating float)``."""
    return indexed_train.select(
        F.col("user_idx").cast("int"), F.col("item_idx").cast("int"), F.col("rating").cast("float"))
