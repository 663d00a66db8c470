"""Model evaluation: rating errors, ranking quality and cold-start coverage.

Ranking metrics are computed with joins and counts rather than per-user
arrays, so a user with a very long history never becomes one huge group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.operators.features import UNKNOWN

# Error terms are summed as decimals with 12 fractional digits: decimal
# addition is exact, so the sums -- and the reported errors -- do not depend
# on how the rows are partitioned or in which order partial sums merge.
# Should a term not fit (an error beyond 1e13), the double sums are used.
EXACT_SUM = "decimal(38,12)"


def rating_errors(pred: DataFrame, rating: str = "rating", prediction: str = "prediction") -> DataFrame:
    """Rows scored, root mean square and mean absolute error (every row
    weighs the same; null errors when there are no rows).  The same rows give
    the same values whatever the partitioning."""
    e = F.col(prediction).cast("double") - F.col(rating).cast("double")
    sq, ab = (e * e).try_cast(EXACT_SUM), F.abs(e).try_cast(EXACT_SUM)
    s = pred.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(e).alias("_n"),
        F.sum(sq).alias("_sq"), F.sum(ab).alias("_abs"),
        F.count_if(sq.isNull() & e.isNotNull()).alias("_wide"),
        F.sum(e * e).alias("_sq_d"), F.sum(F.abs(e)).alias("_abs_d"),
    )
    exact = F.col("_wide") == 0
    sq_sum = F.when(exact, F.col("_sq").cast("double")).otherwise(F.col("_sq_d"))
    abs_sum = F.when(exact, F.col("_abs").cast("double")).otherwise(F.col("_abs_d"))
    return s.select(
        "n_rows",
        F.sqrt(F.try_divide(sq_sum, F.col("_n"))).alias("rmse"),
        F.try_divide(abs_sum, F.col("_n")).alias("mae"),
    )


def relevant_rows(test: DataFrame, threshold: float = 4.0) -> DataFrame:
    return test.where(F.col("rating") >= F.lit(threshold)).select("user_idx", "item_idx")


def evaluated_users(train: DataFrame, test: DataFrame, threshold: float = 4.0) -> DataFrame:
    """The users, once each, with a train row and a relevant test row."""
    return relevant_rows(test, threshold).select("user_idx").distinct().join(
        train.select("user_idx"), "user_idx", "left_semi")


def relevant_items(test: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Per user, the products of test rows rated at least ``threshold``,
    ascending, repeats kept.  Repeats are counted per (user, product) first,
    so each user's group holds one entry per distinct product."""
    counted = relevant_rows(test, threshold).groupBy("user_idx", "item_idx").agg(
        F.count(F.lit(1)).cast("int").alias("_c"))
    grouped = counted.groupBy("user_idx").agg(
        F.array_sort(F.collect_list(F.struct("item_idx", "_c"))).alias("_l"))
    return grouped.select(
        "user_idx",
        F.flatten(F.transform("_l", lambda x: F.array_repeat(x["item_idx"], x["_c"]))).alias("relevant_items"))


def ranking_per_user(lists: DataFrame, test: DataFrame, k: int = 10, threshold: float = 4.0,
                     list_col: str = "recommendations") -> DataFrame:
    """Precision and recall at ``k`` for users having both a list and a
    relevant test row.  ``hits`` counts distinct products in both;
    precision divides by ``k`` even for shorter lists; recall divides by the
    number of relevant rows, repeats counted.

    ``lists`` may be costly to compute and are read only once."""
    rel = relevant_rows(test, threshold).groupBy("user_idx", "item_idx").agg(F.count(F.lit(1)).alias("_n"))
    listed = lists.select("user_idx", F.slice(F.col(list_col)["item_idx"], 1, k).alias("_listed"))
    # One row per user and relevant product, also if a user has several lists.
    found = listed.join(rel, "user_idx").groupBy("user_idx", "item_idx").agg(
        F.max(F.array_contains("_listed", F.col("item_idx"))).alias("_hit"), F.max("_n").alias("_n"))
    out = found.groupBy("user_idx").agg(F.count_if("_hit").alias("_hits"), F.sum("_n").alias("_n_rel"))
    return out.select(
        "user_idx", F.col("_hits").cast("int").alias("hits"),
        (F.col("_hits") / F.lit(float(k))).alias("precision_at_k"),
        (F.col("_hits") / F.col("_n_rel")).alias("recall_at_k"))


def ranking_summary(per_user: DataFrame) -> DataFrame:
    """Users evaluated and the unweighted means of their precision and
    recall (null when there are none)."""
    return per_user.agg(
        F.count(F.lit(1)).alias("n_users"),
        F.avg("precision_at_k").alias("precision_at_k"),
        F.avg("recall_at_k").alias("recall_at_k"))


def cold_start_coverage(train: DataFrame, test: DataFrame) -> DataFrame:
    """Test rows by whether their user and product occur in train, with the
    percentage of all test rows: how much of the test a factor model, which
    drops unseen ids, can score."""
    tu = train.select("user_id").distinct().withColumn("_us", F.lit(True))
    ti = train.select("item_id").distinct().withColumn("_is", F.lit(True))
    flagged = test.select("user_id", "item_id").join(tu, "user_id", "left").join(ti, "item_id", "left")
    counts = flagged.groupBy(
        F.coalesce("_us", F.lit(False)).alias("user_seen"),
        F.coalesce("_is", F.lit(False)).alias("item_seen"),
    ).agg(F.count(F.lit(1)).alias("n_rows"))
    # At most four groups: the total is a window over those rows.
    total = F.sum("n_rows").over(Window.partitionBy())
    return counts.select(
        "user_seen", "item_seen", "n_rows",
        F.try_divide(F.col("n_rows") * F.lit(100.0), total).alias("pct"))


def item_cold_start_coverage(train: DataFrame, test: DataFrame, products: DataFrame) -> DataFrame:
    """Per main category, the test rows, and those of products without a train
    row, which a factor model can't recommend.  The category is that of the
    product's latest catalogue row (ties: greatest), else ``Unknown``.  Rows are
    counted per product first, so popular products don't gather in one task."""
    seen = train.select("item_id").distinct().withColumn("_seen", F.lit(True))
    latest = products.groupBy("item_id").agg(F.max(F.struct("updated_at", "main_category")).alias("_latest"))
    items = (test.groupBy("item_id").agg(F.count(F.lit(1)).alias("_n"))
             .join(seen, "item_id", "left").join(latest, "item_id", "left"))
    cold = F.col("_seen").isNull()
    counts = items.groupBy(F.coalesce("_latest.main_category", F.lit(UNKNOWN)).alias("main_category")).agg(
        F.sum("_n").alias("n_test"), F.sum(F.when(cold, F.col("_n")).otherwise(0)).alias("n_cold"),
        F.count_if(cold).alias("n_cold_items"))
    return counts.select("main_category", "n_test", "n_cold",
                         (F.col("n_cold") * F.lit(100.0) / F.col("n_test")).alias("pct_cold"), "n_cold_items")


def baseline_errors(train: DataFrame, test: DataFrame) -> DataFrame:
    """Errors of the two trivial predictors on the test rows, the floor a
    trained model must beat: ``global_mean`` (the mean train rating) and
    ``item_mean`` (the product's mean train rating, the global mean for a
    product without train rows).  One row per predictor with ``n_rows``,
    ``rmse`` and ``mae``.  The product means are one row per product, joined
    to the test rows."""
    means = train.groupBy("item_id").agg(F.avg("rating").alias("_item_mean"))
    mean = F.lit(train.agg(F.avg("rating")).first()[0]).cast("double")
    scored = test.select("item_id", "rating").join(means, "item_id", "left")
    rows = []
    for name, pred in (("global_mean", mean), ("item_mean", F.coalesce(F.col("_item_mean"), mean))):
        e = pred - F.col("rating")
        rows.append(scored.agg(F.count(F.lit(1)).alias("n_rows"), F.sqrt(F.avg(e * e)).alias("rmse"),
                               F.avg(F.abs(e)).alias("mae")).select(F.lit(name).alias("predictor"), "*"))
    return rows[0].unionByName(rows[1])
