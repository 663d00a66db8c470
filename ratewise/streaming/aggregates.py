"""Profiles and popularity kept current as reviews stream in.

The aggregates are Structured Streaming state (count, mean, sample spread,
latest time per key), checkpointed so that a restart resumes without
recounting.  Each micro-batch emits the keys it changed (update mode); the
``foreachBatch`` sink writes them to one of a fixed number of update slots and,
when all slots are used, merges them into the stored table.  Two versions of
that table take turns, so a merge never overwrites what it reads; a replayed
batch repeats the same writes, and old updates make room for new ones.  Rows
carry their batch number, and readers keep each key's latest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.columns import is_valid_review
from ratewise.sources import schemas
from ratewise.streaming.ingest import feed_stream

PROFILE_COLUMNS = ["user_id", "total_ratings", "avg_rating", "std_rating", "last_activity"]
POPULARITY_COLUMNS = ["item_id", "nb_ratings", "avg_rating", "score", "title", "main_category"]


def _latest(rows: DataFrame, key: str) -> DataFrame:
    """Each key's row of the latest batch."""
    others = [c for c in rows.columns if c != key]
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*others), F.col("_batch")).alias("_r"))
    return latest.select(key, *[F.col("_r")[c].alias(c) for c in others])


def _table_writer(out_dir: str, key: str, finish, merge_every: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = (batch if finish is None else finish(batch)).withColumn("_batch", F.lit(batch_id).cast("long"))
        slot = batch_id % merge_every
        rows.write.mode("overwrite").parquet(f"{out_dir}/table/part=updates-{slot}")
        if slot == merge_every - 1:
            version = batch_id // merge_every
            parts = [f"{out_dir}/table/part=updates-{i}" for i in range(merge_every)]
            if version > 0:
                parts.append(f"{out_dir}/table/part=merged-{(version - 1) % 2}")
            _latest(spark.read.parquet(*parts), key) \
                .write.mode("overwrite").parquet(f"{out_dir}/table/part=merged-{version % 2}")

    return write


def _start(stream_df: DataFrame, out_dir: str, key: str, finish=None, available_now: bool = True,
           merge_every: int = 1):
    query = (stream_df.writeStream.outputMode("update")
             .foreachBatch(_table_writer(out_dir, key, finish, merge_every))
             .option("checkpointLocation", f"{out_dir}/checkpoint"))
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="1 minute")
    q = query.start()
    if available_now:
        q.awaitTermination()
    return q


def run_user_profiles(spark: SparkSession, feed_path: str, out_dir: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True, merge_every: int = 1):
    """Start (or restart) the stream keeping user profiles current.  The stored
    table is merged after every ``merge_every`` batches, which must stay the same
    for one ``out_dir``; raise it for large tables and frequent batches."""
    reviews = feed_stream(spark, feed_path, schemas.REVIEWS, max_files_per_trigger)
    agg = reviews.where(is_valid_review()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.stddev_samp("rating").alias("_std"),
        F.max("ts").alias("last_activity"))
    shaped = agg.select("user_id", "total_ratings", "avg_rating",
                        F.coalesce("_std", F.lit(0.0)).alias("std_rating"), "last_activity")
    return _start(shaped, out_dir, "user_id", None, available_now, merge_every)


def latest_catalogue_rows(products: DataFrame) -> DataFrame:
    """Per product, title and category of the row with the greatest
    ``updated_at`` (ties: greatest title)."""
    best = products.groupBy("item_id").agg(F.max(F.struct("updated_at", "title", "main_category")).alias("_b"))
    return best.select("item_id", F.col("_b.title").alias("title"), F.col("_b.main_category").alias("main_category"))


def run_item_popularity(spark: SparkSession, feed_path: str, products: DataFrame, out_dir: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True,
                        merge_every: int = 1):
    """Start (or restart) the stream keeping product popularity current; the
    changed products of each micro-batch are joined to the static catalogue."""
    reviews = feed_stream(spark, feed_path, schemas.REVIEWS, max_files_per_trigger)
    agg = reviews.where(is_valid_review()).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("nb_ratings"),
        F.avg("rating").alias("avg_rating"),
        (F.sum("rating") / F.lit(5.0)).alias("score"))
    catalogue = latest_catalogue_rows(products)

    def finish(batch: DataFrame) -> DataFrame:
        return batch.join(catalogue, "item_id", "left").select(*POPULARITY_COLUMNS)

    return _start(agg, out_dir, "item_id", finish, available_now, merge_every)


def current_table(spark: SparkSession, out_dir: str, key: str, columns: list[str]) -> DataFrame:
    """The latest row of every key in the stored table."""
    return _latest(spark.read.parquet(f"{out_dir}/table").drop("part"), key).select(*columns)
