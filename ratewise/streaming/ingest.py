"""Continuous ingestion of the review feed.

The feed is read as a file stream with the declared schema.  Each
micro-batch is validated with the batch rule; valid rows and quarantined
rows (with their reason) are written to a partition named after the batch
id, replaced if the batch is replayed.  Together with the checkpointed
offsets this makes the sink exactly-once: a restart neither skips nor
repeats rows.  There is no event-time cut-off, so late rows are kept.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratewise.functions.columns import validation_outcome
from ratewise.sources import schemas


def glob_path(path: str) -> str:
    """A glob matching exactly ``path``, so a single file and a folder of
    files can both be streamed (a file stream needs a folder or a glob)."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def feed_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None,
                fmt: str = "parquet") -> DataFrame:
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(glob_path(path))


def batch_writer(out_dir: str, columns: list[str]):
    """``foreachBatch`` function writing valid and quarantined rows of each
    micro-batch to ``batch_id=<n>`` partitions (idempotent on replay)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("_outcome", validation_outcome()).persist()
        # Rows keep their arrival order within each written file.
        tagged.where(F.col("_outcome") == "valid").select(*columns).sortWithinPartitions("received_at") \
            .write.mode("overwrite").parquet(f"{out_dir}/ratings/batch_id={batch_id}")
        tagged.where(F.col("_outcome") != "valid").withColumnRenamed("_outcome", "reason") \
            .write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        tagged.unpersist()

    return write


def run_ingest(spark: SparkSession, feed_path: str, out_dir: str, max_files_per_trigger: int | None = None,
               available_now: bool = True, processing_time: str | None = None):
    """Start (or restart, from ``out_dir/checkpoint``) the ingestion stream.
    With ``available_now`` the call processes everything present and returns
    once done; otherwise it returns the running query."""
    stream = feed_stream(spark, feed_path, schemas.REVIEWS, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(batch_writer(out_dir, schemas.REVIEW_COLUMNS))
              .option("checkpointLocation", f"{out_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time or "1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stored_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The valid rows ingested so far, with the feed's eleven columns."""
    try:
        return spark.read.schema(schemas.REVIEWS).parquet(f"{out_dir}/ratings").select(*schemas.REVIEW_COLUMNS)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schemas.REVIEWS)
