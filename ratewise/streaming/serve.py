"""Answering requests continuously with the serving cascade.

Requests are read as a file stream; each micro-batch is answered by
``ratewise.operators.serving.serve`` against the static store and model,
and the answers are written to a ``batch_id=<n>`` partition of the response
table (replaced if the batch is replayed), so with the checkpointed offsets
every request is answered exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.operators import serving
from ratewise.sources import schemas
from ratewise.streaming.ingest import feed_stream


def run_serving(spark: SparkSession, requests_path: str, store: DataFrame, model: serving.NeuralModel | None,
                out_dir: str, max_files_per_trigger: int | None = None, available_now: bool = True):
    stream = feed_stream(spark, requests_path, schemas.REQUESTS, max_files_per_trigger)

    def answer(batch: DataFrame, batch_id: int) -> None:
        serving.serve(batch, store, model).select(*serving.ANSWER_COLUMNS) \
            .write.mode("overwrite").parquet(f"{out_dir}/answers/batch_id={batch_id}")

    writer = (stream.writeStream.foreachBatch(answer)
              .option("checkpointLocation", f"{out_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def answers(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/answers").select(*serving.ANSWER_COLUMNS)
