"""The serving store as a table that updates change in place.

Records lie in folders by a hash of their key.  An update rewrites only the
folders that its keys fall into, so a few new lists don't cost a copy of everybody's.

The new content of those folders is first written aside and noted as ready, then it
replaces them.  A stopped update leaves either the old content or a ready one, which
the next call puts in place before anything else.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ratewise.sources.schemas import CACHE_ENTRIES
from ratewise.sources.store import STORE_COLUMNS, publish_records

BUCKETS = 256
_STEPS = "update string, step string"


def _bucketed(records: DataFrame, buckets: int) -> DataFrame:
    return records.select(*STORE_COLUMNS, F.pmod(F.xxhash64("key"), F.lit(buckets)).cast("int").alias("bucket"))


def _write(records: DataFrame, path: str) -> None:
    records.repartition("bucket").write.partitionBy("bucket").mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").parquet(path)


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in CACHE_ENTRIES)}, bucket int").parquet(path)


def _note(spark: SparkSession, path: str, update: str, step: str) -> None:
    spark.createDataFrame([(update, step)], _STEPS).coalesce(1).write.mode("append").parquet(f"{path}/_steps")


def create_store(records: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Start a store with ``records``, in as many folders as every later update
    will use."""
    spark = records.sparkSession
    _write(_bucketed(records, buckets), path)
    _note(spark, path, str(buckets), "created")


def _steps(spark: SparkSession, path: str) -> tuple[int, list[str]]:
    """The number of buckets, and the updates that are ready but not in place."""
    rows = spark.read.schema(_STEPS).parquet(f"{path}/_steps").collect()
    named = {step: {r["update"] for r in rows if r["step"] == step} for step in ("created", "ready", "placed")}
    return int(min(named["created"])), sorted(named["ready"] - named["placed"])


def _place(spark: SparkSession, path: str, update: str) -> None:
    """Replace the folders that an update has rewritten."""
    aside = f"{path}/_updates/{update}"
    _write(_read(spark, aside), path)
    _note(spark, path, update, "placed")


def store_exists(spark: SparkSession, path: str) -> bool:
    """Whether a store was started at ``path`` and filled."""
    try:
        return not spark.read.schema(_STEPS).parquet(f"{path}/_steps").where("step = 'created'").isEmpty()
    except AnalysisException:
        return False


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The store's records, after the last update is in place."""
    for update in _steps(spark, path)[1]:
        _place(spark, path, update)
    return _read(spark, path).select(*STORE_COLUMNS)


def update_store(spark: SparkSession, path: str, records: DataFrame, as_of: Column) -> int:
    """Put ``records`` in the place of those with the same keys, add the others, and
    return their number.  Doing it again with the same records changes nothing.  One
    update runs at a time."""
    buckets, stopped = _steps(spark, path)
    for update in stopped:
        _place(spark, path, update)
    update = uuid.uuid4().hex
    aside = f"{path}/_updates/{update}"
    new = _bucketed(publish_records(None, records, as_of), buckets)
    # At most one row a bucket.
    touched = [r["bucket"] for r in new.select("bucket").distinct().collect()]
    old = _read(spark, path).where(F.col("bucket").isin(touched))
    _write(_bucketed(publish_records(old, records, as_of), buckets), aside)
    _note(spark, path, update, "ready")
    _place(spark, path, update)
    # The copy has served its purpose; its folder stays, empty.
    written = new.count()
    spark.createDataFrame([], _read(spark, aside).schema).write.mode("overwrite").option(
        "partitionOverwriteMode", "static").parquet(aside)
    return written
