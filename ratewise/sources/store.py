"""The serving store as a table of expiring key-value records.

A record is ``(key, value, written_at, expires_at)``: ``value`` is a JSON
list (see ``ratewise.functions.lists``) and a null ``expires_at`` never
expires.  Personal lists live under ``recs:als:<user_id>``, the popular list
under ``recs:cold_start``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions.columns import live_at
from ratewise.functions.lists import items_from_list, parse_list
from ratewise.sources.tables import write_table

USER_PREFIX = "recs:als:"
COLD_START_KEY = "recs:cold_start"
STORE_COLUMNS = ["key", "value", "written_at", "expires_at"]


def user_key(user_id: str | Column = "user_id") -> Column:
    u = F.col(user_id) if isinstance(user_id, str) else user_id
    return F.concat(F.lit(USER_PREFIX), u)


def live_records(store: DataFrame, as_of: Column) -> DataFrame:
    return store.where(live_at("expires_at", as_of))


def lookup_records(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Fetch and parse each requesting user's stored personal list.

    A hit needs a record under ``recs:als:<user_id>`` (exact key), live at
    ``requested_at`` and holding a readable list; a hit may hold an empty
    list.  Misses get null items; a null ``user_id`` has no key.
    """
    records = store.select(
        F.col("key").alias("_key"), F.col("expires_at").alias("_expires_at"),
        parse_list("value").alias("_parsed"),
    )
    joined = requests.withColumn("_key", user_key("user_id")).join(records, "_key", "left")
    hit = (
        F.col("_key").isNotNull()
        & F.col("_parsed").isNotNull()
        & live_at("_expires_at", F.col("requested_at"))
    )
    return joined.select(
        *[c for c in requests.columns],
        F.coalesce(hit, F.lit(False)).alias("hit"),
        F.when(hit, items_from_list(F.col("_parsed"))).alias("items"),
    )


def publish_records(store: DataFrame | None, records: DataFrame, as_of: Column) -> DataFrame:
    """The store after an upsert of ``records``: every new record (written
    at ``as_of``) plus every existing record whose key is not rewritten, left
    unchanged even if expired.  Applying the same records twice gives the
    same store."""
    new = records.select("key", "value", as_of.cast("timestamp").alias("written_at"), "expires_at")
    if store is None:
        return new
    kept = store.select(*STORE_COLUMNS).join(new.select("key"), "key", "left_anti")
    return new.unionByName(kept)


def publish_to_path(store: DataFrame | None, records: DataFrame, as_of: Column, out_path: str,
                    batch_size: int = 1000, fmt: str = "parquet") -> int:
    """Write the upserted store to ``out_path`` in files of at most
    ``batch_size`` records, and return the number of records written.  ``records``
    are read three times, twice for their keys alone, so they should be a stored table."""
    write_table(publish_records(store, records, as_of), out_path, fmt, max_records_per_file=batch_size)
    return records.count()


def publish_with_writer(records: DataFrame, write_batch: Callable[[list], None], batch_size: int = 1000) -> None:
    """Send records to an external key-value store from the executors, in
    batches of ``batch_size``.  ``write_batch`` receives a list of
    ``(key, value, expires_at)`` tuples and must be idempotent (a retried task
    resends its batches)."""

    def _send(rows: Iterable) -> None:
        batch = []
        for r in rows:
            batch.append((r["key"], r["value"], r["expires_at"]))
            if len(batch) >= batch_size:
                write_batch(batch)
                batch = []
        if batch:
            write_batch(batch)

    records.select("key", "value", "expires_at").foreachPartition(_send)
