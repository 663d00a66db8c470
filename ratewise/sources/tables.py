"""Reading input feeds and storing or scanning derived tables.

Input tables are one Parquet dataset per table below a folder, named
``<folder>/<table>.parquet``.  Derived tables are replaced by overwrite, in
Parquet unless another format (for instance ``delta`` where installed) is
named.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.sources import schemas

INPUT_TABLES = ["reviews", "products", "requests", "cache_entries", "runs", "run_metrics"]


def input_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    schema = schemas.BY_NAME.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(input_path(tables_dir, name))


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "overwrite",
    max_records_per_file: int | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Store ``df`` at ``path`` (replacing what is there by default)."""
    writer = df.write.format(fmt).mode(mode).option("compression", "zstd")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan the current version of a stored table."""
    return spark.read.format(fmt).load(path)


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of every table, all rows counted (repeats and nulls too).

    Each count is a separate aggregate with partial counts per partition; the
    one-row results are stacked with ``unionByName``.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
