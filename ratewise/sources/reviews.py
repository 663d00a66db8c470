"""The review feed: validation, quarantine and the stored ratings table.

A review row is valid when ``user_id``, ``item_id`` and ``ts`` are present
and ``rating`` lies in 1.0..5.0.  Nothing else is cleaned: ids keep their
case and spaces, repeated rows and repeated ratings stay, and times that look
like seconds are kept as delivered, because the models count what the shop
delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.columns import OUTCOMES, is_valid_review, validation_outcome
from ratewise.sources import schemas
from ratewise.sources.tables import read_input, write_table


def read_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "reviews")


def valid_reviews(reviews: DataFrame) -> DataFrame:
    """The valid rows, all columns unchanged."""
    return reviews.where(is_valid_review())


def ratings(reviews: DataFrame) -> DataFrame:
    """The four columns the models use, from the valid rows."""
    return valid_reviews(reviews).select("user_id", "item_id", "rating", "ts")


def with_outcome(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("outcome", validation_outcome())


def quarantine(reviews: DataFrame) -> DataFrame:
    """Invalid rows with the first rule they break, as ``reason``."""
    return (
        reviews.withColumn("reason", validation_outcome())
        .where(F.col("reason") != F.lit("valid"))
    )


def validation_report(reviews: DataFrame) -> DataFrame:
    """Rows per validation outcome, all six outcomes present, with their
    percentage of the input.

    One pass with conditional counts (a single partial aggregate per
    partition), then unpivoted into one row per outcome.
    """
    outcome = validation_outcome()
    counts = reviews.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(outcome == F.lit(o)).alias(o) for o in OUTCOMES],
    )
    stacked = counts.select(
        "_total",
        F.explode(
            F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(o).alias("n_rows")) for o in OUTCOMES])
        ).alias("s"),
    )
    return stacked.select(
        F.col("s.outcome").alias("outcome"),
        F.col("s.n_rows").alias("n_rows"),
        F.try_divide(F.col("s.n_rows") * F.lit(100.0), F.col("_total")).alias("pct_rows"),
    )


def ingest_reviews(
    spark: SparkSession,
    source_path: str,
    ratings_path: str,
    quarantine_path: str,
    fmt: str = "parquet",
    source_format: str = "parquet",
) -> dict:
    """Load the raw review feed with the declared schema, store the valid
    rows as the ratings table and the invalid ones, with their reason, as the
    quarantine.  Both outputs are replaced, so a rerun yields the same rows.

    Returns the kept and quarantined row counts.
    """
    raw = spark.read.schema(schemas.REVIEWS).format(source_format).load(source_path)
    return _store_ratings(raw.withColumn("_outcome", validation_outcome()), schemas.REVIEW_COLUMNS, ratings_path,
                          quarantine_path, fmt)


# Names and types of a line's fields, and the column each becomes.
LINE_FIELDS = {
    "user_id": ("user_id", "string"), "parent_asin": ("item_id", "string"), "asin": ("variant_id", "string"),
    "rating": ("rating", "double"), "timestamp": ("ts", "bigint"), "title": ("title", "string"),
    "text": ("text", "string"), "helpful_vote": ("helpful_vote", "bigint"),
    "verified_purchase": ("verified_purchase", "boolean"), "images": ("images", "array<string>"),
    "received_at": ("received_at", "string"),
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """``lines(value)``, one JSON object each, as review columns with the raw
    ``value`` and an ``_outcome``: ``broken`` when the line isn't exactly one
    object with values of the declared types, else the validation outcome."""
    schema = ", ".join(f"`{name}` {kind}" for name, (_, kind) in LINE_FIELDS.items()) + ", _broken string"
    # Read as the first of two array elements, a line with more text after its object fails.
    whole = F.json_array_length(F.concat(F.lit("["), F.col("value"), F.lit(",0]"))) == 2
    parsed = lines.select("value", F.from_json("value", schema, {"columnNameOfCorruptRecord": "_broken"}).alias("_r"),
                          whole.alias("_whole"))
    received = F.col("_r.received_at").try_cast("timestamp")
    named = parsed.select(
        "value", *[F.col(f"_r.{name}").alias(column) for name, (column, _) in LINE_FIELDS.items() if name != "received_at"],
        received.alias("received_at"),
        (F.coalesce("_whole", F.lit(False)) & F.col("_r").isNotNull() & F.col("_r._broken").isNull()
         & (received.isNotNull() | F.col("_r.received_at").isNull())).alias("_readable"))
    return named.select("*", F.when(F.col("_readable"), validation_outcome()).otherwise("broken").alias("_outcome")) \
        .drop("_readable")


def ingest_review_lines(spark: SparkSession, source_path: str, ratings_path: str, quarantine_path: str,
                        fmt: str = "parquet") -> dict:
    """Load a review feed of JSON Lines as ``ingest_reviews`` does.  The
    quarantine holds the raw line as ``value`` and the ``reason``."""
    lines = spark.read.option("lineSep", "\n").text(source_path)
    return _store_ratings(parse_lines(lines), ["value"], ratings_path, quarantine_path, fmt)


def _store_ratings(tagged: DataFrame, rejected_columns: list[str], ratings_path: str, quarantine_path: str,
                   fmt: str) -> dict:
    spark = tagged.sparkSession
    write_table(
        tagged.where(F.col("_outcome") == "valid").select(*schemas.REVIEW_COLUMNS), ratings_path, fmt
    )
    write_table(
        tagged.where(F.col("_outcome") != "valid").select(*rejected_columns, F.col("_outcome").alias("reason")),
        quarantine_path,
        fmt,
    )
    kept = spark.read.format(fmt).load(ratings_path).count()
    rejected = spark.read.format(fmt).load(quarantine_path).count()
    return {"kept": kept, "quarantined": rejected}
