"""Scalar column expressions.

All are compositions of ``pyspark.sql.functions`` so they stay inside whole
stage code generation and can be pushed down or folded by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Validation outcomes of a review row, in the order they are tested.
OUTCOMES = ["null_user_id", "null_item_id", "null_ts", "null_rating", "rating_out_of_range", "valid"]

# A price is a plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def is_valid_review(
    user_id: str = "user_id", item_id: str = "item_id", ts: str = "ts", rating: str = "rating"
) -> Column:
    """True when the ids and time are present and the rating lies in 1..5
    (null for a null rating, which a filter treats as false).  Written as
    plain comparisons so that the Parquet scan can skip row groups."""
    return (
        F.col(user_id).isNotNull()
        & F.col(item_id).isNotNull()
        & F.col(ts).isNotNull()
        & (F.col(rating) >= F.lit(1.0))
        & (F.col(rating) <= F.lit(5.0))
    )


def validation_outcome() -> Column:
    """The first validation rule a review row breaks, or ``valid``."""
    return (
        F.when(F.col("user_id").isNull(), F.lit(OUTCOMES[0]))
        .when(F.col("item_id").isNull(), F.lit(OUTCOMES[1]))
        .when(F.col("ts").isNull(), F.lit(OUTCOMES[2]))
        .when(F.col("rating").isNull(), F.lit(OUTCOMES[3]))
        .when(~F.col("rating").between(1.0, 5.0), F.lit(OUTCOMES[4]))
        .otherwise(F.lit(OUTCOMES[5]))
    )


def parse_price(price: str | Column = "price") -> Column:
    """Text price, trimmed, read as a plain decimal number; null otherwise
    (so ``None``, empty text and ``$12.99`` give null)."""
    text = F.trim(F.col(price) if isinstance(price, str) else price)
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def dot(left: str | Column, right: str | Column) -> Column:
    """Dot product of two numeric arrays of equal length, in double."""
    a = F.col(left) if isinstance(left, str) else left
    b = F.col(right) if isinstance(right, str) else right
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def round4(c: str | Column) -> Column:
    """Round to 4 decimals, halves away from zero."""
    return F.round((F.col(c) if isinstance(c, str) else c).cast("double"), 4)


def live_at(expires_at: str | Column, moment: Column) -> Column:
    """A stored record is live when it never expires or expires after ``moment``."""
    e = F.col(expires_at) if isinstance(expires_at, str) else expires_at
    return e.isNull() | (e > moment)
