"""Access to a folder of input tables, with the derived frames most jobs
start from (valid ratings, dictionaries, cutoff, indexed ratings).

Derived frames are built lazily and memoised per ``Inputs`` object, so one
job reuses one plan for each of them.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import indexing, split
from ratewise.sources import reviews as review_source
from ratewise.sources.tables import read_input

# The moment the serving jobs and reports are evaluated at by default.
DEFAULT_AS_OF = dt.datetime(2023, 10, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
# Records written by the export expire after seven days.
DEFAULT_TTL_SECONDS = 604800


def as_of_column(as_of: dt.datetime | str | None = None) -> Column:
    """A timestamp literal for ``as_of`` (UTC)."""
    when = as_of or DEFAULT_AS_OF
    if isinstance(when, str):
        when = dt.datetime.fromisoformat(when)
    if when.tzinfo is None:
        when = when.replace(tzinfo=dt.timezone.utc)
    return F.lit(when).cast("timestamp")


class Inputs:
    """The six input tables of one folder and frames derived from them."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self.tables_dir, name)

    @cached_property
    def reviews(self) -> DataFrame:
        return self.table("reviews")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def valid_reviews(self) -> DataFrame:
        return review_source.valid_reviews(self.reviews)

    @cached_property
    def ratings(self) -> DataFrame:
        """Valid ratings: ``user_id, item_id, rating, ts`` (repeats kept)."""
        return review_source.ratings(self.reviews)

    @cached_property
    def dictionaries(self) -> tuple[DataFrame, DataFrame]:
        return indexing.fit_dictionaries(self.ratings)

    @property
    def users(self) -> DataFrame:
        return self.dictionaries[0]

    @property
    def items(self) -> DataFrame:
        return self.dictionaries[1]

    @cached_property
    def indexed(self) -> DataFrame:
        return indexing.encode_ids(self.ratings, self.users, self.items)

    @cached_property
    def exact_cutoff(self) -> int | None:
        return split.exact_cutoff(self.ratings, 0.8)

    @cached_property
    def approx_cutoff(self) -> int | None:
        return split.approx_cutoff(self.ratings, 0.8, 0.02)

    def cutoff(self, exact: bool) -> int | None:
        return self.exact_cutoff if exact else self.approx_cutoff
