"""Feature queries and the feature job over a folder of input tables.

The feature job numbers users and products, attaches the indexes to every
valid rating, splits by time and stores dictionaries, profiles, splits and
popularity for the model and export jobs.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import export, features, growing, indexing, split
from ratewise.plans.inputs import DEFAULT_TTL_SECONDS, Inputs, as_of_column
from ratewise.session import new_path
from ratewise.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

INDEXED_COLUMNS = ["user_id", "item_id", "rating", "ts", "user_idx", "item_idx"]
INDEXED_SCHEMA = ("user_id string, item_id string, rating double, ts long, user_idx int, item_idx int, "
                  "split string")


def user_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).users


def item_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).items


def encode_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).indexed.select(*INDEXED_COLUMNS)


def dictionary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return indexing.dictionary_stats(inp.users, inp.items)


def most_active_users(spark: SparkSession, tables_dir: str, n: int = 200) -> DataFrame:
    return indexing.most_active_users(Inputs(spark, tables_dir).users, n)


def _stored(spark: SparkSession, df: DataFrame, out_path: str | None, name: str) -> DataFrame:
    """Replace the stored table at ``out_path`` (a fresh shared path when
    none is given) with ``df`` and return the stored table."""
    path = out_path or new_path(spark, name)
    write_table(df, path)
    return read_table(spark, path)


def user_profiles(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Per-user profile table, stored (replacing) at ``out_path``."""
    return _stored(spark, features.user_profiles(Inputs(spark, tables_dir).ratings), out_path, "user-profiles")


def item_profiles(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Per-product profile table, stored (replacing) at ``out_path``."""
    inp = Inputs(spark, tables_dir)
    return _stored(spark, features.item_profiles(inp.ratings, inp.products), out_path, "item-profiles")


def item_popularity(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Popularity table, stored (replacing) at ``out_path``, best first."""
    inp = Inputs(spark, tables_dir)
    stored = _stored(spark, features.item_popularity(inp.ratings, inp.products), out_path, "popularity")
    return stored.orderBy(F.col("score").desc(), F.col("item_id").asc())


def top_popular(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return features.top_popular(features.item_popularity(inp.ratings, inp.products), n)


def export_popular_list(spark: SparkSession, tables_dir: str, n: int = 100, as_of=None,
                        ttl_seconds: int = DEFAULT_TTL_SECONDS) -> DataFrame:
    """The stored cold-start record: the top ``n`` products as a JSON list."""
    inp = Inputs(spark, tables_dir)
    return export.popular_record(features.item_popularity(inp.ratings, inp.products), as_of_column(as_of), n,
                                 ttl_seconds).select("key", "value", "expires_at")


def split_cutoff(spark: SparkSession, tables_dir: str, q: float = 0.8, rel_err: float = 0.02) -> DataFrame:
    ratings = Inputs(spark, tables_dir).ratings
    c = split.approx_cutoff(ratings, q, rel_err) if rel_err > 0 else split.exact_cutoff(ratings, q)
    return split.cutoff_frame(spark, c)


def temporal_split(spark: SparkSession, tables_dir: str, rel_err: float = 0.02,
                   out_dir: str | None = None) -> DataFrame:
    """Label every valid rating train or test at one cutoff, and store the
    two sides as the tables ``train`` and ``test`` below ``out_dir``."""
    out_dir = out_dir or new_path(spark, "split")
    inp = Inputs(spark, tables_dir)
    c = inp.cutoff(exact=rel_err <= 0)
    write_table(split.temporal_split(inp.ratings, c), f"{out_dir}/all")
    labelled = read_table(spark, f"{out_dir}/all")
    write_table(labelled.where(F.col("split") == "train").drop("split"), f"{out_dir}/train")
    write_table(labelled.where(F.col("split") == "test").drop("split"), f"{out_dir}/test")
    return labelled


def split_summary(spark: SparkSession, tables_dir: str, rel_err: float = 0.02) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return split.split_summary(split.temporal_split(inp.ratings, inp.cutoff(exact=rel_err <= 0)))


def training_triples(spark: SparkSession, tables_dir: str, rel_err: float = 0.02) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    c = inp.cutoff(exact=rel_err <= 0)
    return split.training_triples(split.train_rows(inp.indexed, c))


def build_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   rel_err: float = 0.02) -> DataFrame:
    """The feature job.  Stores below ``out_dir``: ``stats`` (measures of every
    user and product), ``users`` and ``items`` (dictionaries),
    ``user_profiles``, ``item_profiles``, ``popularity`` and ``indexed`` (all
    valid ratings with indexes, one folder for ``train`` and one for ``test``);
    logs the cutoff date and split sizes.  Returns the stored indexed ratings.

    The reviews are scanned for the measures, for the cutoff and for the indexed
    ratings; everything else derives from the stored measures."""
    out_dir = out_dir or new_path(spark, "features")
    inp = Inputs(spark, tables_dir)
    write_table(features.rating_stats(inp.ratings), f"{out_dir}/stats")
    stats = read_table(spark, f"{out_dir}/stats")
    of_users = stats.where("side = 'user'").withColumnRenamed("id", "user_id")
    of_items = stats.where("side = 'item'").withColumnRenamed("id", "item_id")
    for name, side in (("users", "user"), ("items", "item")):
        counts = stats.where(F.col("side") == side).select("id", F.col("total_ratings").alias("n"))
        write_table(indexing.dense_rank_ids(counts), f"{out_dir}/{name}")
    write_table(of_users.select(*features.USER_PROFILE), f"{out_dir}/user_profiles")
    write_table(features.profiles_from_stats(of_items, inp.products), f"{out_dir}/item_profiles")
    write_table(features.popularity_from_stats(of_items, inp.products), f"{out_dir}/popularity")
    c = inp.cutoff(exact=rel_err <= 0)
    indexed = indexing.encode_ids(inp.ratings, read_table(spark, f"{out_dir}/users"),
                                  read_table(spark, f"{out_dir}/items"))
    write_table(split.temporal_split(indexed, c).select(*INDEXED_COLUMNS, "split"), f"{out_dir}/indexed",
                partition_by=["split"])
    stored = stored_ratings(spark, out_dir)
    cutoff_row = split.cutoff_frame(spark, c).first()
    log.info("cutoff %s (%s)", cutoff_row["cutoff"], cutoff_row["cutoff_date"])
    for r in split.split_summary(stored).collect():
        log.info("%s: %s rows (%.1f%%)", r["split"], r["n_rows"], r["pct"] or 0.0)
    return stored


def add_to_features(spark: SparkSession, ratings: DataFrame, products: DataFrame, out_dir: str,
                    last_dir: str | None = None) -> DataFrame:
    """Write to ``out_dir`` the features in ``last_dir``, or none, with new
    ``ratings`` added: ``state``, ``users`` and ``items`` (dictionaries),
    ``user_profiles``, ``item_profiles`` and ``popularity``.  ``last_dir`` stays as it
    is, so a repeated or restarted update adds nothing twice.  Returns one row per
    user and product."""
    last = None if last_dir is None else read_table(spark, f"{last_dir}/state")
    write_table(growing.next_version(last, ratings), f"{out_dir}/state")
    found = growing.profiles(read_table(spark, f"{out_dir}/state"))
    for name, side in (("users", "user"), ("items", "item")):
        write_table(found.where(F.col("side") == side).select("id", "idx", F.col("n_ratings").alias("n")), f"{out_dir}/{name}")
    stats = found.withColumnRenamed("n_ratings", "total_ratings")
    of_users = stats.where("side = 'user'").withColumnRenamed("id", "user_id")
    of_items = stats.where("side = 'item'").withColumnRenamed("id", "item_id")
    write_table(of_users.select(*features.USER_PROFILE), f"{out_dir}/user_profiles")
    write_table(features.profiles_from_stats(of_items, products), f"{out_dir}/item_profiles")
    write_table(features.popularity_from_stats(of_items, products), f"{out_dir}/popularity")
    return found.drop("sum_ratings")


def update_features(spark: SparkSession, tables_dir: str, since: str = "2023-01-01T00:00:00",
                    out_dir: str | None = None) -> DataFrame:
    """Features of the reviews received before ``since`` (UTC), then one update with
    all others."""
    out_dir = out_dir or new_path(spark, "growing-features")
    inp, when = Inputs(spark, tables_dir), as_of_column(since)
    old, new = (inp.valid_reviews.where(c).select("user_id", "item_id", "rating", "ts")
                for c in (F.col("received_at") < when, F.col("received_at") >= when))
    add_to_features(spark, old, inp.products, f"{out_dir}/first")
    return add_to_features(spark, new, inp.products, f"{out_dir}/second", f"{out_dir}/first")


def stored_ratings(spark: SparkSession, out_dir: str, side: str | None = None) -> DataFrame:
    """The indexed ratings that the feature job stored, or only its ``train`` or
    ``test`` rows, of which no other files are read."""
    stored = spark.read.schema(INDEXED_SCHEMA).parquet(f"{out_dir}/indexed")
    return stored if side is None else stored.where(F.col("split") == side).drop("split")
