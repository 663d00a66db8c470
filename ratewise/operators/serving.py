"""Answering recommendation requests, a whole table at a time.

Each request is answered by the first source that can: the user's stored
personal list (``als``), else neural scores over the whole catalogue when
the model knows the user (``neural``), else the stored popular list
(``cold_start``), else nothing (``unavailable``).  Sources are never mixed
or topped up.  A negative list length is ``rejected``; a missing one means
10.  Each tier only sees the requests the previous tiers left, so the
expensive neural tier scores only users without a live stored list.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.columns import live_at, round4
from ratewise.functions.lists import ITEMS_TYPE, empty_items, items_from_list, parse_list
from ratewise.operators import neural
from ratewise.operators.common import join_sized, merge_one_row
from ratewise.operators.scoring import top_k_arrays
from ratewise.session import shared_dir
from ratewise.sources.store import COLD_START_KEY, lookup_records

DEFAULT_K = 10
ANSWER_COLUMNS = ["request_id", "user_id", "source", "items", "count"]


@dataclass
class NeuralModel:
    """What the neural tier needs: vectors ``(idx, vec)`` of users and
    products, the head, and the two dictionaries ``(id, idx)``."""

    user_vecs: DataFrame
    item_vecs: DataFrame
    head: neural.Head
    users: DataFrame
    items: DataFrame


def request_k(top_k: str = "top_k", default: int = DEFAULT_K) -> Column:
    return F.coalesce(F.col(top_k), F.lit(default))


def known_users(requests: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Each request flagged ``known`` when its ``user_id`` equals (exactly)
    an id of ``user_ids``; null and empty ids are unknown."""
    ids = user_ids.select(F.col("user_id").alias("_uid")).where(F.col("_uid").isNotNull()).distinct() \
        .withColumn("_known", F.lit(True))
    joined = requests.join(ids, requests["user_id"] == ids["_uid"], "left")
    return joined.select("request_id", "user_id", F.coalesce("_known", F.lit(False)).alias("known"))


def neural_lists(model: NeuralModel, asking: DataFrame) -> DataFrame:
    """Each asking user's ``k`` best products, from ``(user_idx, k)``:
    ``(user_idx, items array<struct<item_id, score>>)``, ranked by score
    descending then product index, scores rounded to 4 decimals after ranking."""
    users = model.user_vecs.join(asking.select(F.col("user_idx").alias("idx"), "k"), "idx")
    items = model.item_vecs.join(model.items.select("idx", "id"), "idx")
    top = top_k_arrays(users, items, DEFAULT_K, neural.HeadScorer(model.head))
    return top.select("user_idx", F.transform(
        F.arrays_zip("ids", "scores"),
        lambda e: F.struct(e["ids"].alias("item_id"), round4(e["scores"]).alias("score"))).alias("items"))


def neural_recommend(requests: DataFrame, model: NeuralModel, k: int = DEFAULT_K) -> DataFrame:
    """Top-``k`` neural lists for each distinct requesting user known to the
    model (exact id match): ``(user_id, items)``."""
    u = model.users.select(F.col("id").alias("user_id"), F.col("idx").alias("user_idx"))
    asking = requests.select("user_id").where(F.col("user_id").isNotNull()).distinct().join(u, "user_id")
    lists = neural_lists(model, asking.withColumn("k", F.lit(k)))
    return asking.join(lists, "user_idx").select("user_id", "items")


def candidate_pairs(requests: DataFrame, users: DataFrame, n_items: int) -> DataFrame:
    """Every (known requesting user, dictionary product) pair, once.  The
    product indexes of a dictionary are dense (0..n-1), so each user row
    expands into its pairs on its own -- no join between the two sides."""
    u = users.select(F.col("id").alias("user_id"), F.col("idx").alias("user_idx"))
    asking = requests.select("user_id").where(F.col("user_id").isNotNull()).distinct().join(u, "user_id")
    products = F.sequence(F.lit(0), F.lit(n_items - 1)) if n_items > 0 else F.array()
    return asking.select("user_idx", F.explode(products.cast("array<int>")).alias("item_idx"))


def _answer(frame: DataFrame, source: Column | str, items: Column, keep: list[str]) -> DataFrame:
    src = F.lit(source) if isinstance(source, str) else source
    return frame.select("request_id", "user_id", *keep, src.alias("source"), items.cast(ITEMS_TYPE).alias("items"))


def serve(requests: DataFrame, store: DataFrame, model: NeuralModel | None = None,
          default_k: int = DEFAULT_K, keep: list[str] | None = None) -> DataFrame:
    """One answer per request: ``(request_id, user_id, source, items,
    count)`` plus the ``keep`` columns of the request.  Liveness of stored
    records is judged at each request's ``requested_at``."""
    keep = list(keep or [])
    req = requests.select("request_id", "user_id", "requested_at", *keep,
                          request_k("top_k", default_k).alias("_k"))
    rejected = req.where(F.col("_k") < 0)
    valid = req.where(F.col("_k") >= 0)

    # Every tier reads the lookup, so it is stored once.
    shared_dir(requests.sparkSession)
    looked = lookup_records(valid, store).withColumn("items", F.slice("items", F.lit(1), F.col("_k"))).checkpoint()
    als = _answer(looked.where("hit"), "als", F.col("items"), keep)
    misses = looked.where(~F.col("hit")).drop("hit", "items")

    answers = [als]
    if model is not None:
        u = model.users.select(F.col("id").alias("user_id"), F.col("idx").alias("user_idx"))
        known = misses.join(u, "user_id")
        # As many products as the user's longest request wants, and no other's.
        lists = neural_lists(model, known.groupBy("user_idx").agg(F.max("_k").alias("k")))
        with_lists = known.join(lists, "user_idx", "left")
        items = F.slice(F.coalesce("items", empty_items()), F.lit(1), F.col("_k"))
        answers.append(_answer(with_lists, "neural", items, keep))
        misses = misses.join(u.select("user_id"), "user_id", "left_anti")

    # The popular record (the latest written, should the key repeat) as one
    # scalar subquery: evaluated once, no join with the requests.
    cold = store.where(F.col("key") == F.lit(COLD_START_KEY)).agg(F.max_by(
        F.struct(F.col("expires_at").alias("e"), items_from_list(parse_list("value")).alias("l")),
        F.col("written_at")).alias("_c")).scalar()
    ok = cold["l"].isNotNull() & live_at(cold["e"], F.col("requested_at"))
    answers.append(_answer(
        misses, F.when(ok, F.lit("cold_start")).otherwise(F.lit("unavailable")),
        F.when(ok, F.slice(cold["l"], 1, F.col("_k"))).otherwise(empty_items()), keep))
    answers.append(_answer(rejected, "rejected", empty_items(), keep))

    out = answers[0]
    for a in answers[1:]:
        out = out.unionByName(a)
    return out.select("request_id", "user_id", "source", "items",
                      F.size("items").cast("int").alias("count"), *keep)


def popular_response(store: DataFrame, as_of: Column, k: int = DEFAULT_K) -> DataFrame:
    """The answer for an anonymous visitor: the first ``k`` entries of the
    live popular record, else ``unavailable`` with no items."""
    if k < 0:
        raise ValueError("k must not be negative")
    cold = store.where(F.col("key") == F.lit(COLD_START_KEY)).where(live_at("expires_at", as_of)) \
        .select(parse_list("value").alias("_l")).where(F.col("_l").isNotNull())
    found = cold.agg(F.first("_l", ignorenulls=True).alias("_l"))
    ok = F.col("_l").isNotNull()
    items = F.when(ok, F.slice(items_from_list(F.col("_l")), 1, k)).otherwise(empty_items())
    return found.select(
        F.lit("anonymous").alias("user_id"),
        F.when(ok, F.lit("cold_start")).otherwise(F.lit("unavailable")).alias("source"),
        items.alias("items"),
    ).select("user_id", "source", "items", F.size("items").cast("int").alias("count"))


def truncate_lists(store: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """First ``k`` entries of every stored list and their number (null for
    unreadable records; expiry ignored)."""
    if k < 0:
        raise ValueError("k must not be negative")
    parsed = store.select("key", parse_list("value").alias("_l"))
    items = F.slice(items_from_list(F.col("_l")), 1, k)
    return parsed.select("key", items.alias("items"),
                         F.when(F.col("_l").isNotNull(), F.size(items)).cast("int").alias("count"))


def ranked_rows(store: DataFrame) -> DataFrame:
    """One row per entry of every readable stored list, with its 1-based rank."""
    parsed = store.select("key", parse_list("value").alias("_l")).where(F.col("_l").isNotNull())
    flat = parsed.select("key", F.posexplode("_l").alias("_p", "_e"))
    return flat.select("key", (F.col("_p") + 1).cast("int").alias("rank"),
                       F.col("_e.asin").alias("item_id"), F.col("_e.score").alias("score"))


def answer_rows(answers: DataFrame) -> DataFrame:
    """One row per recommended product of every answer, with its rank and
    the score rounded to 4 decimals."""
    flat = answers.select("request_id", "source", F.posexplode("items").alias("_p", "_e"))
    return flat.select("request_id", "source", (F.col("_p") + 1).cast("int").alias("rank"),
                       F.col("_e.item_id").alias("item_id"), round4(F.col("_e.score")).alias("score"))


def product_exposure(answers: DataFrame, ratings: DataFrame, products: DataFrame) -> DataFrame:
    """How many answers from each source show a product, beside its number of ratings,
    for every product that is listed, rated or shown.

    An answer counts once for a product, however often its list repeats it.  Every
    input is counted where it lies, and only counts are shuffled."""
    shown = answers.select("source", F.explode(F.array_distinct("items.item_id")).alias("item_id")).where("item_id is not null")
    rows = shown.unionByName(ratings.select("item_id", F.lit("rating").alias("source"))).unionByName(
        products.select("item_id", F.lit("catalogue").alias("source")))
    counts = rows.groupBy("item_id").agg(
        *[F.count_if(F.col("source") == s).alias(f"n_{s}") for s in ("als", "neural", "cold_start")],
        F.count_if(F.col("source") == "rating").alias("n_ratings"))
    return counts.select("item_id", "n_als", "n_neural", "n_cold_start",
                         (F.col("n_als") + F.col("n_neural") + F.col("n_cold_start")).alias("n_shown"), "n_ratings")


def serving_stats(ratings: DataFrame, store: DataFrame, as_of: Column) -> DataFrame:
    """Users and products known, live and expired stored records, and
    whether the popular record is live."""
    known = ratings.agg(F.count_distinct("user_id").alias("n_users"),
                        F.count_distinct("item_id").alias("n_items"))
    live = live_at("expires_at", as_of)
    keys = store.agg(
        F.count_if(live).alias("n_live_keys"),
        F.count_if(~live).alias("n_expired_keys"),
        F.max(F.when((F.col("key") == F.lit(COLD_START_KEY)) & live, F.lit(True))).alias("has_cold_start"),
    )
    s = merge_one_row(known, keys)
    return s.select("n_users", "n_items", "n_live_keys", "n_expired_keys",
                    F.coalesce("has_cold_start", F.lit(False)).alias("has_cold_start"))


def source_mix(answers: DataFrame) -> DataFrame:
    """Requests per (channel, source) with their share of the channel and
    the mean number of items returned."""
    counts = answers.groupBy("channel", "source").agg(
        F.count(F.lit(1)).alias("n_requests"), F.avg("count").alias("avg_count"))
    per_channel = F.sum("n_requests").over(Window.partitionBy("channel"))
    return counts.select("channel", "source", "n_requests",
                         (F.col("n_requests") * F.lit(100.0) / per_channel).alias("pct"), "avg_count")


def store_expiry_profile(store: DataFrame, as_of: Column) -> DataFrame:
    """Per UTC day, how many stored records live at ``as_of`` expire that
    day (records without expiry under a null day), to plan the next export
    before the store goes cold.  Personal and popular records are counted
    apart."""
    live = store.where(live_at("expires_at", as_of))
    kind = F.when(F.col("key") == F.lit(COLD_START_KEY), F.lit("popular")).otherwise(F.lit("personal"))
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("expires_at") / F.lit(86_400_000_000)).cast("int"))
    return live.groupBy(utc_day.alias("expiry_date"), kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("n_records"))


def audit_lists(store: DataFrame, products: DataFrame) -> DataFrame:
    """Per stored record: whether its list is ``readable``, its length
    ``n_items``, its entries that ``products`` lacks (``n_unlisted``) and its
    entries beyond the first of each product (``n_repeated``); the counts of
    unreadable records are null.

    Only products missing from the catalogue are joined back to the lists, so
    popular products that it has never gather in one task.  Lists are counted before
    that join, so only counts are shuffled.
    """
    parsed = store.select("key", parse_list("value")["asin"].alias("_ids"))
    entries = parsed.select("key", F.explode("_ids").alias("item_id")).where(F.col("item_id").isNotNull())
    missing = entries.select("item_id").distinct().join(products.select("item_id"), "item_id", "left_anti")
    unlisted = join_sized(entries, missing, "item_id", "inner").groupBy("key").agg(F.count(F.lit(1)).alias("_n"))
    n = F.size("_ids")
    nameless = n - F.size(F.array_compact("_ids"))
    readable = F.col("_ids").isNotNull()
    counted = parsed.select(
        "key", readable.alias("readable"), F.when(readable, n).cast("int").alias("n_items"), nameless.alias("_nameless"),
        F.when(readable, n - F.size(F.array_distinct("_ids"))).cast("int").alias("n_repeated"))
    return counted.join(unlisted, "key", "left").select(
        "key", "readable", "n_items",
        F.when(F.col("readable"), F.coalesce("_n", F.lit(0)) + F.col("_nameless")).cast("int").alias("n_unlisted"),
        "n_repeated")
