"""Operator tests on small rows built here: a hand-worked case, laws,
brute-force versions and differential checks against Spark MLlib."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.functions.lists import ITEMS_TYPE
from ratewise.operators import evaluate, indexing, neural, scoring, serving, split, stats
from ratewise.sources import store as store_ops

# Hand-worked ratings made up for the test: (user_id, item_id, rating, ts).
HAND = [
    ("u1", "a", 5.0, 1000), ("u1", "b", 3.0, 2000), ("u2", "a", 4.0, 3000), ("u2", "b", 2.0, 4000),
    ("u3", "a", 1.0, 5000), ("u3", "d", 5.0, 6000), ("u2", "c", 5.0, 8000), ("u4", "b", 4.0, 8000),
    ("u1", "c", 4.0, 9000), ("u1", "c", 5.0, 10000),
]
RATINGS = "user_id string, item_id string, rating double, ts long"


@pytest.fixture(scope="module")
def hand(spark):
    return spark.createDataFrame(HAND, RATINGS)


@pytest.fixture(scope="module")
def hand_dicts(hand):
    users, items = indexing.fit_dictionaries(hand)
    return users.cache(), items.cache()


def test_matrix_and_cold_share(hand):
    m = stats.matrix_stats(hand).first()
    assert (m.n_total, m.n_users, m.n_items) == (10, 4, 4)
    assert m.density == pytest.approx(62.5)
    c = stats.cold_user_share(hand).first()
    assert (c.n_cold, c.n_users, c.pct_cold) == (2, 4, 50.0)


def test_dictionaries_order_by_count_then_id(hand_dicts):
    users, items = hand_dicts
    assert {r.id: r.idx for r in users.collect()} == {"u1": 0, "u2": 1, "u3": 2, "u4": 3}
    assert {r.id: r.idx for r in items.collect()} == {"a": 0, "b": 1, "c": 2, "d": 3}


def test_exact_cutoff_and_split(hand):
    c = split.exact_cutoff(hand, 0.8)
    assert c == 8000
    s = {r.split: r.n_rows for r in split.split_summary(split.temporal_split(hand, c)).collect()}
    assert s == {"train": 6, "test": 4}


def test_relevant_items_keep_repeats(hand, hand_dicts):
    users, items = hand_dicts
    test = split.test_rows(indexing.encode_ids(hand, users, items), 8000)
    rel = {r.user_idx: r.relevant_items for r in evaluate.relevant_items(test).collect()}
    assert rel == {0: [2, 2], 1: [2], 3: [1]}


def _lists(spark, rows):
    return spark.createDataFrame(
        [(u, [(i, 1.0) for i in items]) for u, items in rows],
        "user_idx int, recommendations array<struct<item_idx:int,rating:float>>")


def test_ranking_metrics_hand_case(spark, hand, hand_dicts):
    users, items = hand_dicts
    test = split.test_rows(indexing.encode_ids(hand, users, items), 8000)
    lists = _lists(spark, [(0, [2, 0]), (1, [0, 1]), (2, [0, 3])])
    per = {r.user_idx: (r.hits, r.precision_at_k, r.recall_at_k)
           for r in evaluate.ranking_per_user(lists, test, 2).collect()}
    assert per == {0: (1, 0.5, 0.5), 1: (0, 0.0, 0.0)}
    s = evaluate.ranking_summary(evaluate.ranking_per_user(lists, test, 2)).first()
    assert (s.n_users, s.precision_at_k, s.recall_at_k) == (2, 0.25, 0.25)


def test_cascade_tiers_hand_case(spark, hand, hand_dicts):
    users, items = hand_dicts
    when = dt.datetime(2023, 10, 1, tzinfo=dt.timezone.utc)
    later = when + dt.timedelta(days=7)
    # Stored lists and requests made up for the test.
    store = spark.createDataFrame([
        ("recs:als:u1", '[{"asin": "c", "score": 2.0}, {"asin": "a", "score": 1.0}]', when, later),
        ("recs:cold_start", '[{"asin": "c", "score": 2.8}, {"asin": "a", "score": 2.0}, {"asin": "b", "score": 1.8}]',
         when, later),
    ], "key string, value string, written_at timestamp, expires_at timestamp")
    requests = spark.createDataFrame(
        [(1, "u1", 2, when, "web"), (2, "u4", 2, when, "web"), (3, "u9", 2, when, "app"),
         (4, None, None, when, None), (5, "u1", -1, when, "web")],
        "request_id long, user_id string, top_k int, requested_at timestamp, channel string")
    dim = 2
    uv = users.select("idx", F.array(F.lit(1.0), F.col("idx").cast("double")).alias("vec"))
    iv = items.select("idx", F.array(F.col("idx").cast("double"), F.lit(1.0)).alias("vec"))
    head = neural.Head([np.ones((1, 2 * dim + 1))], [np.zeros(1)])
    model = serving.NeuralModel(uv, iv, head, users, items)
    out = {r.request_id: r for r in serving.serve(requests, store, model).collect()}
    assert out[1].source == "als" and [e.item_id for e in out[1]["items"]] == ["c", "a"]
    assert out[2].source == "neural" and out[2]["count"] == 2
    assert out[3].source == "cold_start" and [e.item_id for e in out[3]["items"]] == ["c", "a"]
    assert out[4].source == "cold_start" and out[4]["count"] == 3
    assert out[5].source == "rejected" and out[5]["count"] == 0


def test_dictionary_matches_string_indexer(spark, sf001):
    from pyspark.ml.feature import StringIndexer

    from ratewise.plans.inputs import Inputs

    ratings = Inputs(spark, sf001).ratings
    ours = {r.id: r.idx for r in indexing.fit_id_dictionary(ratings, "user_id", num_ranges=5).collect()}
    model = StringIndexer(inputCol="user_id", outputCol="i", stringOrderType="frequencyDesc").fit(ratings)
    theirs = {label: i for i, label in enumerate(model.labels)}
    assert ours == theirs


def test_dictionary_is_dense_whatever_the_ranges(spark, sf001):
    from ratewise.plans.inputs import Inputs

    ratings = Inputs(spark, sf001).ratings
    a = indexing.fit_id_dictionary(ratings, "item_id", num_ranges=1)
    b = indexing.fit_id_dictionary(ratings.repartition(13), "item_id", num_ranges=7)
    rows_a = sorted((r.id, r.idx) for r in a.collect())
    assert rows_a == sorted((r.id, r.idx) for r in b.collect())
    assert sorted(i for _, i in rows_a) == list(range(len(rows_a)))


def test_rating_errors_match_regression_evaluator(spark):
    from pyspark.ml.evaluation import RegressionEvaluator

    rng = np.random.default_rng(3)
    rows = [(float(r), float(p)) for r, p in zip(rng.integers(1, 6, 500), rng.normal(3, 1.5, 500))]
    df = spark.createDataFrame(rows, "rating double, prediction double")
    m = evaluate.rating_errors(df).first()
    ev = RegressionEvaluator(labelCol="rating", predictionCol="prediction")
    assert m.rmse == pytest.approx(ev.setMetricName("rmse").evaluate(df))
    assert m.mae == pytest.approx(ev.setMetricName("mae").evaluate(df))
    empty = evaluate.rating_errors(spark.createDataFrame([], "rating double, prediction double")).first()
    assert (empty.n_rows, empty.rmse, empty.mae) == (0, None, None)


def test_approx_cutoff_rank_error(spark, sf001):
    from ratewise.plans.inputs import Inputs

    ratings = Inputs(spark, sf001).ratings
    ts = np.sort(np.array([r.ts for r in ratings.select("ts").collect()]))
    n = len(ts)
    c = split.approx_cutoff(ratings, 0.8, 0.02)
    positions = np.nonzero(ts == c)[0] + 1
    assert len(positions) and np.min(np.abs(positions - 0.8 * n)) <= 0.02 * n
    exact = split.exact_cutoff(ratings, 0.8)
    assert exact == ts[math.ceil(0.8 * n) - 1]


def test_approx_distinct_within_five_percent(spark, sf001):
    from ratewise.plans.inputs import Inputs

    ratings = Inputs(spark, sf001).ratings
    a = stats.approx_matrix_stats(ratings).first()
    e = stats.matrix_stats(ratings).first()
    assert a.n_total == e.n_total
    assert abs(a.n_users - e.n_users) <= 0.05 * e.n_users
    assert abs(a.n_items - e.n_items) <= 0.05 * e.n_items


def _brute_top_k(U, uidx, V, vidx, k, scorer):
    S = scorer(U, V)
    out = {}
    for r, u in enumerate(uidx):
        order = sorted(range(len(vidx)), key=lambda j: (-S[r, j], vidx[j]))[:k]
        out[int(u)] = [(int(vidx[j]), float(S[r, j])) for j in order]
    return out


@pytest.mark.parametrize("which,broadcast", [("dot", True), ("head", True), ("dot", False)])
def test_block_top_k_equals_brute_force(spark, monkeypatch, which, broadcast):
    if not broadcast:
        monkeypatch.setattr(scoring, "BROADCAST_MAX_BYTES", 1000)
    rng = np.random.default_rng(7)
    # Small integer vectors make many tied scores.
    U = rng.integers(0, 3, (40, 4)).astype(float)
    V = rng.integers(0, 3, (75, 4)).astype(float)
    uidx = np.arange(40) * 3
    vidx = np.arange(75)
    head = neural.init_head(4, (5, 3), seed=1)
    scorer = scoring.dot_scorer if which == "dot" else neural.HeadScorer(head)
    users = spark.createDataFrame([(int(i), U[n].tolist()) for n, i in enumerate(uidx)], "idx int, vec array<double>")
    items = spark.createDataFrame([(int(i), V[n].tolist()) for n, i in enumerate(vidx)], "idx int, vec array<double>")
    got = scoring.top_k_lists(users, items, 6, scorer, user_block_rows=7, item_block_rows=11, user_chunk=3)
    got = {r.user_idx: [(e.item_idx, e.rating) for e in r.recommendations] for r in got.collect()}
    want = _brute_top_k(U, uidx, V, vidx, 6, scorer)
    assert got.keys() == want.keys()
    for u in want:
        assert [i for i, _ in got[u]] == [i for i, _ in want[u]]
        assert np.allclose([s for _, s in got[u]], [s for _, s in want[u]])


def test_head_scorer_equals_forward():
    rng = np.random.default_rng(0)
    head = neural.init_head(6, (8, 4), seed=2)
    U, V = rng.normal(size=(5, 6)), rng.normal(size=(9, 6))
    S = neural.HeadScorer(head)(U, V)
    for r in range(5):
        x = neural.pair_features_np(np.repeat(U[r:r + 1], 9, axis=0), V)
        assert np.allclose(S[r], head.forward(x))


def test_init_vectors_are_standard_normal_and_stable(spark):
    d = spark.range(0, 400).select(F.col("id").cast("int").alias("idx"))
    a = neural.init_vectors(d, "user", 64, seed=5)
    b = neural.init_vectors(d.repartition(7), "user", 64, seed=5)
    va = np.array([r.vec for r in a.orderBy("idx").collect()])
    vb = np.array([r.vec for r in b.orderBy("idx").collect()])
    assert np.array_equal(va, vb)
    assert abs(va.mean()) < 0.05 and abs(va.std() - 1.0) < 0.05
    other = np.array([r.vec for r in neural.init_vectors(d, "item", 64, seed=5).orderBy("idx").collect()])
    assert not np.array_equal(va, other)


def test_store_upsert_is_idempotent_and_keeps_other_keys(spark):
    t0 = dt.datetime(2023, 9, 1, tzinfo=dt.timezone.utc)
    # Store records made up for the test.
    old = spark.createDataFrame([("k1", "[]", t0, t0), ("k2", "[]", t0, None)],
                                "key string, value string, written_at timestamp, expires_at timestamp")
    new = spark.createDataFrame([("k2", '[{"asin": "x", "score": 1.0}]', None)],
                                "key string, value string, expires_at timestamp")
    when = F.lit(dt.datetime(2023, 10, 1, tzinfo=dt.timezone.utc))
    once = store_ops.publish_records(old, new, when)
    twice = store_ops.publish_records(once, new, when)
    rows = sorted((r.key, r.value) for r in once.collect())
    assert rows == [("k1", "[]"), ("k2", '[{"asin": "x", "score": 1.0}]')]
    assert sorted((r.key, r.value, r.written_at) for r in once.collect()) == \
        sorted((r.key, r.value, r.written_at) for r in twice.collect())


def test_truncate_rejects_negative_k(spark):
    store = spark.createDataFrame([], "key string, value string, written_at timestamp, expires_at timestamp")
    with pytest.raises(ValueError):
        serving.truncate_lists(store, -1)
    assert serving.popular_response(store, F.current_timestamp(), 5).first().source == "unavailable"


def test_decode_keeps_order_and_empty_lists(spark):
    users = spark.createDataFrame([("x", 0, 1), ("y", 1, 1)], "id string, idx int, n long")
    items = spark.createDataFrame([("p", 0, 1), ("q", 1, 1)], "id string, idx int, n long")
    lists = spark.createDataFrame(
        [(0, [(1, 2.0), (7, 1.5), (0, 1.0)]), (1, [(9, 1.0)]), (5, [(0, 1.0)])],
        "user_idx int, recommendations array<struct<item_idx:int,rating:float>>")
    got = {r.user_id: [(e.item_id, e.score) for e in r["items"]]
           for r in indexing.decode_lists(lists, users, items).collect()}
    assert got == {"x": [("q", 2.0), ("p", 1.0)], "y": []}


def test_items_type_is_declared():
    assert ITEMS_TYPE.startswith("array<struct<item_id")


def test_external_writer_gets_every_record_in_bounded_batches(spark, tmp_path):
    import json as _json
    import os
    import uuid

    # Records made up for the test.
    records = spark.range(2500).select(
        F.concat(F.lit("recs:als:u"), F.col("id").cast("string")).alias("key"),
        F.lit("[]").alias("value"), F.lit(None).cast("timestamp").alias("expires_at")).repartition(3)
    folder = str(tmp_path)

    def write_batch(batch):
        with open(os.path.join(folder, uuid.uuid4().hex + ".json"), "w") as fh:
            _json.dump([k for k, _, _ in batch], fh)

    store_ops.publish_with_writer(records, write_batch, batch_size=400)
    batches = [_json.load(open(os.path.join(folder, f))) for f in os.listdir(folder)]
    assert all(0 < len(b) <= 400 for b in batches)
    assert sorted(k for b in batches for k in b) == sorted(f"recs:als:u{i}" for i in range(2500))


def test_utc_dates_ignore_the_session_time_zone(spark, sf001):
    from ratewise.plans import serving as serving_plans

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted((str(r.expiry_date), r.kind, r.n_records)
                     for r in serving_plans.store_expiry_profile(spark, sf001).collect())
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        la = sorted((str(r.expiry_date), r.kind, r.n_records)
                    for r in serving_plans.store_expiry_profile(spark, sf001).collect())
        # 2021-10-01T00:00:00Z and one millisecond before it.
        days = [split.cutoff_frame(spark, c).first().cutoff_date for c in (1633046400000, 1633046399999)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == la
    assert days == ["2021-10-01", "2021-09-30"]
