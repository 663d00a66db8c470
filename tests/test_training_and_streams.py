"""Neural training (gradient check, planted data, sharding), stream restarts
and the resumable refresh chain."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ratewise.operators import evaluate, neural
from ratewise.plans.inputs import Inputs
from ratewise.streaming import ingest
from tests.conftest import data_dir


def _planted(spark, n_users=80, n_items=50, n_rows=4000, seed=11):
    """Seeded low-rank ratings with noise, and the two dictionaries."""
    rng = np.random.default_rng(seed)
    pu, pv = rng.normal(size=(n_users, 2)), rng.normal(size=(n_items, 2))
    u = rng.integers(0, n_users, n_rows)
    i = rng.integers(0, n_items, n_rows)
    r = np.clip(3.0 + 1.2 * np.einsum("ij,ij->i", pu[u], pv[i]) + rng.normal(0, 0.2, n_rows), 1, 5)
    rows = spark.createDataFrame([(int(a), int(b), float(c)) for a, b, c in zip(u, i, r)],
                                 "user_idx int, item_idx int, rating double")
    users = spark.range(n_users).select(F.col("id").cast("int").alias("idx"))
    items = spark.range(n_items).select(F.col("id").cast("int").alias("idx"))
    return rows, users, items


def _train_rmse(res, rows):
    pred = neural.predict(rows, neural.vectors_of(res.vectors, "user"), neural.vectors_of(res.vectors, "item"),
                          res.head)
    return evaluate.rating_errors(pred).first().rmse


def _split_feed(src: str, parts: int) -> list[str]:
    """Copies of a table's rows in ``parts`` files, in arrival order."""
    table = pq.read_table(src).sort_by("received_at")
    folder = tempfile.mkdtemp(prefix="feed-")
    step = -(-table.num_rows // parts)
    paths = []
    for p in range(parts):
        path = os.path.join(folder, f"part-{p}.parquet")
        pq.write_table(table.slice(p * step, step), path)
        paths.append(path)
    return paths


def _multiset(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def test_ingest_stream_restarts_without_loss_or_repeats(spark):
    paths = _split_feed(os.path.join(data_dir("sf0.001"), "reviews.parquet"), 3)
    feed = tempfile.mkdtemp(prefix="feed-live-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    os.replace(paths[0], os.path.join(feed, "a.parquet"))
    ingest.run_ingest(spark, feed, out, max_files_per_trigger=1)
    first = ingest.stored_ratings(spark, out).count()
    os.replace(paths[1], os.path.join(feed, "b.parquet"))
    os.replace(paths[2], os.path.join(feed, "c.parquet"))
    ingest.run_ingest(spark, feed, out, max_files_per_trigger=1)
    ingest.run_ingest(spark, feed, out, max_files_per_trigger=1)
    batch = Inputs(spark, data_dir("sf0.001")).valid_reviews
    got = ingest.stored_ratings(spark, out)
    assert 0 < first < got.count()
    assert _multiset(got) == _multiset(batch)


def test_serving_stream_answers_each_request_once(spark):
    from ratewise.operators import serving
    from ratewise.streaming import serve as serve_stream

    small = data_dir("sf0.001")
    inp = Inputs(spark, small)
    users, items = inp.users, inp.items
    uv = users.select("idx", F.array(F.lit(1.0), (F.col("idx") % 7).cast("double")).alias("vec"))
    iv = items.select("idx", F.array((F.col("idx") % 5).cast("double"), F.lit(1.0)).alias("vec"))
    head = neural.Head([np.ones((1, 5))], [np.zeros(1)])
    model = serving.NeuralModel(uv, iv, head, users, items)
    store = inp.table("cache_entries")

    table = pq.read_table(os.path.join(small, "requests.parquet")).sort_by("requested_at")
    feed = tempfile.mkdtemp(prefix="requests-")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(feed, "a.parquet"))
    out = tempfile.mkdtemp(prefix="answers-")
    serve_stream.run_serving(spark, feed, store, model, out, max_files_per_trigger=1)
    pq.write_table(table.slice(half), os.path.join(feed, "b.parquet"))
    serve_stream.run_serving(spark, feed, store, model, out, max_files_per_trigger=1)
    serve_stream.run_serving(spark, feed, store, model, out, max_files_per_trigger=1)
    got = serve_stream.answers(spark, out)
    want = serving.serve(inp.table("requests"), store, model).select(*serving.ANSWER_COLUMNS)
    assert got.count() == got.select("request_id").distinct().count() == table.num_rows
    assert _multiset(got) == _multiset(want)


def test_stored_models_predict_the_same(spark):
    from ratewise.plans import models

    small = data_dir("sf0.001")
    a = models.als_model_io(spark, small).first()
    assert a.n_predictions > 0 and a.max_abs_diff == 0.0 and a.n_unmatched == 0
    n = models.neural_model_io(spark, small).first()
    assert n.n_predictions > 0 and n.max_abs_diff == 0.0 and n.n_unmatched == 0
