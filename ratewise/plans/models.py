"""Model jobs over a folder of input tables: the factorisation job (grid
search, run logging, ranking metrics, stored lists) and the neural job
(seeded vectors, distributed training, per-epoch metrics, stored model)."""

from __future__ import annotations

import logging
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import als, evaluate, experiments, neural, neural_train, split
from ratewise.plans.inputs import Inputs
from ratewise.session import new_path
from ratewise.sources import runlog
from ratewise.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

ALS_EXPERIMENT = "beauty/als"
NEURAL_EXPERIMENT = "beauty/neural"


def _splits(inp: Inputs, exact: bool = True) -> tuple[DataFrame, DataFrame]:
    c = inp.cutoff(exact)
    return split.train_rows(inp.indexed, c), split.test_rows(inp.indexed, c)


# ------------------------------------------------------------ ground truth


def relevant_items(spark: SparkSession, tables_dir: str, threshold: float = 4.0) -> DataFrame:
    """Per user, the test products rated at least ``threshold`` (exact cutoff)."""
    _, test = _splits(Inputs(spark, tables_dir), exact=True)
    return evaluate.relevant_items(test, threshold)


def cold_start_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    c = inp.exact_cutoff
    return evaluate.cold_start_coverage(split.train_rows(inp.ratings, c), split.test_rows(inp.ratings, c))


def item_cold_start_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per main category, the test ratings of products without a train rating."""
    inp = Inputs(spark, tables_dir)
    c = inp.exact_cutoff
    return evaluate.item_cold_start_coverage(split.train_rows(inp.ratings, c), split.test_rows(inp.ratings, c),
                                             inp.products)


def baseline_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of the global-mean and product-mean predictors on the test
    slice (exact cutoff)."""
    inp = Inputs(spark, tables_dir)
    c = inp.exact_cutoff
    return evaluate.baseline_errors(split.train_rows(inp.ratings, c), split.test_rows(inp.ratings, c))


# ------------------------------------------------------------ factorisation


def als_fit(spark: SparkSession, tables_dir: str, rank: int = 50, reg_param: float = 0.1,
            max_iter: int = als.MAX_ITER, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Fit one setting on train and save the model; returns the factor
    tables ``(side, idx, features)``."""
    out_dir = out_dir or new_path(spark, "als-fit")
    train, _ = _splits(Inputs(spark, tables_dir))
    model = als.fit(train, rank, reg_param, max_iter, seed)
    model.write().overwrite().save(f"{out_dir}/model")
    return als.factor_tables(model)


def _grid(spark: SparkSession, train: DataFrame, test: DataFrame, seed: int, log_dir: str,
          model_dir: str | None, job: str):
    train = train.select("user_idx", "item_idx", "rating").persist()
    test = test.select("user_idx", "item_idx", "rating").persist()

    def on_run(rank, reg, model, m):
        name = als.run_name(rank, reg)
        if model_dir:
            model.write().overwrite().save(f"{model_dir}/{name}")
        runlog.log_run(spark, log_dir, ALS_EXPERIMENT, name,
                       {"rank": rank, "regParam": reg, "maxIter": als.MAX_ITER},
                       [(k, 0, float(m[k])) for k in ("rmse", "mae") if m[k] is not None], job=job)

    result = als.grid_search(train, test, als.GRID, als.MAX_ITER, seed, on_run)
    return train, test, result


def als_grid_search(spark: SparkSession, tables_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """The four settings with their test errors and the winner; every
    setting is logged as a run."""
    out_dir = out_dir or new_path(spark, "als-grid")
    train, test = _splits(Inputs(spark, tables_dir))
    train, test, result = _grid(spark, train, test, seed, f"{out_dir}/runlog", None, out_dir)
    out = result.results.drop("run_name")
    write_table(out, f"{out_dir}/results")
    train.unpersist()
    test.unpersist()
    return read_table(spark, f"{out_dir}/results")


def train_als(spark: SparkSession, tables_dir: str, seed: int = 42, out_dir: str | None = None,
              k_eval: int = 10, k_store: int = 100) -> DataFrame:
    """The factorisation job over a folder of tables; see ``train_als_on``."""
    out_dir = out_dir or new_path(spark, "train-als")
    inp = Inputs(spark, tables_dir)
    train, test = _splits(inp)
    return train_als_on(spark, train, test, inp.items, out_dir, f"{out_dir}/runlog", seed, k_eval, k_store)


def train_als_on(spark: SparkSession, train: DataFrame, test: DataFrame, items: DataFrame, out_dir: str,
                 log_dir: str, seed: int = 42, k_eval: int = 10, k_store: int = 100) -> DataFrame:
    """The factorisation job.  Logs one run per setting to ``log_dir`` and
    stores below ``out_dir``: ``models/<run name>`` and ``models/best``,
    ``ranking`` (mean precision and recall at ``k_eval`` of the best model) and
    ``lists`` (top ``k_store`` products of every train user, with their ids from
    the dictionary ``items``).  Returns one row per setting."""
    train, test, result = _grid(spark, train, test, seed, log_dir, f"{out_dir}/models", out_dir)
    result.best_model.write().overwrite().save(f"{out_dir}/models/best")
    f = als.factor_tables(result.best_model)
    uf, itf = als.side(f, "user"), als.side(f, "item").join(items.select("idx", "id"), "idx")
    # One scoring pass: the stored lists hold k_store entries, and their
    # first k_eval entries are the lists the ranking metrics need.
    write_table(als.recommend(uf, itf, max(k_store, k_eval)), f"{out_dir}/lists")
    lists = read_table(spark, f"{out_dir}/lists")
    ranking = evaluate.ranking_summary(evaluate.ranking_per_user(lists, test, k_eval))
    write_table(ranking, f"{out_dir}/ranking")
    r = read_table(spark, f"{out_dir}/ranking").first()
    log.info("best model: precision@%d %s, recall@%d %s", k_eval, r["precision_at_k"], k_eval, r["recall_at_k"])
    write_table(result.results, f"{out_dir}/results")
    train.unpersist()
    test.unpersist()
    return read_table(spark, f"{out_dir}/results")


def als_model_io(spark: SparkSession, tables_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Fit each setting, save and reload it, and score the test rows with both
    models: per setting one row with the rows scored and the largest difference
    (0.0 when unchanged)."""
    out_dir = out_dir or new_path(spark, "als-io")
    train, test = _splits(Inputs(spark, tables_dir))
    write_table(train.select("user_idx", "item_idx", "rating"), f"{out_dir}/train")
    write_table(test.select("user_idx", "item_idx", "rating", F.monotonically_increasing_id().alias("_row")),
                f"{out_dir}/test")
    train, test = read_table(spark, f"{out_dir}/train"), read_table(spark, f"{out_dir}/test")
    for rank, reg_param in als.GRID:
        name = als.run_name(rank, reg_param)
        model = als.fit(train, rank, reg_param, als.MAX_ITER, seed)
        model.write().overwrite().save(f"{out_dir}/models/{name}")
        before = model.transform(test).select("_row", F.col("prediction").alias("_a"))
        after = ALSModel.load(f"{out_dir}/models/{name}").transform(test) \
            .select("_row", F.col("prediction").alias("_b"))
        write_table(before.join(after, "_row", "full").agg(
            F.lit(name).alias("run_name"),
            F.count(F.lit(1)).alias("n_predictions"),
            F.coalesce(F.max(F.abs(F.col("_a") - F.col("_b"))), F.lit(0.0)).cast("double").alias("max_abs_diff"),
            F.count_if(F.col("_a").isNull() | F.col("_b").isNull()).alias("n_unmatched"),
        ), f"{out_dir}/check/setting={name}")
    return read_table(spark, f"{out_dir}/check").drop("setting")


# ------------------------------------------------------------ neural model


def neural_init(spark: SparkSession, tables_dir: str, dim: int = 64, seed: int = 42) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return neural.init_vectors(inp.users, "user", dim, seed).unionByName(
        neural.init_vectors(inp.items, "item", dim, seed))


def _neural_fit(spark: SparkSession, tables_dir: str, cfg: neural_train.TrainConfig, out_dir: str,
                on_epoch=None):
    inp = Inputs(spark, tables_dir)
    train, test = _splits(inp)
    return inp, neural_train.fit(train, test, inp.users, inp.items, f"{out_dir}/state", cfg, on_epoch)


def neural_fit(spark: SparkSession, tables_dir: str, seed: int = 42, epochs: int = 10,
               out_dir: str | None = None) -> DataFrame:
    """Train and store the model (vectors and head) below ``out_dir``;
    returns the last epoch's vectors ``(side, idx, vec)``."""
    out_dir = out_dir or new_path(spark, "neural-fit")
    cfg = neural_train.TrainConfig(seed=seed, epochs=epochs)
    _, res = _neural_fit(spark, tables_dir, cfg, out_dir)
    neural.save_model(spark, res.vectors, res.head, f"{out_dir}/model")
    return read_table(spark, f"{out_dir}/model/vectors")


def neural_epoch_metrics(spark: SparkSession, tables_dir: str, seed: int = 42, epochs: int = 10,
                         out_dir: str | None = None) -> DataFrame:
    """Per-epoch errors of a neural fit, each epoch logged as a step of a run."""
    out_dir = out_dir or new_path(spark, "neural-epochs")
    cfg = neural_train.TrainConfig(seed=seed, epochs=epochs)
    _, res = _neural_fit(spark, tables_dir, cfg, out_dir)
    _log_neural(spark, f"{out_dir}/runlog", cfg, res.epochs, out_dir)
    return res.epochs


def _log_neural(spark: SparkSession, log_dir: str, cfg: neural_train.TrainConfig, epochs: DataFrame,
                job: str) -> str:
    values = []
    for r in epochs.collect():
        for k in ("train_rmse", "val_rmse", "val_mae"):
            if r[k] is not None:
                values.append((k, int(r["epoch"]), float(r[k])))
    return runlog.log_run(
        spark, log_dir, NEURAL_EXPERIMENT, f"neural_d{cfg.dim}",
        {"embedding_dim": cfg.dim, "epochs": cfg.epochs, "batch_size": cfg.batch_size, "lr": cfg.lr,
         "seed": cfg.seed}, values, job=job)


def train_neural(spark: SparkSession, tables_dir: str, seed: int = 42, epochs: int = 10,
                 out_dir: str | None = None) -> DataFrame:
    """The neural job over a folder of tables, with the folder's run log as
    the log to append to and compare against; see ``train_neural_on``."""
    out_dir = out_dir or new_path(spark, "train-neural")
    inp = Inputs(spark, tables_dir)
    train, test = _splits(inp)
    log_dir = f"{out_dir}/runlog"
    runlog.start_log(log_dir, inp.table("runs"), inp.table("run_metrics"))
    cfg = neural_train.TrainConfig(seed=seed, epochs=epochs)
    return train_neural_on(spark, train, test, inp.users, inp.items, out_dir, log_dir, cfg)


def train_neural_on(spark: SparkSession, train: DataFrame, test: DataFrame, users: DataFrame, items: DataFrame,
                    out_dir: str, log_dir: str, cfg: neural_train.TrainConfig) -> DataFrame:
    """The neural job: train (resuming from ``out_dir/state``), log the run
    with per-epoch metrics to ``log_dir``, store the last epoch's model in
    ``out_dir/model`` and the comparison of this run with the best factorisation
    run in ``out_dir/comparison``.  Returns one row per epoch."""
    res = neural_train.fit(train, test, users, items, f"{out_dir}/state", cfg)
    neural.save_model(spark, res.vectors, res.head, f"{out_dir}/model")
    run_id = _log_neural(spark, log_dir, cfg, res.epochs, out_dir)
    runs, metrics = runlog.read_log(spark, log_dir)
    runs = runs.where((F.col("experiment") == ALS_EXPERIMENT) | (F.col("run_id") == run_id))
    write_table(experiments.compare_models(runs, metrics, ALS_EXPERIMENT, NEURAL_EXPERIMENT), f"{out_dir}/comparison")
    for r in read_table(spark, f"{out_dir}/comparison").collect():
        log.info("%s run %s rmse %s winner %s gain %s%%", r["model"], r["run_id"], r["rmse"], r["is_winner"],
                 r["gain_pct"])
    return res.epochs.select("epoch", "train_rmse", "val_rmse", "val_mae")


def neural_model_io(spark: SparkSession, tables_dir: str, seed: int = 42, epochs: int = 10,
                    out_dir: str | None = None) -> DataFrame:
    """Train, store vectors and head as tables, reload them and score
    every test row with both: one row with the rows scored and the largest
    difference (0.0 when unchanged)."""
    out_dir = out_dir or new_path(spark, "neural-io")
    cfg = neural_train.TrainConfig(seed=seed, epochs=epochs)
    inp, res = _neural_fit(spark, tables_dir, cfg, out_dir)
    neural.save_model(spark, res.vectors, res.head, f"{out_dir}/model")
    vectors, head = neural.load_model(spark, f"{out_dir}/model")
    _, test = _splits(inp)
    pairs = test.select("user_idx", "item_idx", F.monotonically_increasing_id().alias("_row"))
    write_table(pairs, f"{out_dir}/pairs")
    pairs = read_table(spark, f"{out_dir}/pairs")
    a = neural.predict(pairs, neural.vectors_of(res.vectors, "user"), neural.vectors_of(res.vectors, "item"),
                       res.head).select("_row", F.col("prediction").alias("_a"))
    b = neural.predict(pairs, neural.vectors_of(vectors, "user"), neural.vectors_of(vectors, "item"),
                       head).select("_row", F.col("prediction").alias("_b"))
    return a.join(b, "_row", "full").agg(
        F.count(F.lit(1)).alias("n_predictions"),
        F.coalesce(F.max(F.abs(F.col("_a") - F.col("_b"))), F.lit(0.0)).alias("max_abs_diff"),
        F.count_if(F.col("_a").isNull() | F.col("_b").isNull()).alias("n_unmatched"))



# ------------------------------------------------------------ both models


def popular_lists(train: DataFrame, users: DataFrame, k: int) -> DataFrame:
    """The same list for each of ``users(user_idx)``: the ``k`` products with the
    highest sum of train ratings, ties by id."""
    top = train.groupBy("item_idx", "item_id").agg(F.sum("rating").alias("score")).orderBy(F.desc("score"), "item_id").limit(k)
    entries = [F.struct(F.lit(r["item_idx"]).alias("item_idx"), F.lit(r["score"]).alias("rating")) for r in top.collect()]
    return users.select("user_idx", F.array(*entries).alias("recommendations"))


def compare_trained_models(spark: SparkSession, train: DataFrame, test: DataFrame, als_dir: str, neural_dir: str,
                           k: int = 10) -> DataFrame:
    """Rating errors and ranking quality of the models that ``train_als_on`` and
    ``train_neural_on`` stored, and of the popular list as the floor.

    Errors cover the test rows whose user and product both have a train row, and
    ranking the users with a train row and a test row rated 4 or more, the same for
    every model.  The popular list predicts no ratings."""
    warm = test.join(train.select("user_idx").distinct(), "user_idx", "left_semi").join(
        train.select("item_idx").distinct(), "item_idx", "left_semi")
    users = evaluate.evaluated_users(train, test).checkpoint()
    factors = als.factor_tables(ALSModel.load(f"{als_dir}/models/best"))
    vectors, head = neural.load_model(spark, f"{neural_dir}/model")
    user_vecs, item_vecs = neural.vectors_of(vectors, "user"), neural.vectors_of(vectors, "item")
    asking = user_vecs.join(users.select(F.col("user_idx").alias("idx")), "idx", "left_semi")
    offered = item_vecs.join(train.select(F.col("item_idx").alias("idx")).distinct(), "idx", "left_semi")
    found = {
        "als": (als.predict(warm, als.side(factors, "user"), als.side(factors, "item")),
                read_table(spark, f"{als_dir}/lists").join(users, "user_idx", "left_semi")),
        "neural": (neural.predict(warm, user_vecs, item_vecs, head), neural.recommend(asking, offered, head, k)),
        "popular": (warm.withColumn("prediction", F.lit(None).cast("double")), popular_lists(train, users, k)),
    }
    rows = []
    for model, (predicted, lists) in found.items():
        errors = evaluate.rating_errors(predicted).first()
        ranking = evaluate.ranking_summary(evaluate.ranking_per_user(lists, test, k)).first()
        rows.append((model, *errors, *ranking))
    return spark.createDataFrame(rows, f"model string, n_rows long, rmse double, mae double, n_users long, "
                                       f"precision_at_{k} double, recall_at_{k} double")


def evaluate_trained_models(spark: SparkSession, tables_dir: str, seed: int = 42, epochs: int = 10,
                            out_dir: str | None = None) -> DataFrame:
    """Train both models and compare them; see ``compare_trained_models``."""
    out_dir = out_dir or new_path(spark, "evaluate-models")
    inp = Inputs(spark, tables_dir)
    for name, rows in zip(("train", "test"), _splits(inp)):
        write_table(rows, f"{out_dir}/{name}")
    train, test = read_table(spark, f"{out_dir}/train"), read_table(spark, f"{out_dir}/test")
    cfg = neural_train.TrainConfig(seed=seed, epochs=epochs)
    train_als_on(spark, train, test, inp.items, f"{out_dir}/als", f"{out_dir}/runlog", seed)
    train_neural_on(spark, train, test, inp.users, inp.items, f"{out_dir}/neural", f"{out_dir}/runlog", cfg)
    return compare_trained_models(spark, train, test, f"{out_dir}/als", f"{out_dir}/neural")
