"""Experiment analytics queries over the run log tables of a folder, and
appending runs to a log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import evaluate, experiments, split
from ratewise.plans.inputs import Inputs
from ratewise.session import new_path
from ratewise.sources import runlog


def _log(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    inp = Inputs(spark, tables_dir)
    return inp.table("runs"), inp.table("run_metrics")


def run_leaderboard(spark: SparkSession, tables_dir: str, experiment: str = "beauty/als") -> DataFrame:
    return experiments.leaderboard(*_log(spark, tables_dir), experiment)


def best_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experiments.best_runs(*_log(spark, tables_dir))


def learning_curve(spark: SparkSession, tables_dir: str, experiment: str = "beauty/neural") -> DataFrame:
    return experiments.learning_curve(*_log(spark, tables_dir), experiment)


def compare_models(spark: SparkSession, tables_dir: str, als_experiment: str = "beauty/als",
                   neural_experiment: str = "beauty/neural") -> DataFrame:
    return experiments.compare_models(*_log(spark, tables_dir), als_experiment, neural_experiment)


def experiment_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experiments.experiment_overview(*_log(spark, tables_dir))


def log_runs(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
             experiment: str = "beauty/baseline") -> DataFrame:
    """Copy the run log of the folder to ``out_dir`` and append one run: the
    item-mean baseline (each test rating predicted by its product's mean
    train rating) evaluated on the time split, with its errors at step 0.
    Returns the appended run's metric rows with the run's name and
    parameters."""
    out_dir = out_dir or new_path(spark, "runlog")
    runs, metrics = _log(spark, tables_dir)
    runlog.start_log(out_dir, runs, metrics)

    inp = Inputs(spark, tables_dir)
    c = inp.approx_cutoff
    train, test = split.train_rows(inp.ratings, c), split.test_rows(inp.ratings, c)
    means = train.groupBy("item_id").agg(F.avg("rating").alias("prediction"))
    m = evaluate.rating_errors(test.join(means, "item_id")).first()
    values = [("rmse", 0, m["rmse"]), ("mae", 0, m["mae"]), ("n_predictions", 0, m["n_rows"])]
    run_id = runlog.log_run(
        spark, out_dir, experiment, "item_mean",
        {"cutoff": c, "predictor": "item_mean"}, [(k, s, float(v)) for k, s, v in values if v is not None], job=out_dir)
    new_runs, new_metrics = runlog.read_log(spark, out_dir)
    return (new_metrics.where(F.col("run_id") == F.lit(run_id))
            .join(new_runs.select("run_id", "experiment", "run_name", "params"), "run_id")
            .select("run_id", "experiment", "run_name", "params", "metric", "step", "value"))
