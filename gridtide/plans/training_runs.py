"""Queries over the training run log: model metrics, candidate rankings and promotions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.operators.keys import keep_last
from gridtide.operators.run_records import (
    check_lag_transforms,
    get_latest_runs,
    flatten_runs,
    rank_candidates,
    replay_promotions,
    get_malformed_records,
)
from gridtide.operators.series import OrderedSeries
from gridtide.sources.runs import JobRun
from gridtide.sources.snapshots import materialize
from gridtide.sources.tables import read_table
from gridtide.threads import run_concurrently


def run_records_flatten(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one typed row per training run and quarantine malformed records."""
    records_df = read_table(spark, tables_dir, "run_records")
    with JobRun(spark, "run_records_flatten", output_dir) as run:
        table = run.table("training_runs", ["run_id"])
        run_concurrently(
            spark,
            lambda: table.replace(flatten_runs(get_latest_runs(records_df))),
            lambda: run.quarantine("records", get_malformed_records(records_df)),
        )
    return table.read()


def run_candidate_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank each run's candidates by cross-validation RMSE, with the difference from the best."""
    return rank_candidates(
        get_latest_runs(read_table(spark, tables_dir, "run_records"))
    )


def run_lag_transform_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each run's configured lag transforms with their validation status."""
    return check_lag_transforms(
        get_latest_runs(read_table(spark, tables_dir, "run_records"))
    )


def champion_history(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each run's incumbent and promotion result, and write each model's current champion."""
    runs_df = flatten_runs(
        get_latest_runs(read_table(spark, tables_dir, "run_records"))
    )
    named_runs_df = runs_df.filter(F.col("model_name").isNotNull())
    scores = materialize(named_runs_df.select("run_id", "model_name", "score"))
    ordered_runs = OrderedSeries.of(
        scores.rows, ["model_name"], ["run_id"], longest=scores.n_rows
    )
    history_df = replay_promotions(ordered_runs)
    promoted_df = history_df.filter("accepted").select(
        "model_name", "run_id", "score", "model_version"
    )
    with JobRun(spark, "champion_history", output_dir) as run:
        champions_df = keep_last(promoted_df, ["model_name"], ["run_id"])
        run.report(
            models=run.table("champions", ["model_name"]).replace(champions_df).n_rows
        )
    return history_df
