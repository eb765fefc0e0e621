"""Train ``pyspark.ml`` regressors on the cluster and export them for recursive forecasting."""

from __future__ import annotations

import math
from dataclasses import dataclass
from random import Random

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    GBTRegressor,
    LinearRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.errors import ConfigError
from gridtide.forecasting.predictors import LinearPredictor, Predictor, TreePredictor
from gridtide.forecasting.training_set import TrainingSet
from gridtide.operators.history import SERIES_KEY
from gridtide.sources.locations import new_step_folder
from gridtide.threads import WeightedSemaphore
from gridtide.tuning import get_max_cached_rows, estimate_tasks_per_fit

_TREE_MODELS = (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    RandomForestRegressionModel,
)
_N_SPLIT_BUCKETS = 1000
_TREES_PER_BATCH = 10

# Every task is serialized with all trees since the last checkpoint, so long intervals are slow on
# small datasets. Large datasets use Spark's longer default, as checkpoints write a record per row.
_TREES_PER_CHECKPOINT = 3

# Boosting caches about 250 bytes per row and scans the cache for every level of every tree. Limit
# concurrent fits so that they do not evict each other's cached data to disk.
_CACHE_BUDGET = WeightedSemaphore()


@dataclass(frozen=True)
class SparkRegressor:
    """Wrapper for a linear or tree-based ``pyspark.ml`` regressor.

    Attributes:
        estimator: The configured estimator. Its column parameters are set during ``fit``.
        validation_fraction: Fraction of rows held out for early stopping (boosting only). The
            split is hash-based, so it is deterministic across runs.
    """

    estimator: Estimator
    validation_fraction: float = 0.0

    def fit(self, training_set: TrainingSet) -> Predictor:
        """Fit one global model across all series. With no training rows, the model predicts 0."""
        df = training_set.rows()
        spark, n_rows = df.sparkSession, df.count()
        if not n_rows:
            return LinearPredictor(0.0, np.zeros(len(training_set.features)))

        # Repartition to avoid skew: each partition is cached as one block and every pass waits for
        # the largest. Sort so that random sampling is reproducible across reruns and task retries.
        n_tasks = estimate_tasks_per_fit(spark, n_rows, training_set.concurrent_fits)
        if n_tasks > 1:
            df = df.repartition(n_tasks, *SERIES_KEY)
            df = df.sortWithinPartitions(*self._row_order(training_set))

        estimator = (
            self.estimator.copy()
            .setFeaturesCol("_features")
            .setLabelCol(training_set.target)
        )
        is_single_task_gbt = n_tasks == 1 and isinstance(estimator, GBTRegressor)
        if is_single_task_gbt and not estimator.isSet("checkpointInterval"):
            estimator = estimator.setCheckpointInterval(_TREES_PER_CHECKPOINT)
        if self.validation_fraction:
            bucket = F.pmod(F.xxhash64(*SERIES_KEY), F.lit(_N_SPLIT_BUCKETS))
            df = df.withColumn(
                "_validates", bucket < self.validation_fraction * _N_SPLIT_BUCKETS
            )
            estimator = estimator.setValidationIndicatorCol("_validates")
        assembler = VectorAssembler(
            inputCols=training_set.features, outputCol="_features"
        )
        assembled_df = assembler.transform(df)
        with _CACHE_BUDGET.take(n_rows, out_of=get_max_cached_rows(spark)):
            if n_tasks > 1 and isinstance(estimator, RandomForestRegressor):
                return _fit_forest_in_batches(estimator, assembled_df)
            model = estimator.fit(assembled_df)
        return export_model(spark, model)

    def _row_order(self, training_set: TrainingSet) -> list[str]:
        """Return sort columns that give a deterministic row order with no ties.

        Boosting traverses from the root for every row at each level of each tree. Rows with the
        same timestamp share calendar and weather features, so sorting by time makes adjacent rows
        likely to take the same branches.
        """
        if isinstance(self.estimator, GBTRegressor):
            return ["ds", *training_set.features, "unique_id"]
        return [training_set.target, *SERIES_KEY]


def export_model(spark: SparkSession, model: Model) -> Predictor:
    """Convert a fitted Spark ML model to a predictor that produces the same predictions."""
    if isinstance(model, LinearRegressionModel):
        return LinearPredictor(model.intercept, model.coefficients.toArray())
    if isinstance(model, _TREE_MODELS):
        return _export_trees(spark, model)
    raise ConfigError(f"{type(model).__name__} is neither a linear nor a tree model")


def _fit_forest_in_batches(
    forest: RandomForestRegressor, training_df: DataFrame
) -> TreePredictor:
    """Fit a random forest in batches of trees, each using all rows and its own seed.

    Spark caches a sample count per row and tree, and every row updates a histogram in every tree.
    For a full forest on a large dataset, the counts exceed memory and the histograms the CPU cache.
    """
    spark = training_df.sparkSession
    n_trees = forest.getNumTrees()
    rng = Random(forest.getSeed())
    batch_predictors = []
    training_df.persist()
    try:
        for tree_indices in np.array_split(
            range(n_trees), math.ceil(n_trees / _TREES_PER_BATCH)
        ):
            batch_estimator = (
                forest.copy()
                .setNumTrees(len(tree_indices))
                .setSeed(rng.getrandbits(62))
            )
            batch_predictors.append(
                export_model(spark, batch_estimator.fit(training_df))
            )
    finally:
        training_df.unpersist()
    return TreePredictor.of_forests(batch_predictors)


def _tree_weights(model: Model) -> np.ndarray:
    if isinstance(model, DecisionTreeRegressionModel):
        return np.ones(1)
    weights = np.asarray(model.treeWeights)
    return (
        weights / len(weights)
        if isinstance(model, RandomForestRegressionModel)
        else weights
    )


def _export_trees(spark: SparkSession, model: Model) -> TreePredictor:
    """Save the model and collect its tree nodes. The node count is bounded by hyperparameters."""
    model_dir = new_step_folder(spark)
    model.save(model_dir.path)
    nodes_df = spark.read.parquet((model_dir / "data").path)
    if isinstance(model, DecisionTreeRegressionModel):
        nodes_df = nodes_df.withColumn("treeID", F.lit(0))
    else:
        nodes_df = nodes_df.select("treeID", "nodeData.*")
    table = nodes_df.select(
        "treeID",
        "id",
        "prediction",
        "leftChild",
        "rightChild",
        F.greatest("split.featureIndex", F.lit(0)).alias("feature"),
        F.coalesce(F.get("split.leftCategoriesOrThreshold", 0), F.lit(0.0)).alias(
            "threshold"
        ),
    ).toArrow()
    table = table.sort_by([("treeID", "ascending"), ("id", "ascending")])
    nodes = {name: table[name].to_numpy() for name in table.column_names}

    # Node IDs start at 0 in each tree, so a node's index minus its ID is the index of its root.
    node_idx = np.arange(table.num_rows)
    root_idx = node_idx - nodes["id"]
    is_leaf = nodes["leftChild"] < 0
    return TreePredictor(
        roots=np.unique(root_idx),
        feature=nodes["feature"],
        threshold=nodes["threshold"],
        left=np.where(is_leaf, node_idx, root_idx + nodes["leftChild"]),
        right=np.where(is_leaf, node_idx, root_idx + nodes["rightChild"]),
        value=nodes["prediction"] * _tree_weights(model)[nodes["treeID"]],
    )
