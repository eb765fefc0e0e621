"""Parsing of the JSON documents logged by training runs.

Documents are parsed as ``variant``, which preserves each value's JSON type: a score stored as a
string is not treated as numeric, and one malformed field does not affect the others as it would
with ``from_json``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.forecasting.transforms import (
    DEFAULT_WINDOW_SIZE,
    ExpandingMean,
    RollingMean,
)
from gridtide.functions.columns import first_matching_label
from gridtide.operators.keys import keep_last
from gridtide.operators.series import OrderedSeries, Tally


def get_latest_runs(records: DataFrame) -> DataFrame:
    """Return the ``model_name`` and parsed ``document`` of the latest valid record per run."""
    valid_df = records.filter(_rejection_reason().isNull())
    latest_df = keep_last(valid_df.drop("logged_at"), ["run_id"], ["record_id"])
    return latest_df.select(
        "run_id", "model_name", F.parse_json("metrics_json").alias("document")
    )


def get_malformed_records(records: DataFrame) -> DataFrame:
    """Return records that are not a valid JSON object with a numeric ``rmse``, with a reason."""
    return records.withColumn("reason", _rejection_reason()).filter(
        F.col("reason").isNotNull()
    )


def flatten_runs(runs: DataFrame) -> DataFrame:
    """Flatten runs into typed columns; ``score`` is the test RMSE, falling back to the CV RMSE."""
    document = F.col("document")
    lags = F.try_variant_get(document, "$.forecast_config.lags", "array<variant>")
    return runs.select(
        "run_id",
        "model_name",
        *(
            _text(document, name).alias(name)
            for name in ("best_alias", "best_model_type")
        ),
        *(
            _get_numeric_field(document, name).alias(name)
            for name in ("rmse", "mae", "rmse_test", "mae_test")
        ),
        F.try_variant_get(document, "$.forecast_config.h", "int").alias("horizon"),
        F.array_size(lags).alias("n_lags"),
    ).withColumn("score", F.coalesce("rmse_test", "rmse"))


def rank_candidates(runs: DataFrame) -> DataFrame:
    """Rank each run's candidates by ascending RMSE, using an array sort within each row."""

    def to_sort_key(entry: Column) -> Column:
        rmse = _get_numeric_field(entry["value"], "rmse")
        return F.struct(
            rmse.isNull().alias("is_unscored"),
            rmse.alias("rmse"),
            entry["key"].alias("alias"),
            _get_numeric_field(entry["value"], "mae").alias("mae"),
        )

    entries = F.map_entries(
        _get_map_field(F.col("document"), "all_candidates_cv_metrics")
    )
    return (
        runs.withColumn("ranked", F.sort_array(F.transform(entries, to_sort_key)))
        .withColumn("lowest", F.get("ranked", 0)["rmse"])
        .select("run_id", "lowest", F.posexplode("ranked"))
        .select(
            "run_id",
            "col.alias",
            "col.rmse",
            "col.mae",
            (F.col("pos") + 1).alias("place"),
            (F.col("col.rmse") - F.col("lowest")).alias("rmse_behind"),
        )
    )


def check_lag_transforms(runs: DataFrame) -> DataFrame:
    """Return one row per configured lag transform, with its validation ``status``."""
    transforms_by_lag = _get_map_field(
        F.col("document"), "forecast_config.lag_transforms"
    )
    items = F.try_variant_get("items", "$", "array<variant>")
    transform_type = F.lower(_text(F.col("item"), "type"))
    window_size = F.coalesce(
        F.try_variant_get("item", "$.window_size", "int"), F.lit(DEFAULT_WINDOW_SIZE)
    )
    error_conditions = {
        "bad_lag": ~F.col("lag_key").rlike(r"\A[0-9]+\z"),
        "no_type": transform_type.isNull(),
        "unknown_type": ~transform_type.isin(
            ExpandingMean.type_key(), RollingMean.type_key()
        ),
    }
    return (
        runs.select("run_id", F.explode(transforms_by_lag).alias("lag_key", "items"))
        .select("run_id", "lag_key", F.posexplode(items).alias("index", "item"))
        .select(
            "run_id",
            "lag_key",
            (F.col("index") + 1).alias("item_no"),
            transform_type.alias("transform_type"),
            F.when(transform_type == RollingMean.type_key(), window_size).alias(
                "window_size"
            ),
            first_matching_label(error_conditions, "ok").alias("status"),
        )
    )


def replay_promotions(scores: OrderedSeries) -> DataFrame:
    """Replay each model's runs in order, accepting those with a new lowest ``score``.

    The incumbent for each run is therefore a running minimum, so no iteration is needed.
    """
    incumbent = F.col("incumbent")
    return (
        scores.preceding(incumbent=Tally.min(F.struct("score", "run_id")))
        .with_columns(
            accepted=incumbent.isNull() | (F.col("score") < incumbent["score"])
        )
        .running(model_version=Tally.count_if(F.col("accepted")))
        .rows()
        .select(
            "run_id",
            "model_name",
            "score",
            "accepted",
            incumbent["run_id"].alias("incumbent_run_id"),
            incumbent["score"].alias("incumbent_score"),
            "model_version",
        )
    )


def _rejection_reason() -> Column:
    raw_json = F.col("metrics_json")
    # The parser stops after the first value. Wrapping the document in an array forces it to reach
    # the sentinel element, which confirms that there is no trailing content.
    wrapped = F.try_parse_json(F.concat(F.lit("["), raw_json, F.lit(', "end"]')))
    is_valid_json = F.try_variant_get(wrapped, "$[1]", "string").eqNullSafe("end")
    error_conditions = {
        "no_document": raw_json.isNull(),
        "not_json": ~is_valid_json,
        "no_rmse": _get_numeric_field(F.try_parse_json(raw_json), "rmse").isNull(),
    }
    return first_matching_label(error_conditions)


def _get_numeric_field(variant: Column, field: str) -> Column:
    value = F.try_variant_get(variant, f"$.{field}", "variant")
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, value.try_cast("double"))


def _text(variant: Column, field: str) -> Column:
    return F.try_variant_get(variant, f"$.{field}", "string")


def _get_map_field(variant: Column, field: str) -> Column:
    return F.try_variant_get(variant, f"$.{field}", "map<string, variant>")
