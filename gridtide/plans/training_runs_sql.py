"""DuckDB SQL equivalents of the queries in ``training_runs``."""


def _json_number_sql(json_expr: str, field: str) -> str:
    is_number = (
        f"json_type({json_expr}, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    )
    return f"(CASE WHEN {is_number} THEN json_extract_string({json_expr}, '$.{field}')::DOUBLE END)"


_RUNS = f"""
runs AS (
    SELECT *, coalesce({_json_number_sql("doc", "rmse_test")}, {_json_number_sql("doc", "rmse")}) AS score
    FROM (
        SELECT *, (CASE WHEN json_valid(metrics_json) THEN metrics_json END)::JSON AS doc
        FROM run_records)
    WHERE {_json_number_sql("doc", "rmse")} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY record_id DESC) = 1)"""

RUN_RECORDS_FLATTEN = f"""
WITH {_RUNS}
SELECT run_id, model_name, doc ->> 'best_alias' AS best_alias,
       doc ->> 'best_model_type' AS best_model_type,
       {_json_number_sql("doc", "rmse")} AS rmse, {_json_number_sql("doc", "mae")} AS mae,
       {_json_number_sql("doc", "rmse_test")} AS rmse_test, {_json_number_sql("doc", "mae_test")} AS mae_test,
       {_json_number_sql("doc", "forecast_config.h")}::INT AS horizon,
       CASE WHEN json_type(doc, '$.forecast_config.lags') = 'ARRAY'
            THEN json_array_length(doc, '$.forecast_config.lags')::INT END AS n_lags,
       score
FROM runs"""

RUN_CANDIDATE_RANKING = f"""
WITH {_RUNS},
entries AS (
    SELECT run_id, e.key AS alias, {_json_number_sql("e.value", "rmse")} AS rmse,
           {_json_number_sql("e.value", "mae")} AS mae
    FROM runs, json_each(doc, '$.all_candidates_cv_metrics') e
    WHERE json_type(doc, '$.all_candidates_cv_metrics') = 'OBJECT')
SELECT *, (row_number() OVER (PARTITION BY run_id ORDER BY rmse NULLS LAST, alias))::INT AS place,
       rmse - min(rmse) OVER (PARTITION BY run_id) AS rmse_behind
FROM entries"""

RUN_LAG_TRANSFORM_CHECK = f"""
WITH {_RUNS}
SELECT run_id, l.key AS lag_key, i.key::INT + 1 AS item_no,
       lower(i.value ->> 'type') AS transform_type,
       CASE WHEN transform_type = 'rollingmean'
            THEN coalesce((i.value ->> 'window_size')::INT, 24) END AS window_size,
       CASE WHEN NOT regexp_full_match(lag_key, '[0-9]+') THEN 'bad_lag'
            WHEN transform_type IS NULL THEN 'no_type'
            WHEN transform_type NOT IN ('expandingmean', 'rollingmean') THEN 'unknown_type'
            ELSE 'ok' END AS status
FROM runs, json_each(doc, '$.forecast_config.lag_transforms') l, json_each(l.value) i
WHERE json_type(doc, '$.forecast_config.lag_transforms') = 'OBJECT' AND l.type = 'ARRAY'"""

CHAMPION_HISTORY = f"""
WITH {_RUNS},
judged AS (
    SELECT run_id, model_name, score, NOT EXISTS (
        SELECT 1 FROM runs e
        WHERE e.model_name = r.model_name AND e.run_id < r.run_id AND e.score <= r.score
    ) AS accepted
    FROM runs r WHERE model_name IS NOT NULL)
SELECT r.*, max(c.run_id) AS incumbent_run_id, arg_max(c.score, c.run_id) AS incumbent_score,
       count(c.run_id) + r.accepted::INT AS model_version
FROM judged r
LEFT JOIN judged c ON c.model_name = r.model_name AND c.run_id < r.run_id AND c.accepted
GROUP BY 1, 2, 3, 4"""
