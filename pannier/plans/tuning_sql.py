"""DuckDB reference queries for the jobs that process past trials and saved runs."""

from pannier.plans.shared_sql import BASKETS, PRODUCTS, dot_product_sql

_IS_ELIGIBLE_TRIAL = "ended_at IS NOT NULL AND isfinite(metrics['RMSE'])"

BEST_TRIAL = f"""
    WITH studies AS (
        SELECT experiment, study, count(*) AS n_trials, count(*) FILTER ({_IS_ELIGIBLE_TRIAL}) AS n_eligible
        FROM trial_results GROUP BY ALL
    ), winners AS (
        SELECT experiment, study, run_id, trial, metrics['RMSE'] AS rmse, params['k'] AS k,
               params['learning_rate'] AS learning_rate, params['lambda_reg'] AS lambda_reg
        FROM trial_results WHERE {_IS_ELIGIBLE_TRIAL}
        QUALIFY row_number() OVER (PARTITION BY experiment, study ORDER BY rmse, trial, run_id) = 1
    )
    SELECT * FROM studies LEFT JOIN winners USING (experiment, study)"""

HYPERPARAMETER_EFFECTS = rf"""
    WITH given AS (
        SELECT experiment, parameter, metrics['RMSE'] AS rmse, try_cast(params[parameter] AS DOUBLE) AS number
        FROM trial_results, unnest(['k', 'learning_rate', 'lambda_reg']) t(parameter)
        WHERE {_IS_ELIGIBLE_TRIAL} AND regexp_full_match(params[parameter], ' *\+?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
    )
    SELECT experiment, parameter,
           try_cast(CASE parameter WHEN 'k' THEN 5 * floor(number / 5) ELSE floor(log10(number)) END AS INT) AS bucket,
           count(*) AS n_trials, avg(rmse) AS mean_rmse, min(rmse) AS best_rmse
    FROM given WHERE number > 0 AND isfinite(number) GROUP BY ALL"""

LOG_RUNS = """
    WITH finished AS (SELECT * FROM trial_results WHERE ended_at IS NOT NULL),
    cleaned AS (
        SELECT run_id, experiment, regexp_replace(entry.key, '[@()]', '', 'g') AS name, entry.value AS value
        FROM finished, unnest(map_entries(metrics)) t(entry)
        QUALIFY row_number() OVER (PARTITION BY run_id, name ORDER BY entry.key DESC) = 1
    )
    SELECT run_id, 'param' AS kind, entry.key AS name, experiment, entry.value AS text_value,
           NULL::DOUBLE AS number_value
    FROM finished, unnest(map_entries(params)) t(entry)
    UNION ALL SELECT run_id, 'metric', name, experiment, NULL, value FROM cleaned
    UNION ALL SELECT run_id, 'metric', 'rmse', experiment, NULL, value FROM cleaned
    WHERE name = 'RMSE' AND run_id NOT IN (SELECT run_id FROM cleaned WHERE name = 'rmse')"""

PUBLISH_RUNS = f"""
    WITH parts AS (
        SELECT run_id, true AS is_basket, features, {dot_product_sql("features", "features")} AS squares FROM {BASKETS}
        UNION ALL SELECT run_id, false, features, {dot_product_sql("features", "features")} + bias * bias FROM {PRODUCTS}
    )
    SELECT run_id, max(len(features))::INT AS k,
           count(*) FILTER (is_basket) AS n_baskets,
           count(*) FILTER (is_basket AND features IS NULL) AS n_cold_baskets,
           count(*) FILTER (NOT is_basket) AS n_products,
           count(*) FILTER (NOT is_basket AND features IS NULL) AS n_cold_products,
           coalesce(sum(squares) FILTER (is_basket), 0) AS basket_square_sum,
           coalesce(sum(squares) FILTER (NOT is_basket), 0) AS product_square_sum
    FROM parts GROUP BY run_id"""
