"""DuckDB reference queries for the request history and prediction log jobs."""

from pannier.plans.shared_sql import (
    ALL_LINES,
    REQUESTS,
    answers,
    ranked,
    with_served_run_sql,
    valid_lines_sql,
)

_NUMBERS = "('BIGINT', 'UBIGINT', 'DOUBLE')"

_LOG_ENTRIES = f"""(
    WITH documents AS (SELECT *, CASE WHEN json_valid(prediction) THEN prediction::JSON END AS doc FROM prediction_log),
    objects AS (
        SELECT *, try_cast(doc -> 'product_name' AS MAP(TEXT, JSON)) AS names,
               try_cast(doc -> 'score' AS MAP(TEXT, JSON)) AS scores,
               try_cast(doc -> 'product_id' AS MAP(TEXT, JSON)) AS ids
        FROM documents
    ), entries AS (
        SELECT log_key, logged_at, basket_key, names[entry] ->> '$' AS product,
               CASE WHEN json_type(scores[entry]) IN {_NUMBERS} THEN scores[entry]::DOUBLE END AS score,
               CASE WHEN ids IS NULL THEN try_cast(entry AS DECIMAL(38, 18))
                    WHEN json_type(ids[entry]) IN {_NUMBERS} THEN try_cast(ids[entry]::TEXT AS DECIMAL(38, 18))
               END AS number
        FROM objects, unnest(map_keys(names)) t(entry) WHERE json_type(names[entry]) = 'VARCHAR'
    )
    SELECT *, CASE WHEN number = floor(number) THEN try_cast(number AS BIGINT) END AS product_id FROM entries)"""

_LOGGED_PRODUCTS = f"(SELECT DISTINCT log_key, product FROM {_LOG_ENTRIES})"

FLATTEN_PREDICTION_LOG = f"""
    SELECT log_key, rank, logged_at, basket_key, product_id, product AS product_name, score
    FROM {ranked(_LOG_ENTRIES, "log_key", "score DESC NULLS LAST, product_id NULLS LAST, product")}"""

REPLAY_PREDICTION_LOG = f"""
    WITH logged AS {_LOGGED_PRODUCTS},
    replayed AS (SELECT log_key, status, product_name AS product FROM {answers(with_served_run_sql("prediction_log"), "log_key")})
    SELECT log_key, status, coalesce(n, 0)::INT AS n_logged, count(replayed.product)::INT AS n_replayed,
           count(logged.product)::INT AS n_common
    FROM replayed LEFT JOIN logged USING (log_key, product)
    LEFT JOIN (SELECT log_key, count(*) AS n FROM logged GROUP BY ALL) USING (log_key)
    GROUP BY log_key, status, n"""

LOGGED_UPTAKE = f"""
    WITH added AS (SELECT basket_key, product, min(created_at) AS added_at FROM {valid_lines_sql("basket_lines")} GROUP BY ALL)
    SELECT date_trunc('month', logged_at)::DATE AS month, count(DISTINCT log_key) AS n_answers,
           count(product) AS n_offers, count(*) FILTER (added_at <= logged_at) AS n_held,
           count(*) FILTER (added_at > logged_at AND added_at <= logged_at + INTERVAL 24 HOUR) AS n_taken,
           n_taken / nullif(n_offers - n_held, 0) AS uptake
    FROM prediction_log LEFT JOIN {_LOGGED_PRODUCTS} USING (log_key) LEFT JOIN added USING (basket_key, product)
    GROUP BY month"""

REQUEST_BASKET_CONTENTS = f"""
    SELECT request_id, r.basket_key, count(DISTINCT product) AS n_products,
           list_sort(list_distinct(list(product))) AS products, max(created_at) AS last_added_at
    FROM {REQUESTS} r LEFT JOIN {valid_lines_sql(ALL_LINES)} l ON l.basket_key = r.basket_key AND created_at <= requested_at
    GROUP BY request_id, r.basket_key"""
