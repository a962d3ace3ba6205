"""DuckDB SQL for the expected output of each streaming job after all input has been processed."""

from pannier.plans.ingestion_sql import ACCEPTED
from pannier.plans.serving_sql import ANSWER_REQUESTS
from pannier.plans.shared_sql import (
    ALL_LINES,
    LINE_COLUMNS_SQL,
    REQUESTS,
    answers,
    validate_requests_sql,
    kept,
    ratings,
    with_served_run_sql,
    valid_lines_sql,
)

STREAM_EXPORT_INGEST = f"SELECT file_name, arrived_at::DATE AS arrival_day, {LINE_COLUMNS_SQL} FROM {ACCEPTED}"

STREAM_DEDUP_LINES = f"""
    WITH dated AS (
        SELECT *, min(arrived_at) OVER (PARTITION BY basket_key, product) AS first_arrived_at FROM {valid_lines_sql("line_feed")}
    )
    SELECT {LINE_COLUMNS_SQL}, first_arrived_at FROM {kept("dated")}"""

STREAM_OWNER_RATINGS = f"SELECT * FROM {ratings(kept(ALL_LINES))}"

STREAM_RECOMMENDATIONS = ANSWER_REQUESTS

STREAM_MODEL_ROLLOVER = f"""
    WITH saved AS (SELECT run_id, ended_at FROM trial_results SEMI JOIN product_factors USING (run_id)),
    assigned AS (
        SELECT * FROM {REQUESTS} LEFT JOIN saved ON ended_at <= requested_at
        QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ended_at DESC, run_id DESC) = 1
    )
    SELECT request_id, rank, run_id, status, product_name, score FROM {answers("assigned")}"""

STREAM_REQUEST_HEALTH = f"""
    SELECT date_trunc('hour', requested_at) AS hour_start, count(*) AS n_requests,
           count(*) FILTER (status = 'unknown_basket') AS n_unknown,
           count(*) FILTER (status = 'invalid_top_n') AS n_invalid,
           count(*) FILTER (status = 'ok' AND features IS NULL) AS n_cold,
           count(*) FILTER (status = 'ok' AND features IS NOT NULL) AS n_trained,
           n_unknown / n_requests AS unknown_share
    FROM {validate_requests_sql(with_served_run_sql(REQUESTS))} GROUP BY hour_start"""

STREAM_REQUEST_SESSIONS = f"""
    WITH paused AS (
        SELECT *, requested_at - lag(requested_at) OVER (PARTITION BY basket_key ORDER BY requested_at) AS pause
        FROM {REQUESTS} WHERE basket_key IS NOT NULL
    ), numbered AS (
        SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY basket_key ORDER BY requested_at) AS n
        FROM paused
    )
    SELECT basket_key, min(requested_at) AS first_at, max(requested_at) AS last_at, count(*) AS n_requests,
           max(top_n) AS max_top_n
    FROM numbered GROUP BY basket_key, n"""

STREAM_UPTAKE = f"""
    SELECT request_id, rank, offer.basket_key, product_name, min(created_at) AS added_at
    FROM {answers(with_served_run_sql(REQUESTS))} offer
    JOIN {valid_lines_sql("line_feed")} line ON line.basket_key = offer.basket_key AND product = product_name
    WHERE created_at > requested_at AND created_at <= requested_at + INTERVAL 1 HOUR
    GROUP BY ALL"""
