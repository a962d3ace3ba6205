"""DuckDB reference queries for the serving jobs."""

from pannier.plans.shared_sql import (
    BASKETS,
    REQUESTS,
    TRAINED_BASKETS,
    TRAINED_PRODUCTS,
    answers,
    validate_requests_sql,
    dot_product_sql,
    filter_by_run_sql,
    pairs,
    ranked,
    ranking_sql,
    scores,
    with_served_run_sql,
    valid_lines_sql,
)

_RECOMMENDATION_COLUMNS = "rank, product_id, product AS product_name, score"


def _exclude_seen_sql(scores_sql: str, lines_table: str = "basket_lines") -> str:
    return f"(SELECT * FROM {scores_sql} ANTI JOIN {pairs(lines_table)} USING (basket_key, product))"


RECOMMEND_BASKETS = (
    f"SELECT basket_key, {_RECOMMENDATION_COLUMNS} FROM {ranking_sql()} WHERE rank <= 5"
)

RECOMMEND_UNSEEN = f"SELECT basket_key, {_RECOMMENDATION_COLUMNS} FROM {ranked(_exclude_seen_sql(scores(filter_by_run_sql(BASKETS))))} WHERE rank <= 5"

RECOMMEND_NEW_BASKETS = f"""
    WITH products AS {filter_by_run_sql(TRAINED_PRODUCTS)},
    held AS (
        SELECT basket_key, features
        FROM {pairs("line_feed")} ANTI JOIN {filter_by_run_sql(TRAINED_BASKETS)} USING (basket_key)
        LEFT JOIN products USING (product)
    ), scored AS (
        SELECT basket_key, product_id, product, count(held.features) AS n_known,
               bias + sum({dot_product_sql("held.features", "products.features")}) / greatest(n_known, 1) AS score
        FROM held, products GROUP BY basket_key, product_id, product, bias
    )
    SELECT basket_key, {_RECOMMENDATION_COLUMNS}, n_known FROM {ranked(_exclude_seen_sql("scored", "line_feed"))} WHERE rank <= 5"""

RECOMMEND_OWNERS = f"""
    WITH scored AS (
        SELECT owner_key, product_id, product, avg(score) AS score, count(*) AS n_baskets
        FROM (SELECT DISTINCT owner_key, basket_key FROM {valid_lines_sql("basket_lines")})
        JOIN {scores(filter_by_run_sql(TRAINED_BASKETS))} USING (basket_key) GROUP BY ALL
    )
    SELECT owner_key, {_RECOMMENDATION_COLUMNS}, n_baskets FROM {ranked("scored", "owner_key")} WHERE rank <= 5"""

PRODUCT_AUDIENCE = f"""
    SELECT product AS product_name, rank, basket_key, score
    FROM {ranked(_exclude_seen_sql(scores(filter_by_run_sql(TRAINED_BASKETS))), "product", "score DESC, basket_key")} WHERE rank <= 100"""

SCORE_CATALOGUE = f"""
    SELECT basket_key, product_id, score FROM {scores(filter_by_run_sql(BASKETS))} SEMI JOIN predict_requests USING (basket_key)"""

ENCODE_REQUESTS = f"""
    SELECT request_id, basket_key, basket_id, top_n, status,
           CASE WHEN basket_id IS NOT NULL THEN features IS NULL END AS is_cold
    FROM {validate_requests_sql(with_served_run_sql(REQUESTS))}"""

ANSWER_REQUESTS = f"""
    SELECT request_id, rank, basket_key, top_n, status, product_id, product_name, score
    FROM {answers(with_served_run_sql(REQUESTS))}"""
