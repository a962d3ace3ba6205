"""DuckDB reference queries for the monitoring jobs."""

from pannier.plans.shared_sql import (
    BASKETS,
    PRODUCTS,
    filter_by_run_sql,
    pairs,
    ranking_sql,
    valid_lines_sql,
)
from pannier.settings import PREVIOUS_RUN, SERVED_RUN


def _top_ten_sql(run_id: str) -> str:
    return f"""(
        SELECT basket_key, list(product ORDER BY rank) AS top FROM {ranking_sql(run_id)} WHERE rank <= 10 GROUP BY ALL)"""


CATALOGUE_EXPOSURE = f"""
    WITH held AS (
        SELECT product, count(*) AS n
        FROM {pairs("basket_lines")} SEMI JOIN {filter_by_run_sql("basket_codes")} USING (basket_key) GROUP BY ALL
    )
    SELECT product_id, product AS product_name, count(*) FILTER (rank = 1) AS n_first, count(rank) AS n_top5,
           avg(rank) AS mean_rank, coalesce(n, 0) AS n_holding
    FROM {filter_by_run_sql("product_codes")}
    LEFT JOIN (SELECT product_id, rank FROM {ranking_sql()} WHERE rank <= 5) USING (product_id)
    LEFT JOIN held USING (product)
    GROUP BY product_id, product, n"""

RECOMMENDATION_CHURN = f"""
    SELECT basket_key, len(list_intersect(o.top, n.top))::INT AS n_common,
           n_common / len(list_distinct(o.top || n.top)) AS jaccard, o.top[1] AS old_first, n.top[1] AS new_first
    FROM {_top_ten_sql(PREVIOUS_RUN)} o JOIN {_top_ten_sql(SERVED_RUN)} n USING (basket_key)"""

COLD_START_REPORT = f"""
    SELECT run_id, arrived_at::DATE AS day,
           CASE WHEN basket_id IS NULL THEN 'unknown' WHEN b.features IS NULL THEN 'cold' ELSE 'trained' END
               AS basket_state,
           CASE WHEN product_id IS NULL THEN 'unknown' WHEN p.features IS NULL THEN 'cold' ELSE 'trained' END
               AS product_state,
           count(*) AS n_lines, count(DISTINCT basket_key) AS n_baskets
    FROM (SELECT * FROM {valid_lines_sql("line_feed")}, (SELECT DISTINCT run_id FROM product_factors))
    LEFT JOIN {BASKETS} b USING (run_id, basket_key) LEFT JOIN {PRODUCTS} p USING (run_id, product)
    GROUP BY ALL"""
