"""DuckDB reference queries for the training and test set jobs that use no random sampling."""

from pannier.plans.ratings_sql import RATED_TRIPLETS
from pannier.plans.shared_sql import kept, pairs, valid_lines_sql


def _split_stats_sql(side: str, lines: str) -> str:
    return f"""
        SELECT '{side}' AS side, *, n_pairs / nullif(n_baskets * n_products, 0) AS density
        FROM (SELECT count(*) AS n_rows FROM {lines}), (SELECT count(*) AS n_pairs FROM {pairs(lines)}),
             (SELECT count(DISTINCT basket_key) AS n_baskets, count(DISTINCT owner_key) AS n_owners,
                     count(DISTINCT product) AS n_products FROM {valid_lines_sql(lines)})"""


SPLIT_SHAPES = f"""
    {_split_stats_sql("train", "basket_lines")}
    UNION ALL {_split_stats_sql("test", "test_lines")}
    UNION ALL {_split_stats_sql("all", "(SELECT * FROM basket_lines UNION ALL SELECT * FROM test_lines)")}"""

LEAVE_LAST_OUT_SPLIT = f"""
    SELECT basket_key, product, owner_key, created_at,
           CASE row_number() OVER (PARTITION BY basket_key ORDER BY created_at DESC NULLS LAST, product)
               WHEN 1 THEN 'test' WHEN 2 THEN 'validation' ELSE 'train' END AS side
    FROM {kept("basket_lines")}"""

REMOVE_HOLDOUT = (
    "SELECT * FROM basket_lines ANTI JOIN test_lines USING (basket_key, product)"
)

INTERACTION_MATRIX = f"""
    WITH cells AS (
        SELECT *, dense_rank() OVER (ORDER BY basket_key) - 1 AS basket_id,
               dense_rank() OVER (ORDER BY product) - 1 AS product_id
        FROM ({RATED_TRIPLETS})
    )
    SELECT is_test, basket_id, basket_key, list(product_id ORDER BY product_id) AS product_ids,
           list(rating ORDER BY product_id) AS ratings
    FROM cells GROUP BY is_test, basket_id, basket_key"""
