"""DuckDB reference queries for the exploration jobs that have exact results."""

from pannier.plans.shared_sql import TRAINED_PRODUCTS, dot_product_sql, pairs, ranked

PRODUCT_PAIRS = f"""
    WITH held AS (SELECT *, count(*) OVER (PARTITION BY product) AS n FROM {pairs("basket_lines")})
    SELECT a.product, b.product AS other_product, count(*) AS n_both, count(*) / a.n AS confidence,
           count(*) / a.n / (b.n / (SELECT count(DISTINCT basket_key) FROM held)) AS lift
    FROM held a JOIN held b ON a.basket_key = b.basket_key AND a.product <> b.product
    GROUP BY a.product, b.product, a.n, b.n"""

SIMILAR_PRODUCTS = f"""
    WITH products AS (SELECT *, sqrt({dot_product_sql("features", "features")}) AS length FROM {TRAINED_PRODUCTS} WHERE length > 0),
    cosines AS (
        SELECT run_id, a.product AS product_name, b.product AS neighbor_name, b.product_id,
               {dot_product_sql("a.features", "b.features")} / (a.length * b.length) AS similarity
        FROM products a JOIN products b USING (run_id) WHERE a.product <> b.product
    )
    SELECT run_id, product_name, rank, neighbor_name, similarity
    FROM {ranked("cosines", "run_id, product_name", "similarity DESC, product_id")} WHERE rank <= 10"""
