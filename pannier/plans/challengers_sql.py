"""DuckDB reference queries for the recommenders that require no training."""

from pannier.plans.shared_sql import kept, pairs, ranked, ratings

BOUGHT_TOGETHER_RECOMMEND = f"""
    WITH held AS {pairs("basket_lines")},
    together AS (
        SELECT a.product AS own, b.product, count(*) AS n_both FROM held a JOIN held b USING (basket_key) GROUP BY ALL
    ), scored AS (
        SELECT basket_key, together.product, sum(n_both)::BIGINT AS score
        FROM held JOIN together ON own = held.product GROUP BY ALL
    ), candidates AS (SELECT * FROM scored ANTI JOIN held USING (basket_key, product))
    SELECT basket_key, rank, product, score FROM {ranked("candidates", order="score DESC, product")} WHERE rank <= 5"""

OWNER_HABIT_RECOMMEND = f"""
    WITH lines AS {kept("basket_lines")},
    owners AS (
        SELECT basket_key, owner_key FROM lines GROUP BY basket_key, owner_key
        QUALIFY row_number() OVER (PARTITION BY basket_key ORDER BY count(*) DESC, owner_key) = 1
    ), candidates AS (
        SELECT * FROM owners JOIN {ratings("lines")} USING (owner_key) ANTI JOIN lines USING (basket_key, product)
    )
    SELECT basket_key, rank, owner_key, product, rating
    FROM {ranked("candidates", order="rating DESC, product")} WHERE rank <= 5"""
