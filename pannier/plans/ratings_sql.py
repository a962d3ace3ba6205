"""DuckDB reference queries for the rating jobs."""

from pannier.plans.shared_sql import ALL_LINES, kept, rated, ratings

RATING_LOOKUP = f"SELECT * FROM {ratings(kept('basket_lines'))}"

BASKET_SHARE_RATING = f"""
    SELECT basket_key, product, owner_key, n_baskets, n_product, rating
    FROM {kept("basket_lines")} JOIN ({RATING_LOOKUP}) USING (owner_key, product)"""

OWNER_ACTIVITY = f"""
    SELECT owner_key, count(DISTINCT basket_key) AS n_baskets, count(DISTINCT product) AS n_products,
           count(DISTINCT product) FILTER (n > 1) AS n_repeated
    FROM (SELECT *, count(*) OVER (PARTITION BY owner_key, product) AS n FROM {kept("basket_lines")})
    GROUP BY owner_key"""

RATED_TRIPLETS = f"""
    SELECT false AS is_test, * FROM {rated(kept("basket_lines"))}
    UNION ALL SELECT true, * FROM {rated(kept("test_lines"))}"""

REFRESH_RATINGS = f"""
    SELECT owner_key, product, o.rating AS old_rating, n.rating AS new_rating,
           CASE WHEN o.rating IS NULL THEN 'inserted' WHEN n.rating IS NULL THEN 'deleted' ELSE 'updated' END AS change
    FROM ({RATING_LOOKUP}) o FULL JOIN {ratings(kept(ALL_LINES))} n USING (owner_key, product)
    WHERE (o.n_product * n.n_baskets = n.n_product * o.n_baskets) IS NOT TRUE"""

BACKFILL_MONTHLY_RATINGS = f"""
    WITH dated AS (
        SELECT * FROM generate_series(
            TIMESTAMP '2023-02-15 11:18:00', TIMESTAMP '2024-06-15 11:18:00', INTERVAL 1 MONTH
        ) t(cutoff)
        JOIN {kept("basket_lines")} ON created_at < cutoff
    )
    SELECT * FROM {ratings("dated", per="cutoff, owner_key")}"""
