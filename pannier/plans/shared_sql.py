"""Shared fragments of the DuckDB reference queries that tests compare job output against.

This SQL favours clarity over performance: it uses the cross joins that the jobs avoid.
Each query builder returns a parenthesized subquery for use in a FROM or WITH clause.
"""

from pannier.settings import SERVED_RUN

LINE_COLUMNS_SQL = "basket_key, owner_key, product, selected, created_at, updated_at"
HAS_KEYS = "(basket_key IS NOT NULL AND owner_key IS NOT NULL AND product IS NOT NULL)"
ALL_LINES = f"(SELECT {LINE_COLUMNS_SQL} FROM basket_lines UNION ALL SELECT {LINE_COLUMNS_SQL} FROM line_feed)"
REQUESTS = (
    "(SELECT DISTINCT * REPLACE (coalesce(top_n, 5) AS top_n) FROM predict_requests)"
)


def valid_lines_sql(lines: str) -> str:
    return f"(SELECT * FROM {lines} WHERE {HAS_KEYS})"


def pairs(lines: str) -> str:
    return f"(SELECT DISTINCT basket_key, product FROM {valid_lines_sql(lines)})"


def kept(lines: str) -> str:
    return f"""(
        SELECT * FROM {valid_lines_sql(lines)}
        QUALIFY row_number() OVER (
            PARTITION BY basket_key, product
            ORDER BY selected DESC NULLS LAST, updated_at DESC NULLS LAST, created_at DESC NULLS LAST, owner_key
        ) = 1)"""


def ratings(deduped_lines: str, per: str = "owner_key") -> str:
    return f"""(
        SELECT {per}, product, n_product, n_baskets, n_product / n_baskets AS rating
        FROM (SELECT {per}, product, count(*) AS n_product FROM {deduped_lines} GROUP BY ALL)
        JOIN (SELECT {per}, count(DISTINCT basket_key) AS n_baskets FROM {deduped_lines} GROUP BY ALL) USING ({per}))"""


def rated(
    deduped_lines: str, deduped_training_lines: str = kept("basket_lines")
) -> str:
    return f"""(
        WITH known AS {ratings(deduped_training_lines)}
        SELECT basket_key, product, owner_key, coalesce(o.n_baskets, 1) AS n_baskets,
               coalesce(n_product, 1) / coalesce(o.n_baskets, 1) AS rating,
               CASE WHEN n_product > 0 THEN 'seen' WHEN o.n_baskets > 0 THEN 'new_product' ELSE 'new_owner' END AS basis
        FROM {deduped_lines}
        LEFT JOIN known USING (owner_key, product)
        LEFT JOIN (SELECT DISTINCT owner_key, n_baskets FROM known) o USING (owner_key))"""


def filter_by_run_sql(table: str, run_id: str = SERVED_RUN) -> str:
    return f"(SELECT * EXCLUDE (run_id) FROM {table} WHERE run_id = '{run_id}')"


# All encoded baskets and products across runs; features are null for cold-start entities.
BASKETS = (
    "(SELECT * FROM basket_codes LEFT JOIN basket_factors USING (run_id, basket_id))"
)
PRODUCTS = (
    "(SELECT * FROM product_codes LEFT JOIN product_factors USING (run_id, product_id))"
)
TRAINED_BASKETS = f"(SELECT * FROM {BASKETS} WHERE features IS NOT NULL)"
TRAINED_PRODUCTS = f"(SELECT * FROM {PRODUCTS} WHERE features IS NOT NULL)"


def dot_product_sql(left: str, right: str) -> str:
    return f"coalesce(list_dot_product({left}, {right}), 0)"


def scores(relation: str, run_id: str = SERVED_RUN) -> str:
    """Build a query that scores each row's `features` against every trained product."""
    return f"""(
        SELECT b.* EXCLUDE (features), product_id, product, bias + {dot_product_sql("b.features", "p.features")} AS score
        FROM {relation} b, {filter_by_run_sql(TRAINED_PRODUCTS, run_id)} p)"""


def ranked(
    scores_sql: str, per: str = "basket_key", order: str = "score DESC, product_id"
) -> str:
    return f"(SELECT *, row_number() OVER (PARTITION BY {per} ORDER BY {order})::INT AS rank FROM {scores_sql})"


def ranking_sql(run_id: str = SERVED_RUN) -> str:
    """Build a query that ranks all trained products for every encoded basket."""
    return ranked(scores(filter_by_run_sql(BASKETS, run_id), run_id))


def validate_requests_sql(requests: str) -> str:
    """Build a query that joins requests to baskets on `run_id` and `basket_key` and adds a validation status."""
    return f"""(
        SELECT *, CASE WHEN run_id IS NULL THEN 'no_model' WHEN basket_id IS NULL THEN 'unknown_basket'
                       WHEN top_n < 0 THEN 'invalid_top_n' ELSE 'ok' END AS status
        FROM {requests} LEFT JOIN {BASKETS} USING (run_id, basket_key))"""


def with_served_run_sql(relation: str) -> str:
    return f"(SELECT *, '{SERVED_RUN}' AS run_id FROM {relation})"


def answers(requests: str, key: str = "request_id") -> str:
    """Build a query that answers requests using their `run_id`: a row per recommendation, or a rank-0 row if none."""
    scores_sql = f"""(
        SELECT {key}, top_n, product_id, product, bias + {dot_product_sql("r.features", "p.features")} AS score
        FROM asked r JOIN {TRAINED_PRODUCTS} p USING (run_id) WHERE status = 'ok')"""
    return f"""(
        WITH asked AS {validate_requests_sql(requests)}
        SELECT asked.*, coalesce(rank, 0) AS rank, product_id, product AS product_name, score
        FROM asked LEFT JOIN (SELECT * FROM {ranked(scores_sql, key)} WHERE rank <= top_n) USING ({key}))"""
