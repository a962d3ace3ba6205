"""DuckDB reference queries for the dictionary jobs."""

from pannier.plans.shared_sql import ALL_LINES, filter_by_run_sql, valid_lines_sql
from pannier.settings import PREVIOUS_RUN

_SAVED_CODES = """(
    SELECT run_id, 'basket' AS kind, basket_key AS value, basket_id AS id FROM basket_codes
    UNION ALL SELECT run_id, 'product', product, product_id FROM product_codes)"""


def _dictionary_values_sql(lines: str) -> str:
    return f"""(
        SELECT unnest(['basket', 'owner', 'product']) AS kind, unnest([basket_key, owner_key, product]) AS value
        FROM {valid_lines_sql(lines)})"""


FIT_DICTIONARIES = f"""
    SELECT kind, value, row_number() OVER (PARTITION BY kind ORDER BY value) - 1 AS id, count(*) AS n_lines
    FROM {_dictionary_values_sql("basket_lines")} GROUP BY kind, value"""

PREPROCESS_LINES = f"""
    SELECT *, dense_rank() OVER (ORDER BY basket_key) - 1 AS basket_id,
           dense_rank() OVER (ORDER BY owner_key) - 1 AS user_id,
           dense_rank() OVER (ORDER BY product) - 1 AS product_id
    FROM {valid_lines_sql("basket_lines")}"""

EXTEND_DICTIONARIES = f"""
    WITH known AS {filter_by_run_sql(_SAVED_CODES)},
    fresh AS (SELECT * FROM {_dictionary_values_sql(ALL_LINES)} WHERE kind <> 'owner' EXCEPT SELECT kind, value FROM known)
    SELECT *, false AS is_new FROM known
    UNION ALL
    SELECT kind, value, coalesce(last_id, -1) + row_number() OVER (PARTITION BY kind ORDER BY value), true
    FROM fresh LEFT JOIN (SELECT kind, max(id) AS last_id FROM known GROUP BY kind) USING (kind)"""

DICTIONARY_DRIFT = f"""
    SELECT kind, value, o.id AS old_id, n.id AS new_id,
           CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'dropped'
                WHEN o.id = n.id THEN 'same' ELSE 'moved' END AS change
    FROM {filter_by_run_sql(_SAVED_CODES, PREVIOUS_RUN)} o FULL JOIN {filter_by_run_sql(_SAVED_CODES)} n USING (kind, value)"""
