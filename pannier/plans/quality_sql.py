"""DuckDB reference queries for the data quality jobs."""

from pannier.plans.shared_sql import HAS_KEYS, LINE_COLUMNS_SQL, pairs, valid_lines_sql


def _profile_sql(table: str) -> str:
    def count_groups(keys: str, having: str) -> str:
        return f"(SELECT count(*) FROM (SELECT 1 FROM {valid_lines_sql(table)} GROUP BY {keys} HAVING {having}))"

    return f"""
        SELECT '{table}' AS source, count(*) AS n_rows,
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT {LINE_COLUMNS_SQL} FROM {table})) AS n_repeats,
               count(*) FILTER (NOT {HAS_KEYS}) AS n_null_key,
               count(*) FILTER (selected IS NULL) AS n_null_selected,
               count(*) FILTER (created_at IS NULL OR updated_at IS NULL) AS n_null_time,
               count(*) FILTER (updated_at < created_at) AS n_backwards,
               {count_groups("basket_key, product", "count(DISTINCT selected) = 2")} AS n_conflicts,
               {count_groups("basket_key", "count(DISTINCT owner_key) > 1")} AS n_shared_baskets,
               {count_groups("basket_key", "count(DISTINCT product) = 1")} AS n_single_baskets,
               (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM {valid_lines_sql(table)} GROUP BY owner_key))
                   AS top_owner_lines
        FROM {table}"""


PROFILE_LINES = " UNION ALL ".join(
    map(_profile_sql, ["basket_lines", "test_lines", "line_feed"])
)

PRODUCT_SPELLINGS = rf"""
    WITH spelled AS (
        SELECT *, trim(regexp_replace(nfc_normalize(lower(product)), '[ \t\r\n\xA0]+', ' ', 'g'), ' ') AS folded
        FROM {pairs("basket_lines")}
    )
    SELECT product, folded, first(product) OVER (PARTITION BY folded ORDER BY n_baskets DESC, product) AS usual_name,
           n_baskets, group_baskets
    FROM (SELECT product, folded, count(*) AS n_baskets FROM spelled GROUP BY ALL)
    JOIN (SELECT folded, count(DISTINCT basket_key) AS group_baskets FROM spelled GROUP BY ALL) USING (folded)"""
