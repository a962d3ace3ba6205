"""DuckDB reference queries for the evaluation jobs."""

from pannier.plans.shared_sql import (
    BASKETS,
    PRODUCTS,
    TRAINED_BASKETS,
    dot_product_sql,
    kept,
    filter_by_run_sql,
    pairs,
    ranked,
    rated,
    ratings,
    scores,
)

_RANKING_METRICS = (
    "precision_1, precision_3, precision_5, precision_10, recall_10, ndcg_10"
)

# Model the popularity baseline as a bias-only run that uses product names as IDs.
_POPULARITY = f"""(
    SELECT 'popularity' AS run_id, product, product AS product_id, NULL::DOUBLE[] AS features, sum(n) AS bias
    FROM (SELECT product, 1 AS n FROM {pairs("basket_lines")} UNION ALL SELECT product, 0 FROM {pairs("test_lines")})
    GROUP BY product)"""


def _metrics_ctes(
    products: str = PRODUCTS, runs: str = "SELECT DISTINCT run_id FROM product_factors"
) -> str:
    """Build a WITH clause defining the `held_out`, `per_basket` and `means` CTEs for `runs` and `products`."""
    return f"""
    WITH test AS {rated(kept("test_lines"))},
    known AS ({pairs("basket_lines")} UNION {pairs("test_lines")}),
    bounds AS (SELECT min(rating) AS low, max(rating) AS high FROM {ratings(kept("basket_lines"))}),
    raw AS (
        SELECT p.run_id, t.basket_key, product, product_id, bias + {dot_product_sql("b.features", "p.features")} AS own,
               min(own) OVER (PARTITION BY p.run_id, t.basket_key) AS lowest, coalesce(own, lowest) AS score
        FROM (SELECT DISTINCT basket_key FROM test) t JOIN {products} p ON true
        LEFT JOIN {BASKETS} b ON b.run_id = p.run_id AND b.basket_key = t.basket_key
    ),
    placed AS {ranked("raw", "run_id, basket_key")},
    held_out AS (
        SELECT run_id, basket_key, product, rating, coalesce(placed.score, floors.lowest) AS score, rank,
               least(greatest(coalesce(placed.score, floors.lowest), low), high) AS prediction
        FROM test JOIN (SELECT DISTINCT run_id, basket_key, lowest FROM raw) floors USING (basket_key)
        LEFT JOIN placed USING (run_id, basket_key, product), bounds
    ),
    contests AS (
        SELECT run_id, basket_key, count(DISTINCT n.product) AS n_negative, avg((h.score > n.score)::INT) AS auc
        FROM held_out h
        LEFT JOIN (SELECT * FROM raw ANTI JOIN known USING (basket_key, product)) n USING (run_id, basket_key)
        GROUP BY ALL
    ),
    per_basket AS (
        SELECT run_id, basket_key, n_negative, auc, count(*) AS n_relevant,
               sqrt(avg((rating - prediction) ** 2)) AS rmse,
               count(*) FILTER (rank <= 1) / 1 AS precision_1, count(*) FILTER (rank <= 3) / 3 AS precision_3,
               count(*) FILTER (rank <= 5) / 5 AS precision_5, count(*) FILTER (rank <= 10) / 10 AS precision_10,
               count(*) FILTER (rank <= 10) / count(*) AS recall_10,
               coalesce(sum(1 / log2(rank + 1)) FILTER (rank <= 10), 0)
                   / list_sum(list_transform(range(least(10, count(*))), lambda i: 1 / log2(i + 2))) AS ndcg_10
        FROM held_out JOIN contests USING (run_id, basket_key)
        GROUP BY run_id, basket_key, n_negative, auc
    ),
    means AS (
        SELECT run_id, metric, avg(value) AS value, count(value) AS n_baskets
        FROM (SELECT run_id, unnest([rmse, {_RANKING_METRICS}, auc]) AS value,
                     unnest(['RMSE', 'Precision1', 'Precision3', 'Precision5', 'Precision10',
                             'Recall10', 'NDCG10', 'AUC']) AS metric
              FROM ({runs}) LEFT JOIN per_basket USING (run_id))
        GROUP BY ALL
    )"""


EVALUATE_MODEL = f"{_metrics_ctes()} SELECT * FROM {filter_by_run_sql('means')}"

PREDICT_PAIRS = f"{_metrics_ctes()} SELECT basket_key, product, rating, score, prediction FROM {filter_by_run_sql('held_out')}"

BASKET_RATING_ERROR = f"""
    SELECT basket_key, count(*) AS n_rated, sqrt(avg((prediction - rating) ** 2)) AS rmse,
           avg(prediction) - avg(rating) AS mean_error
    FROM ({PREDICT_PAIRS}) GROUP BY basket_key"""

HOLDOUT_RANKS = f"{_metrics_ctes()} SELECT basket_key, product, score, rank FROM {filter_by_run_sql('held_out')}"

BASKET_RANKING_METRICS = f"{_metrics_ctes()} SELECT basket_key, n_relevant, {_RANKING_METRICS} FROM {filter_by_run_sql('per_basket')}"

BASKET_AUC = f"{_metrics_ctes()} SELECT basket_key, n_relevant, n_negative, auc FROM {filter_by_run_sql('per_basket')}"

EXACT_AUC = f"{_metrics_ctes()} SELECT run_id, n_baskets, value AS auc FROM means WHERE metric = 'AUC'"

EVALUATE_POPULARITY = f"""{_metrics_ctes(_POPULARITY, "SELECT 'popularity' AS run_id")}
    SELECT metric, value FROM means WHERE metric <> 'RMSE'"""

COMPARE_RUNS = f"""{_metrics_ctes()}
    SELECT a.run_id, metric, a.value, CASE WHEN a.value IS NOT NULL THEN
               1 + count(*) FILTER (if(metric = 'RMSE', a.value - b.value, b.value - a.value) > 1e-9) END::INT AS place
    FROM means a JOIN means b USING (metric) GROUP BY a.run_id, metric, a.value"""

RELEVANCE_THRESHOLD_SWEEP = f"""{_metrics_ctes()},
    thresholds AS (SELECT unnest([0, 0.125, 0.25, 0.5, 1]::DOUBLE[]) AS threshold),
    hits AS (
        SELECT threshold, basket_key, count(*) AS n, count(*) FILTER (rank <= 10) AS n_hits
        FROM thresholds JOIN {filter_by_run_sql("held_out")} ON rating >= threshold GROUP BY ALL
    )
    SELECT threshold, coalesce(sum(n), 0)::BIGINT AS n_relevant, count(n) AS n_baskets,
           avg(n_hits / 10) AS precision_10, avg(n_hits / n) AS recall_10
    FROM thresholds LEFT JOIN hits USING (threshold) GROUP BY threshold"""

METRICS_BY_BASKET_SIZE = f"""{_metrics_ctes()},
    sizes AS (SELECT basket_key, count(*) AS n FROM {pairs("basket_lines")} GROUP BY ALL)
    SELECT CASE WHEN n >= 20 THEN 20 WHEN n >= 10 THEN 10 WHEN n >= 5 THEN 5
                WHEN n >= 2 THEN 2 WHEN n >= 1 THEN 1 ELSE 0 END AS min_size,
           count(*) AS n_baskets, avg(precision_10) AS precision_10, avg(recall_10) AS recall_10,
           avg(ndcg_10) AS ndcg_10
    FROM {filter_by_run_sql("per_basket")} LEFT JOIN sizes USING (basket_key) GROUP BY min_size"""

BASKET_PAIRWISE_LOSS = f"""
    WITH scored AS {scores(filter_by_run_sql(TRAINED_BASKETS))},
    known AS {pairs("basket_lines")},
    margins AS (
        SELECT basket_key, held.product, held.score - lacking.score AS margin
        FROM (SELECT * FROM scored SEMI JOIN known USING (basket_key, product)) held
        JOIN (SELECT * FROM scored ANTI JOIN known USING (basket_key, product)) lacking USING (basket_key)
    )
    SELECT basket_key, count(DISTINCT product) AS n_products,
           avg(greatest(-margin, 0) + ln(1 + exp(-abs(margin)))) AS loss, count(*) FILTER (margin <= 0) AS n_misordered
    FROM margins GROUP BY basket_key"""
