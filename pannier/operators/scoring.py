"""Scoring and top-N ranking. A score is the product bias plus the dot product of basket and product features.

Cold-start baskets (null `features`) are scored by product bias alone.
"""

import math
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    desc,
    flatten,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    posexplode_outer,
    row_number,
    sort_array,
    struct,
    transform,
)

from pannier.functions.arrays import top_k_indices, to_list_array
from pannier.operators.catalogue import Catalogue, Columns, KernelOutput, Shard

Scorer = Callable[[pa.RecordBatch, Shard], np.ndarray]

TOP_TYPE = "array<struct<product_id:bigint,product_name:string,score:double>>"

_QUANTILE_NOISE = 0.0005
_QUANTILE_ACCURACY = 10_000


def factor_scores(chunk: pa.RecordBatch, shard: Shard) -> np.ndarray:
    return shard.scores(chunk["features"])


def top_products(
    df: DataFrame,
    catalogue: Catalogue,
    top_n: int | Column,
    *,
    exclude: str | None = None,
    scorer: Scorer = factor_scores,
) -> DataFrame:
    """Replace each row's `features` with `top`, its `top_n` products in descending score order.

    `exclude` names a column of product names to omit from that row's recommendations. All other
    columns are passed through and must uniquely identify the row.
    """

    def merge_top_n(column: str) -> Column:
        candidates = flatten(collect_list(column))
        ranked = sort_array(
            transform(
                candidates, lambda item: struct(-item["score"], item.alias("item"))
            )
        )
        return F.slice(ranked["item"], 1, col("_wanted"))

    limit = greatest(lit(0), least(lit(top_n), lit(catalogue.size))).cast("int")
    kernel = partial(_select_top_products, scorer=scorer, exclude=exclude)
    drop_cols = ["features", exclude] if exclude else ["features"]
    ranked = catalogue.annotate(
        df.withColumn("_wanted", limit),
        kernel,
        [KernelOutput("top", TOP_TYPE, merge_top_n)],
        drop_cols,
    )
    return ranked.drop("_wanted")


def explode_ranked_products(
    ranked: DataFrame, *, keep_empty: bool = False
) -> DataFrame:
    """Explode `top` to one row per product, ranked from 1. With `keep_empty`, an empty list yields a row of rank 0."""
    explode = posexplode_outer if keep_empty else posexplode
    passthrough_cols = [column for column in ranked.columns if column != "top"]
    exploded = ranked.select(
        *passthrough_cols, explode("top").alias("_place", "_entry")
    )
    return exploded.selectExpr(
        *passthrough_cols, "coalesce(_place + 1, 0) as rank", "_entry.*"
    )


def score_all_pairs(baskets: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return the full score matrix as one row per basket and trained product."""
    schema = "basket_key string, product_id array<bigint>, score array<double>"
    score_lists = catalogue.scan(
        baskets.select("basket_key", "features"), _iter_score_lists, schema
    )
    return score_lists.select("basket_key", inline(arrays_zip("product_id", "score")))


def top_baskets(baskets: DataFrame, catalogue: Catalogue, top_n: int) -> DataFrame:
    """Return the `top_n` highest-scoring baskets for each product, excluding those that already contain it.

    Each task preselects its own top candidates, which limits the input to the final window.
    """
    schema = "product_name string, basket_key string, score double"
    kernel = partial(_select_candidate_baskets, top_n=top_n)
    candidates = catalogue.scan(
        baskets.select("basket_key", "features", "products"), kernel, schema
    )
    rank = row_number().over(
        Window.partitionBy("product_name").orderBy(desc("score"), "basket_key")
    )
    return candidates.select(
        "product_name", rank.alias("rank"), "basket_key", "score"
    ).filter(col("rank") <= top_n)


def score_quantiles(
    baskets: DataFrame, catalogue: Catalogue, percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles of all basket-product scores, within a relative rank error of 0.002.

    All scores are computed, then each sorted chunk is downsampled to every n-th value from a random
    offset. This shifts a rank by less than n in either direction. The stride n is chosen so that these
    errors would cancel to within `_QUANTILE_NOISE` even if every basket were a separate chunk.
    """
    n_baskets = baskets.count()
    stride = max(
        1,
        int(
            _QUANTILE_NOISE * catalogue.size * math.sqrt(n_baskets / catalogue.n_shards)
        ),
    )
    sample = catalogue.scan(
        baskets, partial(_downsample_scores, stride=stride), "score double"
    )
    quantiles = percentile_approx(
        "score", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        sample.agg(quantiles.alias("score"), lit(list(percentiles)).alias("percent"))
        .select(inline(arrays_zip("percent", "score")))
        .select(
            "percent",
            lit(n_baskets * catalogue.size).cast("bigint").alias("n_scores"),
            "score",
        )
    )


def _select_top_products(
    chunk: pa.RecordBatch, shard: Shard, scorer: Scorer, exclude: str | None
) -> Columns:
    scores = scorer(chunk, shard)
    if exclude:
        scores[shard.marks(chunk[exclude])] = -np.inf
    row_idx, product_idx = top_k_indices(scores, chunk["_wanted"].to_numpy())
    entries = pa.StructArray.from_arrays(
        [
            shard.ids[product_idx],
            shard.names.take(product_idx),
            scores[row_idx, product_idx],
        ],
        ["product_id", "product_name", "score"],
    )
    return {
        "top": to_list_array(entries, np.bincount(row_idx, minlength=chunk.num_rows))
    }


def _iter_score_lists(
    batches: Iterable[pa.RecordBatch], shard: Shard
) -> Iterator[Columns]:
    trained_ids = shard.ids[shard.is_trained]
    for chunk in shard.chunks(batches):
        sizes = np.full(chunk.num_rows, len(trained_ids))
        yield {
            "basket_key": chunk["basket_key"],
            "product_id": to_list_array(np.tile(trained_ids, chunk.num_rows), sizes),
            "score": to_list_array(
                shard.scores(chunk["features"])[:, shard.is_trained].ravel(), sizes
            ),
        }


def _select_candidate_baskets(
    batches: Iterable[pa.RecordBatch], shard: Shard, top_n: int
) -> Iterator[Columns]:
    top_scores = np.full((shard.size, top_n), -np.inf)
    for chunk in shard.chunks(batch.sort_by("basket_key") for batch in batches):
        scores = np.where(
            shard.marks(chunk["products"]), -np.inf, shard.scores(chunk["features"])
        ).T
        top_scores = np.partition(np.hstack([top_scores, scores]), -top_n, axis=1)[
            :, -top_n:
        ]
        product_idx, basket_idx = top_k_indices(
            np.where(scores >= top_scores[:, :1], scores, -np.inf), top_n
        )
        yield {
            "product_name": shard.names.take(product_idx),
            "basket_key": chunk["basket_key"].take(basket_idx),
            "score": scores[product_idx, basket_idx],
        }


def _downsample_scores(
    batches: Iterable[pa.RecordBatch], shard: Shard, stride: int
) -> Iterator[Columns]:
    for chunk in shard.chunks(batches):
        scores = np.sort(shard.scores(chunk["features"]), axis=None)
        seed = zlib.crc32(repr((chunk[:1].to_pylist(), shard.names[0])).encode())
        yield {"score": scores[np.random.default_rng(seed).integers(stride) :: stride]}
