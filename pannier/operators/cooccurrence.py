"""Product co-occurrence counts across baskets.

With X as the binary basket-by-product incidence matrix, the counts are the entries of X'X. Each task
multiplies its own rows of X and emits counts pre-aggregated over its baskets, which avoids
exploding each basket into one row per product pair.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, struct

from pannier.functions.arrays import (
    NameIndex,
    list_parent_indices,
    list_values,
    iter_slices,
)
from pannier.operators.catalogue import Catalogue, Shard
from pannier.operators.scoring import explode_ranked_products, top_products
from pannier.session import checkpoint

# Maximum cells of X that a task holds in memory. Also keeps every count below 2**24, where float32 is exact.
_MAX_MATRIX_CELLS = 2**24
_BASKET_BATCH_SIZE = 40_000


def co_occurrence(baskets: DataFrame) -> DataFrame:
    """Return `(product, other_product, n_both)` in both directions. Self-pairs hold the product's basket count."""
    schema = "product string, other_product string, n_both bigint"
    partial_counts = baskets.select("products").mapInArrow(
        _count_co_occurrences, schema
    )
    return partial_counts.groupBy("product", "other_product").agg(
        F.sum("n_both").alias("n_both")
    )


def association_rules(baskets: DataFrame) -> DataFrame:
    """Compute the count, confidence and lift for each pair of distinct co-occurring products."""
    n_baskets = baskets.agg(count("*")).scalar()

    # A product's maximum count is its self-pair count, which is the number of baskets containing it.
    n_product, n_other = (
        F.max("n_both").over(Window.partitionBy(key))
        for key in ("product", "other_product")
    )
    return (
        co_occurrence(baskets)
        .withColumns({"confidence": col("n_both") / n_product, "n_other": n_other})
        .filter("product != other_product")
        .withColumn("lift", col("confidence") / (col("n_other") / n_baskets))
        .drop("n_other")
    )


def co_occurrence_by_product(baskets: DataFrame) -> DataFrame:
    """Return one row per product with `n_baskets`, co-occurring products (`partners`) and their `n_both` counts."""
    return (
        co_occurrence(baskets)
        .groupBy("product")
        .agg(
            F.max("n_both").alias("n_baskets"),
            collect_list(struct("other_product", "n_both")).alias("row"),
        )
        .selectExpr(
            "product",
            "n_baskets",
            "row.other_product as partners",
            "row.n_both as n_both",
        )
    )


def top_co_occurring_products(baskets: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` products not in each basket, ranked by total co-occurrence with the basket's products."""
    baskets = checkpoint(baskets)
    catalogue = Catalogue.of(checkpoint(co_occurrence_by_product(baskets)))
    ranked_df = explode_ranked_products(
        top_products(
            baskets, catalogue, top_n, exclude="products", scorer=_CoOccurrenceScorer()
        )
    )
    return ranked_df.selectExpr(
        "basket_key", "rank", "product_name as product", "bigint(score) as score"
    )


def _build_incidence_matrix(
    product_lists: pa.Array, encoded: pa.DictionaryArray, dtype: type
) -> np.ndarray:
    matrix = np.zeros((len(product_lists), len(encoded.dictionary)), dtype)
    matrix[list_parent_indices(product_lists), encoded.indices.to_numpy()] = 1
    return matrix


def _count_co_occurrences(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.Array] = []
    for batch in batches:
        buffer.append(batch["products"])
        if sum(map(len, buffer)) >= _BASKET_BATCH_SIZE:
            yield from gram_entries(pa.concat_arrays(buffer))
            buffer = []
    if buffer:
        yield from gram_entries(pa.concat_arrays(buffer))


def gram_entries(
    baskets: pa.Array, max_cells: int = _MAX_MATRIX_CELLS
) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero entries of X'X, where X has columns only for the products in these baskets."""
    encoded = pc.list_flatten(baskets).dictionary_encode()
    names = encoded.dictionary
    if len(baskets) > 1 and len(names) * max(len(baskets), len(names)) > max_cells:
        yield from gram_entries(baskets[: len(baskets) // 2], max_cells)
        yield from gram_entries(baskets[len(baskets) // 2 :], max_cells)
        return
    matrix = _build_incidence_matrix(baskets, encoded, np.float32)
    for block in iter_slices(len(names), max(1, max_cells // max(len(names), 1))):
        counts = matrix[:, block].T @ matrix
        left, right = np.nonzero(counts)
        yield pa.record_batch(
            {
                "product": names.take(left + block.start),
                "other_product": names.take(right),
                "n_both": counts[left, right].astype(np.int64),
            }
        )


class _CoOccurrenceScorer:
    """Scores a shard's products by summing their co-occurrence counts with each product in a basket."""

    _shard: Shard | None = None

    def __call__(self, chunk: pa.RecordBatch, shard: Shard) -> np.ndarray:
        if shard is not self._shard:
            self._sort_by_partner(shard)
        encoded = pc.list_flatten(chunk["products"]).dictionary_encode()
        incidence = _build_incidence_matrix(chunk["products"], encoded, np.float64)
        partner_indices = self._partners.find(encoded.dictionary)

        scores = np.zeros((chunk.num_rows, shard.size))
        for block in iter_slices(len(partner_indices), shard.chunk_rows):
            counts = np.zeros((len(partner_indices[block]), shard.size))
            for row, partner_index in zip(counts, partner_indices[block]):
                if partner_index >= 0:
                    row[self._columns[partner_index]] = self._counts[partner_index]
            scores += incidence[:, block] @ counts
        return np.where(scores > 0, scores, -np.inf)

    def _sort_by_partner(self, shard: Shard) -> None:
        partners = (
            pc.list_flatten(shard.table["partners"])
            .combine_chunks()
            .dictionary_encode()
        )
        sort_order = np.argsort(partners.indices)
        end_offsets = np.cumsum(np.bincount(partners.indices))
        self._columns = np.split(
            list_parent_indices(shard.table["partners"])[sort_order], end_offsets
        )
        self._counts = np.split(
            list_values(shard.table["n_both"])[sort_order], end_offsets
        )
        self._shard, self._partners = shard, NameIndex(partners.dictionary)
