"""Compute over all basket-product pairs without materializing a cross join.

A NumPy *kernel* processes each basket partition in chunks, multiplies them by the product matrix
and returns only the reduced result, such as a top-N list, rank or sum. A catalogue within the
broadcast limit is broadcast in full. A larger one is hash-partitioned into shards and cogrouped with
groups of baskets through a shuffle, and Spark merges the per-shard partial results exactly.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    avg,
    collect_list,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
    zip_with,
)

from pannier.functions.arrays import (
    ArrowColumn,
    NameIndex,
    list_parent_indices,
    list_sizes,
    iter_slices,
    to_matrix,
)
from pannier.operators.joins import (
    get_shuffle_safe_columns,
    over_all_tasks,
    total_bytes,
)
from pannier.session import ddl_to_arrow_schema, checkpoint
from pannier.settings import BROADCAST_BYTES

_SMALL_CATALOGUE_SIZE = 2000
_SCORES_PER_CHUNK = 2**18
_MIN_CHUNK_ROWS = 16


class Shard:
    """The products available to one task, stored as matrix columns in tie-breaking order."""

    def __init__(self, table: pa.Table, k: int):
        sort_keys = [
            (name, "ascending")
            for name in ("product_id", "product")
            if name in table.column_names
        ]
        self.table = table.sort_by(sort_keys)
        self.k = k
        self.size = table.num_rows
        self.chunk_rows = max(_MIN_CHUNK_ROWS, _SCORES_PER_CHUNK // max(self.size, 1))

    @cached_property
    def names(self) -> pa.Array:
        return self.table["product"].combine_chunks()

    @cached_property
    def _index(self) -> NameIndex:
        return NameIndex(self.names)

    @cached_property
    def ids(self) -> np.ndarray:
        """The product codes, or all zeros if the catalogue has none and ties are broken by name only."""
        has_ids = "product_id" in self.table.column_names
        return (
            self.table["product_id"].to_numpy()
            if has_ids
            else np.zeros(self.size, np.int64)
        )

    @cached_property
    def is_trained(self) -> np.ndarray:
        return self.table["bias"].is_valid().to_numpy()

    @cached_property
    def bias(self) -> np.ndarray:
        return self.table["bias"].fill_null(0.0).to_numpy()

    @cached_property
    def factors(self) -> np.ndarray:
        """The product factor matrix, with shape `(k, size)`."""
        return np.ascontiguousarray(to_matrix(self.table["features"], self.k).T)

    def scores(self, features: ArrowColumn) -> np.ndarray:
        """Score each basket-product pair as dot product plus bias; untrained products score `-inf`."""
        # Unlike BLAS, einsum uses the same summation order at every position, so equal vectors tie exactly.
        scores = np.einsum("bk,kp->bp", to_matrix(features, self.k), self.factors)
        scores += np.where(self.is_trained, self.bias, -np.inf)
        return scores

    def locate(self, product_lists: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column index of each listed product; the column is -1 if it is not in this shard."""
        return list_parent_indices(product_lists), self._index.find(
            pc.list_flatten(product_lists)
        )

    def marks(self, product_lists: ArrowColumn) -> np.ndarray:
        """Return a boolean mask that is true where the row's list contains the column's product."""
        rows, columns = self.locate(product_lists)
        mask = np.zeros((len(product_lists), self.size), bool)
        mask[rows[columns >= 0], columns[columns >= 0]] = True
        return mask

    def chunks(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split batches into chunks whose score matrices fit in the CPU cache."""
        return (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch.num_rows, self.chunk_rows)
        )


Columns = dict[str, np.ndarray | pa.Array]
StreamKernel = Callable[[Iterable[pa.RecordBatch], Shard], Iterator[Columns]]
RowKernel = Callable[[pa.RecordBatch, Shard], Columns]


class KernelOutput(NamedTuple):
    """A kernel output column and the aggregate function that merges its values across shards."""

    name: str
    type: str
    merge: Callable[[str], Column]


def merge_elementwise(
    combine: Callable[[Column, Column], Column],
) -> Callable[[str], Column]:
    """Build an aggregate function that merges equal-length arrays element-wise using `combine`."""

    def merge(name: str) -> Column:
        arrays = collect_list(name)
        rest = F.slice(arrays, 2, F.size(arrays))
        return aggregate(rest, arrays[0], lambda acc, x: zip_with(acc, x, combine))

    return merge


elementwise_sum = merge_elementwise(lambda left, right: left + right)
elementwise_max = merge_elementwise(lambda left, right: greatest(left, right))


@dataclass(frozen=True)
class Catalogue:
    """A table with one row per `product`, plus the size statistics needed to distribute it to kernels.

    Scoring requires `features` and `bias`, both null for an untrained product. Ties are broken by
    `product_id`, or by name if there is no such column.
    """

    products: DataFrame
    size: int
    k: int
    n_shards: int
    whole: Broadcast | None

    @classmethod
    def of(cls, products: DataFrame) -> "Catalogue":
        """Compute the size of stored or checkpointed `products`, and broadcast them if within the limit."""
        spark = products.sparkSession
        has_features = "features" in products.columns
        max_bytes = BROADCAST_BYTES.of(spark)
        broadcast = spark.sparkContext.broadcast

        if has_features:
            # Fast path: factor rows are small, and a limited fetch returns most catalogues in full.
            head = products.limit(_SMALL_CATALOGUE_SIZE).toArrow()
            if head.num_rows < _SMALL_CATALOGUE_SIZE and head.nbytes <= max_bytes:
                k = int(list_sizes(head["features"]).max(initial=0))
                return cls(products, head.num_rows, k, 1, broadcast(head))

        feature_dim = F.max(array_size("features")) if has_features else lit(0)
        size, k, n_bytes = products.agg(
            F.count("*"), feature_dim, total_bytes(products.schema)
        ).first()
        n_shards = math.ceil(n_bytes / max_bytes)
        return cls(
            products,
            size,
            k or 0,
            n_shards,
            broadcast(products.toArrow()) if n_shards == 1 else None,
        )

    @property
    def is_sharded(self) -> bool:
        return self.whole is None

    def shard_number(self) -> Column:
        return pmod(xxhash64("product"), lit(self.n_shards)).cast("int")

    def mean(self, column: str) -> float | None:
        if self.is_sharded:
            return self.products.agg(avg(column)).first()[0]
        return pc.mean(self.whole.value[column]).as_py()

    def revised(self, products: DataFrame) -> "Catalogue":
        """Return a copy with new values for the same products, materialized once. Size statistics are reused."""
        if self.is_sharded:
            return replace(self, products=checkpoint(products))
        spark = products.sparkSession
        table = products.toArrow()
        local_df = spark.createDataFrame(table, products.schema)
        return replace(
            self, products=local_df, whole=spark.sparkContext.broadcast(table)
        )

    def scan(self, df: DataFrame, kernel: StreamKernel, schema: str) -> DataFrame:
        """Apply `kernel` to every row once per shard and return its unmerged output."""
        if self.is_sharded:
            return self._scan_shards(df, kernel, schema)
        if self.size >= _SMALL_CATALOGUE_SIZE:
            df = over_all_tasks(df)
        broadcast_products, k = self.whole, self.k

        def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return map(
                pa.record_batch, kernel(batches, Shard(broadcast_products.value, k))
            )

        return df.mapInArrow(apply_kernel, schema)

    def annotate(
        self,
        df: DataFrame,
        kernel: RowKernel,
        outputs: Sequence[KernelOutput],
        drop_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Add the kernel's `outputs` and drop `drop_cols`. The remaining columns must uniquely identify a row."""
        key_schema = df.drop(*drop_cols).schema
        key_cols = key_schema.names

        def apply_kernel(
            batches: Iterable[pa.RecordBatch], shard: Shard
        ) -> Iterator[Columns]:
            for chunk in shard.chunks(batches):
                yield {
                    **{name: chunk[name] for name in key_cols},
                    **kernel(chunk, shard),
                }

        schema = ", ".join(
            [
                key_schema.toDDL(),
                *(f"{output.name} {output.type}" for output in outputs),
            ]
        )
        annotated_df = self.scan(df, apply_kernel, schema)
        if not self.is_sharded:
            return annotated_df
        return annotated_df.groupBy(*key_cols).agg(
            *(merge(name).alias(name) for name, _, merge in outputs)
        )

    def _scan_shards(
        self, df: DataFrame, kernel: StreamKernel, schema: str
    ) -> DataFrame:
        """Run a block matrix multiply: split both sides by the broadcast limit and process each pair of blocks."""
        df = checkpoint(df)
        k = self.k
        arrow_schema = ddl_to_arrow_schema(schema)
        n_bytes = df.agg(total_bytes(df.schema)).first()[0]
        n_groups = max(1, math.ceil(n_bytes / BROADCAST_BYTES.of(df.sparkSession)))

        def explode_range(count: int) -> Column:
            return explode(sequence(lit(0), lit(count - 1)))

        def apply_kernel(group: pa.Table, products: pa.Table) -> pa.Table:
            results = (
                kernel(group.to_batches(), Shard(products, k))
                if products.num_rows
                else []
            )
            return pa.Table.from_batches(
                (pa.record_batch(result).cast(arrow_schema) for result in results),
                arrow_schema,
            )

        group_id = pmod(xxhash64(*get_shuffle_safe_columns(df)), lit(n_groups)).cast(
            "int"
        )
        groups = df.withColumn("_group", group_id).withColumn(
            "_shard", explode_range(self.n_shards)
        )
        shards = self.products.withColumn("_shard", self.shard_number()).withColumn(
            "_group", explode_range(n_groups)
        )
        cogrouped = groups.groupBy("_group", "_shard").cogroup(
            shards.groupBy("_group", "_shard")
        )
        return cogrouped.applyInArrow(apply_kernel, schema)
