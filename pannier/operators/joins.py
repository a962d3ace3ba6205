"""Skew-aware joins and size-based broadcast helpers."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    desc,
    expr,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from pannier.session import checkpoint, get_parallelism
from pannier.settings import BROADCAST_BYTES, HOT_KEY_ROWS, SEED

# Keys outside the top few hundred each hold a small share of the rows and need no skew handling.
MAX_HOT_KEYS = 500
# A key is hot above this fraction of an average task's rows. More frequent keys get more salt buckets.
_HOT_KEY_FRACTION = 1 / 4
_MIN_PARTS = 8
_SAMPLED_ROWS_PER_HOT_KEY = 40


@dataclass(frozen=True)
class HotKeys:
    """Per-column mapping from the hash of each hot key to its number of salt buckets."""

    parts: dict[str, dict[int, int]]

    @classmethod
    def of(cls, rows: DataFrame, *columns: str) -> "HotKeys":
        """Detect hot keys from a sample. Sampling affects only partitioning, never which rows are processed."""
        spark = rows.sparkSession
        hot_key_rows = HOT_KEY_ROWS.of(spark)
        min_count = min(hot_key_rows, _SAMPLED_ROWS_PER_HOT_KEY)
        # Every row shares the trailing constant, so its count is the sample size.
        hash_exprs = ", ".join([*(f"xxhash64({column})" for column in columns), "0L"])
        sample = rows.select(*columns).sample(min_count / hot_key_rows, SEED)
        hashes = sample.selectExpr(
            f"posexplode(array({hash_exprs})) as (place, digest)"
        )
        return cls._of_counts(
            hashes.groupBy("place", "digest").count(), columns, min_count
        )

    @classmethod
    def of_totals(cls, totals: Mapping[str, DataFrame], count_col: str) -> "HotKeys":
        """Detect hot keys from precomputed counts, one table per column, without scanning the source rows."""
        first_df = next(iter(totals.values()))
        counts = [
            table.selectExpr(
                f"{index} as place",
                f"xxhash64({column}) as digest",
                f"{count_col} as count",
            )
            for index, (column, table) in enumerate(totals.items())
        ]
        grand_total = first_df.selectExpr(
            f"{len(totals)} as place", "0L as digest", f"sum({count_col}) as count"
        )
        return cls._of_counts(
            union_all([*counts, grand_total]),
            list(totals),
            HOT_KEY_ROWS.of(first_df.sparkSession),
        )

    @classmethod
    def _of_counts(
        cls, counts_df: DataFrame, columns: Sequence[str], min_count: int
    ) -> "HotKeys":
        counts = (
            counts_df.filter(f"count > {min_count}")
            .orderBy(desc("count"))
            .take(MAX_HOT_KEYS * len(columns))
        )
        rows_per_task = max(
            (count for _, _, count in counts), default=0
        ) / get_parallelism(counts_df.sparkSession)
        threshold = max(min_count, _HOT_KEY_FRACTION * rows_per_task)
        salt_buckets: dict[str, dict[int, int]] = {column: {} for column in columns}
        for index, key_hash, count in counts:
            if index < len(columns) and count > threshold:
                salt_buckets[columns[index]][key_hash] = math.ceil(
                    _MIN_PARTS * count / threshold
                )
        return cls(salt_buckets)

    def join(
        self,
        rows: DataFrame,
        other: DataFrame,
        join_keys: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Run an inner, left, semi or anti join where `rows` may be skewed on the first join key.

        Rows with a hot key are salted, and the matching rows of `other` are replicated for each salt value.
        """
        column = join_keys[0]
        if not self.parts[column]:
            return rows.join(other, list(join_keys), how)
        map_entries = ", ".join(
            f"{key_hash}L, {n_buckets}L"
            for key_hash, n_buckets in self.parts[column].items()
        )
        n_buckets = (
            f"if({self._is_hot(column)}, map({map_entries})[xxhash64({column})], 1L)"
        )
        # The partition ID spreads exact duplicates across buckets and is stable across task retries.
        salt = pmod(
            xxhash64(spark_partition_id(), *get_shuffle_safe_columns(rows)),
            expr(n_buckets),
        )
        replicated = other.selectExpr(
            "*", f"explode(sequence(0L, {n_buckets} - 1)) as _salt"
        )
        return (
            rows.withColumn("_salt", salt)
            .join(replicated, [*join_keys, "_salt"], how)
            .drop("_salt")
        )

    def gather(
        self, rows: DataFrame, column: str, reduce_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Repartition by `column`, first reducing the hot-key rows with `reduce_fn`."""
        if self.parts[column]:
            is_hot = expr(self._is_hot(column))
            rows = rows.filter(~is_hot).unionByName(reduce_fn(rows.filter(is_hot)))
        return rows.repartition(column)

    def aggregate(
        self, rows: DataFrame, column: str, agg_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply `agg_fn`, a chain of aggregations that all include `column` in their grouping keys.

        A single shuffle by `column` serves the whole chain. Hot-key rows bypass it: they are partially
        aggregated and shuffled by each aggregation's own keys, so no single task receives them all.
        """
        if not self.parts[column]:
            return agg_fn(rows.repartition(column))
        is_hot = expr(self._is_hot(column))
        return agg_fn(rows.filter(~is_hot).repartition(column)).unionByName(
            agg_fn(rows.filter(is_hot))
        )

    def _is_hot(self, column: str) -> str:
        return f"xxhash64({column}) in ({', '.join(f'{key_hash}L' for key_hash in self.parts[column])})"


def get_shuffle_safe_columns(rows: DataFrame) -> list[str]:
    """Return the columns that are safe shuffle keys. Collected lists and float sums may change on a retry."""
    return [name for name, dtype in rows.dtypes if dtype in ("string", "bigint", "int")]


def over_all_tasks(rows: DataFrame) -> DataFrame:
    """Repartition distinct rows across all tasks. Spark sizes tasks by bytes, underestimating CPU-heavy kernels."""
    return rows.repartition(
        get_parallelism(rows.sparkSession), xxhash64(*get_shuffle_safe_columns(rows))
    )


def total_bytes(schema: StructType) -> Column:
    """Build an aggregate estimating the in-memory size of rows of strings, fixed-width values and arrays of these."""
    size_exprs = []
    for field in schema:
        if isinstance(field.dataType, StringType):
            size_exprs.append(f"coalesce(octet_length({field.name}), 0)")
        elif isinstance(field.dataType, ArrayType):
            size_exprs.append(f"8L * coalesce(array_size({field.name}), 0)")
            if isinstance(field.dataType.elementType, StringType):
                size_exprs.append(f"octet_length(concat_ws('', {field.name}))")
    return expr(
        f"coalesce(sum({' + '.join([f'{16 * len(schema)}L', *size_exprs])}), 0)"
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a stored or checkpointed DataFrame fits within the broadcast threshold."""
    return df.agg(total_bytes(df.schema)).first()[0] <= BROADCAST_BYTES.of(
        df.sparkSession
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    return broadcast(df) if is_broadcastable(df) else df


def join_products(
    rows: DataFrame, products: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a table with one row per `product`, broadcasting it if small and salting hot products otherwise."""
    if is_broadcastable(products):
        return rows.join(broadcast(products), "product", how)
    return HotKeys.of(rows, "product").join(rows, products, ["product"], how)


def distinct_keys(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Return a batch's distinct keys, prepared for filtering a much larger table with `filter_by_keys`."""
    return broadcast_if_small(checkpoint(rows.select(*columns).distinct()))


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    return df.join(keys, keys.columns, "left_semi")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
