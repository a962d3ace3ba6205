"""Parquet layout that supports key lookups without a full scan.

Rows are sorted by key hash into small row groups and store a prefix of that hash. A lookup pushes its keys' hash
prefixes down to the scan, and Parquet dictionary filtering skips row groups that lack them. The fine prefix has too
few repeated values for dictionary encoding until a table is large, so a coarse prefix is stored as well.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import shiftrightunsigned, xxhash64

from pannier.operators.joins import filter_by_keys
from pannier.session import get_shared_dir
from pannier.sinks.paths import SharedPath

Writer = Callable[[DataFrame, str], None]

ROW_GROUP_BYTES = 2**20

_HASH_BITS = {"_coarse": 12, "_fine": 22}
_MOST_PUSHED_KEYS = 200_000


def make_keyed_writer(*keys: str) -> Writer:
    """Return a writer that clusters rows by key hash. Lookups must use the same key columns in the same order."""

    def write(rows: DataFrame, path: str) -> None:
        # Hash prefixes do not compress, so add them after the shuffle.
        prefixes = _hash_prefix_columns(keys)
        clustered_df = (
            rows.repartition(prefixes["_coarse"])
            .withColumns(prefixes)
            .sortWithinPartitions("_fine", *keys)
        )
        clustered_df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)

    return write


@dataclass(frozen=True)
class KeyedFiles:
    """Reader for Parquet directories written with `make_keyed_writer`."""

    rows: DataFrame
    n_bytes: int

    @classmethod
    def at(
        cls, spark: SparkSession, folders: Sequence[str], schema: str
    ) -> "KeyedFiles":
        storage_schema = ", ".join([schema, *(f"{name} int" for name in _HASH_BITS)])
        n_bytes = sum(SharedPath(spark, folder).size() for folder in folders)
        return cls(spark.read.schema(storage_schema).parquet(*folders), n_bytes)

    @classmethod
    def copy_of(cls, rows: DataFrame, *keys: str) -> "KeyedFiles":
        """Materialize `rows` as keyed files in the shared scratch space."""
        spark = rows.sparkSession
        with SharedPath(spark, get_shared_dir(spark)).new_folder("keyed") as folder:
            make_keyed_writer(*keys)(rows, (folder / "rows").path)
        return cls.at(spark, [(folder / "rows").path], rows.schema.toDDL())

    def having(self, keys: DataFrame) -> DataFrame:
        """Return rows matching a `distinct_keys` result. Skip pushdown if there are too many keys to prune the scan."""
        max_keys = min(_MOST_PUSHED_KEYS, 8 * self.n_bytes // ROW_GROUP_BYTES)
        rows = self.rows
        if max_keys:
            hashes = (
                keys.withColumns(_hash_prefix_columns(keys.columns))
                .select(*_HASH_BITS)
                .limit(max_keys + 1)
                .toArrow()
            )
            for name in _HASH_BITS if len(hashes) <= max_keys else ():
                rows = rows.filter(
                    f"{name} in ({', '.join(map(str, hashes[name].unique().to_pylist() or [-1]))})"
                )
        return filter_by_keys(rows.drop(*_HASH_BITS), keys)


def _hash_prefix_columns(keys: Sequence[str]) -> dict[str, Column]:
    return {
        name: shiftrightunsigned(xxhash64(*keys), 64 - n).cast("int")
        for name, n in _HASH_BITS.items()
    }
