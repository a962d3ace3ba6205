"""Versioned storage for an incrementally trained run."""

import bisect
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from pannier.models.run import RUN_TABLES, Run
from pannier.operators.encoding import BASKET, PRODUCT, EntityType, next_available_code
from pannier.operators.lines import PAIR_KEY
from pannier.session import create_local_df
from pannier.sinks.keyed import make_keyed_writer
from pannier.sinks.store import Store, latest_by


class ModelVersions:
    """Versions under `<out_dir>/model_versions`. Version 0 is the base run, and version n of run r has the ID 'r.n'.

    Each later version stores only the codes and factors that changed, and the pairs it was trained on.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        merge_funcs = {
            "basket_factors": latest_by("basket_id"),
            "product_factors": latest_by("product_id"),
            "pairs": lambda pairs: pairs.distinct(),
        }
        lookup_keys = {
            "basket_codes": "basket_key",
            "basket_factors": "basket_id",
            "pairs": "basket_key",
        }
        writers = {table: make_keyed_writer(key) for table, key in lookup_keys.items()}
        self._store = Store(spark, f"{out_dir}/model_versions", merge_funcs, writers)

    def start(self, run: Run) -> None:
        """Store `run` as version 0, unless the store is already initialized."""
        if self._store.is_empty():
            empty_pairs = create_local_df(
                self._store.spark,
                [],
                ", ".join(f"{column} string" for column in PAIR_KEY),
            )
            next_codes = {
                entity.name: next_available_code(run.codes(entity), entity)
                for entity in (BASKET, PRODUCT)
            }
            metadata = {
                "run_id": run.run_id,
                "k": run.catalogue.k,
                "version": 0,
                "free_codes": next_codes,
            }
            self._store.append(
                self._versioned({**run.tables(), "pairs": empty_pairs}), info=metadata
            )
        elif self._info["run_id"] != run.run_id:
            raise ValueError(
                f"{self._store.path} holds versions of run '{self._info['run_id']}', not '{run.run_id}'"
            )

    @property
    def k(self) -> int:
        return self._info["k"]

    def latest(self) -> int:
        return self._info["version"]

    def free_codes(self) -> dict[EntityType, int]:
        """Return the next available code for each entity type, across all versions."""
        return {
            entity: self._info["free_codes"][entity.name]
            for entity in (BASKET, PRODUCT)
        }

    def has(self, label: str) -> bool:
        return self._store.has(label)

    def number_of(self, run_id: str) -> int | None:
        """Return the version number in `run_id`, or None if it is not a published version of this run."""
        base_run_id, _, version = run_id.rpartition(".")
        is_version_id = (
            not self._store.is_empty()
            and base_run_id == self._info["run_id"]
            and version.isdecimal()
        )
        return int(version) if is_version_id and int(version) <= self.latest() else None

    def load(self, version: int) -> Run:
        commits = range(self._store.next_number())
        as_of = (
            bisect.bisect_right(
                commits,
                version,
                key=lambda n: self._store.commit_numbered(n).info["version"],
            )
            - 1
        )
        tables = {
            name: self._store.read(name, as_of=as_of).drop("version")
            for name in RUN_TABLES
        }
        return Run.of_tables(f"{self._info['run_id']}.{version}", tables)

    def look_up(self, table: str, keys: DataFrame) -> DataFrame:
        """Return the latest codes, factors or pairs for the given basket keys, avoiding a full scan."""
        return self._store.read(table, keys=keys).drop("version")

    def publish(self, changes: Mapping[str, DataFrame], label: str) -> None:
        """Commit the next version from its new codes, changed factors and training `pairs`."""
        next_codes = {
            entity.name: code + changes[entity.table].count()
            for entity, code in self.free_codes().items()
        }
        metadata = {
            **self._info,
            "version": self.latest() + 1,
            "free_codes": next_codes,
        }
        self._store.append(self._versioned(changes), label=label, info=metadata)
        self._store.compact_if_due(keep_history=True)

    @property
    def _info(self) -> dict:
        return self._store.newest().info

    def _versioned(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        factors = {
            name: self._store.versioned(tables[name])
            for name in ("basket_factors", "product_factors")
        }
        return {**tables, **factors}
