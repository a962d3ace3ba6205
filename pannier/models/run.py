"""A fitted factor model, and the run that stores it together with its encoding dictionaries."""

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pannier.operators.catalogue import Catalogue
from pannier.operators.encoding import (
    ALL_ENTITY_TYPES,
    BASKET,
    PRODUCT,
    Dictionaries,
    EntityType,
)
from pannier.operators.joins import union_all

RUN_TABLES = ("product_factors", "product_codes", "basket_factors", "basket_codes")


@dataclass(frozen=True)
class Factors:
    """Model factors with string keys: `baskets (basket_key, features)` and `products (product, features, bias)`."""

    baskets: DataFrame
    products: DataFrame

    def listed(self) -> DataFrame:
        """Union basket and product factors into `(kind, name, features, bias)`; `bias` is null for baskets."""
        baskets = self.baskets.selectExpr(
            "'basket' as kind", "basket_key as name", "features"
        )
        products = self.products.selectExpr(
            "'product' as kind", "product as name", "features", "bias"
        )
        return union_all([baskets, products])


@dataclass(frozen=True)
class Run:
    """Model factors keyed by integer codes, with the dictionaries that map those codes to string keys.

    A basket or product that has a code but no factors is a *cold-start* entity.
    """

    run_id: str
    dictionaries: Dictionaries
    basket_factors: DataFrame
    product_factors: DataFrame

    @classmethod
    def of_factors(
        cls, run_id: str, dictionaries: Dictionaries, factors: Factors
    ) -> "Run":
        return cls(
            run_id,
            dictionaries,
            factors.baskets.join(dictionaries[BASKET], "basket_key").select(
                "basket_id", "features"
            ),
            factors.products.join(dictionaries[PRODUCT], "product").select(
                "product_id", "features", "bias"
            ),
        )

    @classmethod
    def of_tables(cls, run_id: str, tables: Mapping[str, DataFrame]) -> "Run":
        dictionaries = {
            entity: tables[entity.table]
            for entity in ALL_ENTITY_TYPES
            if entity.table in tables
        }
        return cls(
            run_id, dictionaries, tables["basket_factors"], tables["product_factors"]
        )

    def tables(self) -> dict[str, DataFrame]:
        code_tables = {entity.table: self.codes(entity) for entity in self.dictionaries}
        return {
            **code_tables,
            "basket_factors": self.basket_factors,
            "product_factors": self.product_factors,
        }

    def codes(self, entity: EntityType) -> DataFrame:
        return self.dictionaries[entity].select(entity.value, entity.code)

    def baskets(self) -> DataFrame:
        """Return `(basket_id, basket_key, features)` for all encoded baskets, with null features if cold-start."""
        return self.codes(BASKET).join(self.basket_factors, "basket_id", "left")

    def trained_baskets(self) -> DataFrame:
        return (
            self.codes(BASKET)
            .join(self.basket_factors, "basket_id")
            .select("basket_key", "features")
        )

    def products(self) -> DataFrame:
        """Return `(product_id, product, features, bias)` for all encoded products, with nulls if cold-start."""
        return self.codes(PRODUCT).join(self.product_factors, "product_id", "left")

    def trained_products(self) -> DataFrame:
        return self.codes(PRODUCT).join(self.product_factors, "product_id")

    def states(self, entity: EntityType) -> DataFrame:
        """Return basket or product codes with an `is_cold` flag, without reading the `features` column."""
        factors = self.basket_factors if entity == BASKET else self.product_factors
        trained_codes = factors.select(entity.code, lit(False).alias("is_cold"))
        return (
            self.codes(entity)
            .join(trained_codes, entity.code, "left")
            .fillna(True, ["is_cold"])
        )

    def factors(self) -> Factors:
        return Factors(
            self.trained_baskets(), self.trained_products().drop("product_id")
        )

    @cached_property
    def catalogue(self) -> Catalogue:
        return Catalogue.of(self.products())


def derive_run_id(*inputs: object) -> str:
    """Derive a deterministic run ID from the run's inputs, so a rerun can reuse existing output."""
    return hashlib.sha256(repr(inputs).encode()).hexdigest()[:16]
