"""NumPy reference implementations of the jobs, for data that fits in memory."""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from pannier.plans.shared_sql import pairs
from tests.helpers import query

Baskets = dict[str, set[str]]


def load_baskets(data_dir: str, table: str = "basket_lines") -> Baskets:
    baskets = defaultdict(set)
    for basket, product in query(data_dir, f"FROM {pairs(table)}"):
        baskets[basket].add(product)
    return dict(baskets)


@dataclass
class Model:
    baskets: dict[str, np.ndarray]
    products: list[str]
    features: np.ndarray
    bias: np.ndarray

    @classmethod
    def of(cls, factors_df: DataFrame) -> "Model":
        """Build a model from `(kind, name, features, bias)` rows."""
        rows = sorted(factors_df.select("kind", "name", "features", "bias").collect())
        products = [row for row in rows if row.kind == "product"]
        return cls(
            {row.name: np.array(row.features) for row in rows if row.kind == "basket"},
            [row.name for row in products],
            np.array([row.features for row in products]),
            np.array([row.bias for row in products]),
        )

    @classmethod
    def popularity(cls, baskets: Baskets) -> "Model":
        products = sorted(set().union(*baskets.values()))
        counts = [
            sum(product in basket_products for basket_products in baskets.values())
            for product in products
        ]
        return cls({}, products, np.zeros((len(products), 0)), np.array(counts, float))

    def biases_only(self) -> "Model":
        return Model({}, self.products, self.features, self.bias)

    def scores(self, basket: str) -> np.ndarray:
        return self.bias + (
            self.features @ self.baskets[basket] if basket in self.baskets else 0.0
        )

    def marks(self, products: set[str]) -> np.ndarray:
        return np.array([product in products for product in self.products])

    def auc(self, positives: Baskets, other_positives: Baskets) -> float:
        """Return the mean per-basket fraction of (positive, negative) pairs in which the positive scores higher."""
        basket_aucs = []
        for basket, products in positives.items():
            scores = self.scores(basket)
            is_positive = self.marks(products)
            is_concordant = (
                scores[is_positive, None]
                > scores[~is_positive & ~self.marks(other_positives.get(basket, set()))]
            )
            if is_concordant.size:
                basket_aucs.append(is_concordant.mean())
        return float(np.mean(basket_aucs))

    def top(
        self, basket: str, top_n: int, exclude: set[str] = frozenset()
    ) -> list[str]:
        ranking = (
            self.products[index]
            for index in np.argsort(-self.scores(basket), kind="stable")
        )
        return [product for product in ranking if product not in exclude][:top_n]


def count_hits(offers, positives: Baskets) -> int:
    return sum(product in positives.get(basket, ()) for basket, product in offers)


def is_within_binomial_tolerance(
    observed: int, trials: int, probability: float
) -> bool:
    """Return whether a binomial count is within six standard deviations, plus 5, of its expected value."""
    return (
        abs(observed - trials * probability)
        <= 6 * np.sqrt(trials * probability * (1 - probability)) + 5
    )
