"""Serve recommendations from a trained run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pannier.models.run import Run
from pannier.operators.encoding import BASKET
from pannier.operators.joins import HotKeys, distinct_keys
from pannier.operators.requests import (
    UnknownBasketError,
    validate_requests,
    build_log_records,
    rank_requests,
)
from pannier.operators.scoring import explode_ranked_products, top_products
from pannier.session import create_local_df
from pannier.settings import DEFAULT_TOP_N
from pannier.sinks.keyed import KeyedFiles


class Recommender:
    """Serves recommendation requests from a single run.

    With `for_stream`, the run's basket tables are joined and materialized once at initialization.
    Each micro-batch then reads only the baskets it needs from that snapshot.
    """

    def __init__(self, run: Run, *, for_stream: bool = False):
        self.run = run
        self._catalogue = run.catalogue
        self._copy = (
            KeyedFiles.copy_of(run.baskets(), "basket_key") if for_stream else None
        )

    def check(self, requests: DataFrame) -> DataFrame:
        """Validate stored or checkpointed requests, adding `status` and the basket's code and features."""
        baskets = (
            self._copy.having(distinct_keys(requests, "basket_key"))
            if self._copy
            else self.run.baskets()
        )
        return validate_requests(requests, baskets, HotKeys.of(requests, "basket_key"))

    def rank(self, requests: DataFrame) -> DataFrame:
        """Add `status` and the recommended products (`top`) to each request."""
        return rank_requests(self.check(requests).drop("basket_id"), self._catalogue)

    def answer(self, requests: DataFrame) -> DataFrame:
        """Generate recommendations and return one log record per request."""
        return build_log_records(self.rank(requests), self.run.run_id)

    def recommend(self, basket_key: str, top_n: int = DEFAULT_TOP_N) -> DataFrame:
        """Return ranked products for one basket, raising if it is unknown. Both lookups use filtered scans."""
        if top_n < 0:
            raise ValueError(f"top_n must not be negative, but is {top_n}")
        code_row = (
            self.run.codes(BASKET).filter(col("basket_key") == basket_key).first()
        )
        if code_row is None:
            raise UnknownBasketError(
                f"Run '{self.run.run_id}' does not know the basket {basket_key!r}"
            )
        factor_row = self.run.basket_factors.filter(
            col("basket_id") == code_row.basket_id
        ).first()
        rows = [(basket_key, factor_row.features if factor_row else None)]
        basket_df = create_local_df(
            self.run.basket_factors.sparkSession,
            rows,
            "basket_key string, features array<double>",
        )
        return explode_ranked_products(top_products(basket_df, self._catalogue, top_n))
