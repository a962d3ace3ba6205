"""Streaming job that incrementally trains a run's model on incoming basket lines."""

from pyspark.sql import DataFrame, SparkSession

from pannier.models.blocks import TrainingSet
from pannier.models.bpr import BprParams, BprTrainer
from pannier.models.run import Run
from pannier.operators.encoding import BASKET, PRODUCT, assign_new_codes
from pannier.operators.joins import distinct_keys
from pannier.operators.lines import PAIR_KEY, filter_valid_lines
from pannier.session import checkpoint, resolve_output_dir
from pannier.settings import SEED, SERVED_RUN
from pannier.sinks.model_versions import ModelVersions
from pannier.sources.runs import load_run
from pannier.sources.tables import stream_table
from pannier.streaming.runner import run_foreach_batch


def stream_model_updates(
    spark: SparkSession,
    data_dir: str,
    *,
    passes: int = 10,
    run_id: str = SERVED_RUN,
    registry: str | None = None,
    interval: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Continue training a run on each micro-batch of the feed, publishing a new model version per batch.

    New baskets and products are assigned codes after the existing ones, so codes stay stable. Any job can
    serve version n by using `out_dir` as its `registry` and '<run_id>.<n>' as its run id. Returns the latest
    version as `(version, kind, name, features, bias)`.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    versions = ModelVersions(spark, out_dir)
    versions.start(load_run(spark, data_dir, run_id, registry))

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        if not versions.has(label := f"batch {batch_id}"):
            versions.publish(
                train_incrementally(versions, filter_valid_lines(lines), passes), label
            )

    run_foreach_batch(
        stream_table(spark, data_dir, "line_feed"),
        process_batch,
        out_dir,
        "model_updates",
        interval,
    )
    latest = versions.latest()
    return (
        versions.load(latest).factors().listed().selectExpr(f"{latest} as version", "*")
    )


def train_incrementally(
    versions: ModelVersions, lines: DataFrame, passes: int
) -> dict[str, DataFrame]:
    """Train on the baskets in `lines` and return the table updates for the next model version.

    Training uses the full feed history of those baskets, against the entire product catalogue.
    """
    batch_pairs = checkpoint(lines.select(*PAIR_KEY).distinct())
    basket_keys = distinct_keys(batch_pairs, "basket_key")
    current_run = versions.load(versions.latest())

    known_codes = {
        BASKET: checkpoint(versions.look_up(BASKET.table, basket_keys)),
        PRODUCT: current_run.codes(PRODUCT),
    }
    new_codes = assign_new_codes(known_codes, batch_pairs, versions.free_codes())
    dictionaries = {
        kind: known_codes[kind].unionByName(new_codes[kind]) for kind in known_codes
    }
    basket_factors = versions.look_up(
        "basket_factors", distinct_keys(known_codes[BASKET], "basket_id")
    )
    initial_factors = Run(
        current_run.run_id,
        dictionaries,
        basket_factors,
        checkpoint(current_run.product_factors),
    ).factors()

    training_set = TrainingSet.of(
        batch_pairs.unionByName(versions.look_up("pairs", basket_keys))
    ).against(initial_factors.products)
    params = BprParams(k=versions.k, max_iter=passes, seed=SEED + versions.latest() + 1)
    trainer = BprTrainer(training_set, params, start=initial_factors)
    trainer.advance(passes)
    trained_run = Run.of_factors(current_run.run_id, dictionaries, trainer.factors())
    return {
        **trained_run.tables(),
        **{kind.table: codes for kind, codes in new_codes.items()},
        "pairs": batch_pairs,
    }
