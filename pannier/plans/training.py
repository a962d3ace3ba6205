"""Jobs that train the pairwise ranking model and save it as a run under `<out_dir>/runs`."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pannier.models.blocks import TrainingSet
from pannier.models.bpr import BprParams, BprTrainer
from pannier.models.recommender import Recommender
from pannier.models.run import Run, derive_run_id
from pannier.models.study import Study
from pannier.operators.encoding import build_dictionaries, union_dictionaries
from pannier.operators.lines import LINE_COLUMNS, filter_valid_lines
from pannier.operators.scoring import explode_ranked_products, top_products
from pannier.plans.ingestion import ingest_export
from pannier.session import resolve_output_dir, run_concurrently
from pannier.settings import DEFAULT_TOP_N, EXPERIMENT, SEED, SERVED_RUN
from pannier.sinks.prediction_log import PredictionLog
from pannier.sinks.registry import RunRegistry
from pannier.sinks.store import Store
from pannier.sources.export import HEADER_NAMES
from pannier.sources.runs import load_run
from pannier.sources.tables import read_all_lines, read_table

log = logging.getLogger(__name__)

NEXT_RETRAINING = datetime(2024, 7, 15, 11, 18)


def train_recommender(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_dir: str | None = None,
    header_names: Sequence[str] = HEADER_NAMES,
    n_trials: int = 1,
    experiment: str = EXPERIMENT,
    seed: int = SEED,
    out_dir: str | None = None,
) -> DataFrame:
    """Train, evaluate, save and log ranking models from a directory of CSV export files.

    The files are ingested and their lines encoded, split and rated. Each trial then samples its
    hyperparameters, is fitted on the training set and is evaluated on the holdout set. Returns one row
    per trial, with the dataset sizes, the hyperparameters and the eight metrics.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    lines = ingest_export(
        spark, data_dir, csv_dir=csv_dir, header_names=header_names, out_dir=out_dir
    )
    study = Study.on_drawn_split(
        lines.select(*LINE_COLUMNS), seed, out_dir, experiment, "export"
    )
    results = study.run(study.draw(range(n_trials), seed))

    n_codes = dict(
        union_dictionaries(study.dictionaries).groupBy("kind").count().collect()
    )
    sizes = {
        "n_lines": lines.count(),
        **{
            f"n_{entity_type.name}s": n_codes.get(entity_type.name, 0)
            for entity_type in study.dictionaries
        },
        "n_train": study.training.n_pairs,
        "n_test": study.holdout.baskets.count(),
    }
    size_columns = (
        lit(size).cast("bigint").alias(name) for name, size in sizes.items()
    )
    return results.select(
        "trial", "run_id", *size_columns, *results.drop("trial", "run_id").columns
    )


def bpr_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    params: BprParams = BprParams(),
    out_dir: str | None = None,
) -> DataFrame:
    """Fit BPR factors that rank each basket's own products above the others, and save them as a run.

    Returns the saved model as `(kind, name, features, bias)`, with a row per basket and per product.
    """
    lines = filter_valid_lines(read_table(spark, data_dir, "basket_lines"))
    return (
        _fit_and_publish(lines, params, resolve_output_dir(spark, out_dir))
        .factors()
        .listed()
    )


def bpr_warm_start(
    spark: SparkSession,
    data_dir: str,
    *,
    run_id: str = SERVED_RUN,
    registry: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Train on the export and the feed, warm-starting from a run's factors to keep the latent space aligned.

    The result is saved as a new run and returned in the same format as `bpr_fit`. Training is checkpointed
    after every cycle, and a rerun with the same `out_dir` resumes from the latest checkpoint.
    """
    base_run = load_run(spark, data_dir, run_id, registry)
    lines = filter_valid_lines(read_all_lines(spark, data_dir))
    params = BprParams(k=base_run.catalogue.k)
    return (
        _fit_and_publish(lines, params, resolve_output_dir(spark, out_dir), base_run)
        .factors()
        .listed()
    )


def monthly_retrain(
    spark: SparkSession,
    data_dir: str,
    *,
    scheduled_at: datetime = NEXT_RETRAINING,
    params: BprParams = BprParams(),
    top_n: int = DEFAULT_TOP_N,
    experiment: str = EXPERIMENT,
    out_dir: str | None = None,
) -> DataFrame:
    """Retrain on the export plus the lines that arrived before `scheduled_at`, so that new baskets can be served.

    The model and rebuilt dictionaries are saved as a new run and logged with holdout metrics. A rerun
    for the same `scheduled_at` reuses that run. Returns the run's top products for every basket.
    """
    lines = filter_valid_lines(
        read_all_lines(spark, data_dir, arrived_before=scheduled_at)
    )
    out_dir = resolve_output_dir(spark, out_dir)
    study = Study.on_drawn_split(
        lines, params.seed, out_dir, experiment, scheduled_at.isoformat()
    )
    study.complete(0, params)
    run = study.registry.load(study.run_id(0, params))
    return explode_ranked_products(
        top_products(run.baskets().drop("basket_id"), run.catalogue, top_n)
    )


def train_and_serve(
    spark: SparkSession,
    data_dir: str,
    *,
    params: BprParams = BprParams(),
    out_dir: str | None = None,
) -> DataFrame:
    """Fit and save a run, then serve and log all requests using only the saved run.

    This exercises the training-to-serving path end to end. Returns the prediction log, one row per product.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    run = _fit_and_publish(
        filter_valid_lines(read_table(spark, data_dir, "basket_lines")), params, out_dir
    )
    prediction_log = PredictionLog(spark, out_dir)
    prediction_log.answer_new(
        read_table(spark, data_dir, "predict_requests"), Recommender(run).answer
    )
    return prediction_log.flattened().select(
        "request_id", "rank", "status", "product_id", "product_name", "score"
    )


def _fit_and_publish(
    lines: DataFrame, params: BprParams, out_dir: str, base_run: Run | None = None
) -> Run:
    """Fit and publish a run on all of `lines` unless it already exists, then load it from the registry."""
    spark = lines.sparkSession
    registry = RunRegistry(spark, out_dir)
    training_set = TrainingSet.of(lines)
    run_id = derive_run_id(
        training_set.fingerprint, params, base_run and base_run.run_id
    )
    if not registry.has(run_id):
        checkpoint_store = base_run and Store(spark, f"{out_dir}/progress/{run_id}")
        trainer = BprTrainer(
            training_set,
            params,
            start=base_run and base_run.factors(),
            progress=checkpoint_store,
        )
        dictionaries, factors = run_concurrently(
            spark, lambda: build_dictionaries(lines), trainer.finish
        )
        registry.publish(Run.of_factors(run_id, dictionaries, factors))
    log.info("The model is saved as run %s", run_id)
    return registry.load(run_id)
