"""End-to-end tests for the training jobs: model quality, run persistence and warm starts."""

from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pannier.operators.encoding import PRODUCT
from pannier.plans import serving, training
from pannier.plans.ingestion_sql import INGEST_EXPORT
from pannier.plans.shared_sql import ALL_LINES
from pannier.settings import SERVED_RUN
from pannier.sinks.registry import RunRegistry
from pannier.sources.runs import load_run
from tests.brute_force import Model, load_baskets, count_hits
from tests.helpers import assert_same_rows


def assert_beats_popularity(model: Model, data_dir: str, train: dict) -> None:
    test = {
        basket: products
        for basket, products in load_baskets(data_dir, "test_lines").items()
        if basket in train
    }
    assert set(model.baskets) == set(train)
    assert model.products == sorted(set().union(*train.values()))
    assert model.auc(test, train) >= Model.popularity(train).auc(test, train) + 0.05


def test_fit_beats_popularity_on_held_out_lines(spark, medium_dir, out_dir):
    model = Model.of(training.bpr_fit(spark, medium_dir, out_dir=out_dir))
    assert model.features.shape[1] == 8
    assert_beats_popularity(model, medium_dir, load_baskets(medium_dir))
    assert len(RunRegistry(spark, out_dir).run_ids()) == 1


def test_warm_start_keeps_factors_aligned_and_learns_new_baskets(spark, medium_dir):
    old_model = Model.of(load_run(spark, medium_dir, SERVED_RUN).factors().listed())
    new_model = Model.of(training.bpr_warm_start(spark, medium_dir))
    train = load_baskets(medium_dir, ALL_LINES)
    assert_beats_popularity(new_model, medium_dir, train)

    new_vectors = dict(zip(new_model.products, new_model.features))
    cosine_similarities = [
        old_vector
        @ new_vectors[product]
        / np.linalg.norm(old_vector)
        / np.linalg.norm(new_vectors[product])
        for product, old_vector in zip(old_model.products, old_model.features)
        if old_vector.any() and product in new_vectors
    ]
    assert np.mean(cosine_similarities) >= 0.4
    new_baskets = {
        basket: products
        for basket, products in train.items()
        if basket not in old_model.baskets
    }
    assert new_model.auc(new_baskets, {}) > new_model.biases_only().auc(new_baskets, {})


def test_retraining_covers_every_basket_and_beats_popularity(spark, medium_dir):
    recommendations = training.monthly_retrain(spark, medium_dir).collect()
    train = load_baskets(medium_dir, ALL_LINES)
    test = load_baskets(medium_dir, "test_lines")
    popularity_model = Model.popularity(train)

    assert sorted(row[:2] for row in recommendations) == [
        (basket, rank) for basket in sorted(train) for rank in range(1, 6)
    ]
    assert all(
        popularity_model.products[row.product_id] == row.product_name
        for row in recommendations
    )
    popular_products = popularity_model.top("", 5)
    baseline_hits = count_hits(
        ((basket, product) for basket in train for product in popular_products), test
    )
    assert (
        count_hits(
            ((row.basket_key, row.product_name) for row in recommendations), test
        )
        >= 1.1 * baseline_hits
    )


def test_newly_trained_run_returns_same_responses_when_served_from_registry(
    spark, medium_dir, out_dir
):
    responses_df = training.train_and_serve(spark, medium_dir, out_dir=out_dir)
    [run_id] = RunRegistry(spark, out_dir).run_ids()
    served_df = serving.answer_requests(
        spark, medium_dir, run_id=run_id, registry=out_dir
    )
    assert_same_rows(responses_df, served_df.select(*responses_df.columns))

    run = load_run(spark, medium_dir, run_id, out_dir)
    train = load_baskets(medium_dir)
    model = Model.of(run.factors().listed())
    products_by_request = defaultdict(list)
    assert dict(run.codes(PRODUCT).collect()) == {
        product: code for code, product in enumerate(model.products)
    }
    for row in sorted(served_df.collect()):
        assert (row.status == "unknown_basket") == (row.basket_key not in train)
        if row.rank:
            products_by_request[row.request_id, row.basket_key, row.top_n].append(
                row.product_name
            )
    assert all(
        products == model.top(basket, top_n)
        for (_, basket, top_n), products in products_by_request.items()
    )

    top_by_basket = {
        basket: products[0] for (_, basket, _), products in products_by_request.items()
    }
    [most_popular] = Model.popularity(train).top("", 1)
    assert count_hits(top_by_basket.items(), train) > count_hits(
        ((basket, most_popular) for basket in top_by_basket), train
    )
