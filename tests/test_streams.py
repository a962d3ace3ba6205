"""Tests for streaming jobs with incremental, out-of-order input and restarts between batches."""

import random
from pathlib import Path

import pytest

from pannier.models.run import RUN_TABLES
from pannier.operators.encoding import BASKET, PRODUCT
from pannier.plans import serving
from pannier.settings import BATCH_BYTES, SERVED_RUN
from pannier.sinks import store
from pannier.sinks.model_versions import ModelVersions
from pannier.sinks.paths import SharedPath
from pannier.sinks.registry import UnknownRunError
from pannier.sinks.store import Store
from pannier.sources.runs import load_run
from pannier.streaming import answers, lines, results_sql, traffic, uptake
from pannier.streaming.model_updates import stream_model_updates
from tests.awkward import FEED_START, generate_edge_case_tables
from tests.brute_force import Model, load_baskets
from tests.helpers import (
    add_rows,
    assert_matches_sql,
    assert_same_rows,
    configured,
    failing_call,
    line,
    collect_sorted_rows,
)

STREAMING_TABLES = ("line_feed", "predict_requests", "export_files")
EXACT_STREAMS = [
    lines.stream_export_ingest,
    lines.stream_dedup_lines,
    lines.stream_owner_ratings,
    answers.stream_recommendations,
    answers.stream_model_rollover,
    traffic.stream_request_health,
    traffic.stream_request_sessions,
    uptake.stream_uptake,
]


class IncrementalTableWriter:
    """Write the edge-case tables: static tables up front, streaming tables in three randomly ordered batches."""

    def __init__(self, folder: Path):
        self.data_dir, self._waiting = str(folder), {}
        for table, rows in generate_edge_case_tables().items():
            if table in STREAMING_TABLES:
                random.Random(1).shuffle(rows)
                self._waiting[table] = [rows[start::3] for start in range(3)]
            else:
                add_rows(folder, table, rows)

    def deliver(self) -> str:
        for table, batches in self._waiting.items():
            add_rows(self.data_dir, table, batches.pop())
        return self.data_dir


@pytest.mark.parametrize("job", EXACT_STREAMS)
def test_restarts_and_batch_boundaries_do_not_change_the_result(
    spark, tmp_path, out_dir, monkeypatch, job
):
    monkeypatch.setattr(store, "MAX_LIVE_COMMITS", 2)
    input_tables = IncrementalTableWriter(tmp_path / "tables")
    # Fail once after a batch is written but before the stream checkpoints it, then again during a write.
    with failing_call(Store, "compact_if_due"):
        job(spark, input_tables.deliver(), out_dir=out_dir)
    job(spark, input_tables.data_dir, out_dir=out_dir)
    with failing_call(SharedPath, "write_text"):
        job(spark, input_tables.deliver(), out_dir=out_dir)
    result_df = job(spark, input_tables.deliver(), out_dir=out_dir)
    assert_matches_sql(
        result_df, input_tables.data_dir, getattr(results_sql, job.__name__.upper())
    )


def test_model_updates_publish_one_version_per_batch_and_preserve_existing_codes(
    spark, tmp_path, out_dir, monkeypatch
):
    monkeypatch.setattr(store, "MAX_LIVE_COMMITS", 2)
    input_tables = IncrementalTableWriter(tmp_path / "tables")
    with failing_call(Store, "compact_if_due"):
        stream_model_updates(spark, input_tables.deliver(), out_dir=out_dir)
    versions = ModelVersions(spark, out_dir)
    first_version_rows = collect_sorted_rows(versions.load(1).factors().listed())
    input_tables.deliver()
    with configured(spark, {BATCH_BYTES: 1}):
        result_df = stream_model_updates(spark, input_tables.deliver(), out_dir=out_dir)

    served_run = load_run(spark, input_tables.data_dir, SERVED_RUN)
    feed_baskets = load_baskets(input_tables.data_dir, "line_feed")
    assert result_df.select("version").distinct().collect() == [(3,)]
    assert (
        collect_sorted_rows(versions.load(1).factors().listed()) == first_version_rows
    )
    assert_same_rows(versions.load(0).factors().listed(), served_run.factors().listed())
    old_model = Model.of(served_run.factors().listed())
    new_model = Model.of(result_df)
    assert sorted(new_model.baskets) == sorted({*old_model.baskets, *feed_baskets})
    assert new_model.products == sorted(
        set(old_model.products).union(*feed_baskets.values())
    )
    for kind in (BASKET, PRODUCT):
        codes = versions.load(3).codes(kind).collect()
        assert set(served_run.codes(kind).collect()) <= set(codes)
        assert len(codes) == len(dict(codes)) == len(set(dict(codes).values()))


def test_single_basket_batch_trains_a_servable_model_version(
    spark, small_dir, tmp_path, out_dir
):
    for table in RUN_TABLES:
        (tmp_path / f"{table}.parquet").symlink_to(f"{small_dir}/{table}.parquet")
    data_dir = str(tmp_path)
    old_model = Model.of(load_run(spark, small_dir, SERVED_RUN).factors().listed())
    new_baskets = {"new": set(old_model.top("", 120)[::30])}
    add_rows(
        data_dir,
        "line_feed",
        [(*line("new", "ann", product), FEED_START) for product in new_baskets["new"]],
    )
    add_rows(data_dir, "predict_requests", [(1, "new", 3, FEED_START)])

    new_model = Model.of(stream_model_updates(spark, data_dir, out_dir=out_dir))
    assert new_model.baskets["new"].any() and new_model.auc(
        new_baskets, {}
    ) > new_model.biases_only().auc(new_baskets, {})
    served_df = serving.answer_requests(
        spark, data_dir, run_id=f"{SERVED_RUN}.1", registry=out_dir
    )
    assert [row.product_name for row in sorted(served_df.collect())] == new_model.top(
        "new", 3
    )
    with pytest.raises(UnknownRunError):
        load_run(spark, data_dir, f"{SERVED_RUN}.2", out_dir)


def test_model_updates_learn_new_baskets_without_degrading_existing_ones(
    spark, medium_dir
):
    old_model = Model.of(load_run(spark, medium_dir, SERVED_RUN).factors().listed())
    new_model = Model.of(stream_model_updates(spark, medium_dir))
    feed_baskets, train, test = (
        load_baskets(medium_dir, table)
        for table in ("line_feed", "basket_lines", "test_lines")
    )
    new_baskets = {
        basket: products
        for basket, products in feed_baskets.items()
        if basket not in old_model.baskets
    }
    assert new_model.auc(new_baskets, {}) > old_model.auc(new_baskets, {}) + 0.1
    assert new_model.auc(test, train) > old_model.auc(test, train) - 0.01
