"""Tests for batch job side outputs, failure recovery and idempotency."""

import logging
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from pannier.operators.encoding import assign_new_codes
from pannier.operators.lines import filter_valid_lines
from pannier.operators.requests import UnknownBasketError
from pannier.plans import datasets, dictionaries, history, ingestion, serving
from pannier.plans.ingestion_sql import MERGE_LINE_FEED
from pannier.plans.serving_sql import ANSWER_REQUESTS, RECOMMEND_BASKETS
from pannier.settings import SERVED_RUN
from pannier.sinks.export_table import ExportTable
from pannier.sinks.paths import SharedPath
from pannier.sinks.prediction_log import PredictionLog
from pannier.sinks.registry import UnknownRunError, load_dictionaries
from pannier.sinks.store import Store, load_table
from pannier.sources.export import REJECT_REASONS
from pannier.sources.tables import read_all_lines
from pannier.streaming.results_sql import STREAM_OWNER_RATINGS
from tests.helpers import (
    add_rows,
    assert_matches_sql,
    assert_same_rows,
    failing_call,
    line,
)


def test_ingestion_is_idempotent_for_accepted_and_quarantined_records(
    spark, awkward_dir, out_dir
):
    ingestion.ingest_export(spark, awkward_dir, out_dir=out_dir)
    lines = ingestion.ingest_export(spark, awkward_dir, out_dir=out_dir)
    audit = ingestion.audit_export_files(spark, awkward_dir).collect()
    quarantine = ExportTable(spark, out_dir).quarantine()
    assert lines.count() == sum(file.n_accepted for file in audit)
    rejected_counts = Counter(
        {
            (file.file_name, reason): file[f"n_{reason}"]
            for file in audit
            for reason in REJECT_REASONS
        }
    )
    assert (
        Counter(quarantine.select("file_name", "reason").collect()) == rejected_counts
    )
    assert ("lacking.csv", "missing_column", "milk,true") in quarantine.drop(
        "arrival_day"
    ).collect()


def test_ingestion_supports_custom_header_names(spark, tmp_path):
    (tmp_path / "train.csv").write_text(
        "item,list,user,done,made,changed\nmilk,b1,ann,False,,\n"
    )
    header_names = ("list", "user", "item", "done", "made", "changed")
    lines = ingestion.ingest_export(
        spark, "unused", csv_dir=str(tmp_path), header_names=header_names
    )
    assert lines.collect() == [("train.csv", "b1", "ann", "milk", False, None, None)]
    assert (tmp_path / "train.csv").exists()


def test_interrupted_merge_resumes_and_rerun_writes_nothing(
    spark, awkward_dir, out_dir
):
    with failing_call(SharedPath, "write_text", number=3):
        ingestion.merge_line_feed(spark, awkward_dir, out_dir=out_dir)
    assert_matches_sql(
        ingestion.merge_line_feed(spark, awkward_dir, out_dir=out_dir),
        awkward_dir,
        MERGE_LINE_FEED,
    )
    files_before = sorted(Path(out_dir).rglob("*"))
    assert_matches_sql(
        ingestion.merge_line_feed(spark, awkward_dir, out_dir=out_dir),
        awkward_dir,
        MERGE_LINE_FEED,
    )
    assert sorted(Path(out_dir).rglob("*")) == files_before


def test_extended_dictionaries_need_no_new_codes(spark, awkward_dir, out_dir):
    dictionaries.extend_dictionaries(spark, awkward_dir, out_dir=out_dir)
    extended = load_dictionaries(spark, out_dir, f"{SERVED_RUN}-extended")
    assert all(
        new_codes.isEmpty()
        for new_codes in assign_new_codes(
            extended, filter_valid_lines(read_all_lines(spark, awkward_dir))
        ).values()
    )


def test_remove_holdout_logs_removed_line_count(spark, tmp_path, caplog):
    add_rows(
        tmp_path,
        "basket_lines",
        [line("b1", "ann", "milk"), line("b1", None, "milk"), line("b1", "ann", None)],
    )
    add_rows(
        tmp_path, "test_lines", [line("b1", None, "milk"), line("b1", "ann", None)]
    )
    with caplog.at_level(logging.INFO, "pannier"):
        assert datasets.remove_holdout(spark, str(tmp_path)).collect() == [
            line("b1", "ann", None)
        ]
    assert "Removed 2 held-out lines" in caplog.text


def test_unknown_or_partially_written_run_is_rejected(spark, awkward_dir, out_dir):
    spark.range(1).write.parquet(
        f"{out_dir}/runs/run-half/0000000000-abandoned/basket_codes"
    )
    for registry in (None, out_dir):
        with pytest.raises(UnknownRunError, match="'half'"):
            serving.recommend_baskets(
                spark, awkward_dir, run_id="half", registry=registry
            )


def test_each_request_is_logged_once_with_its_nested_prediction(
    spark, awkward_dir, out_dir
):
    serving.answer_requests(spark, awkward_dir, out_dir=out_dir)
    responses = serving.answer_requests(spark, awkward_dir, out_dir=out_dir)
    assert_matches_sql(responses, awkward_dir, ANSWER_REQUESTS)

    recommendations = responses.filter("rank > 0").collect()
    for record in PredictionLog(spark, out_dir).read().collect():
        request_rows = [
            row for row in recommendations if row.request_id == record.request_id
        ]
        expected_maps = tuple(
            {str(row.product_id): row[field] for row in request_rows}
            for field in ("product_name", "score")
        )
        assert record.prediction == (expected_maps if record.status == "ok" else None)


def test_response_documents_round_trip(spark, awkward_dir, tmp_path):
    add_rows(
        tmp_path,
        "prediction_log",
        serving.answer_documents(spark, awkward_dir).collect(),
    )
    flattened = history.flatten_prediction_log(spark, str(tmp_path)).drop("logged_at")
    columns = (
        "request_id::TEXT AS log_key, rank, basket_key, product_id, product_name, score"
    )
    assert_matches_sql(
        flattened,
        awkward_dir,
        f"SELECT {columns} FROM ({ANSWER_REQUESTS}) WHERE rank > 0",
    )


def test_rejected_requests_are_quarantined_and_raise_in_strict_mode(
    spark, awkward_dir, out_dir
):
    encoded = serving.encode_requests(spark, awkward_dir, out_dir=out_dir)
    assert_same_rows(
        load_table(spark, out_dir, "refused_requests"),
        encoded.filter(col("status") != "ok"),
    )
    with pytest.raises(UnknownBasketError):
        serving.encode_requests(spark, awkward_dir, strict=True)


def test_malformed_predictions_are_quarantined_unmodified(spark, awkward_dir, out_dir):
    history.flatten_prediction_log(spark, awkward_dir, out_dir=out_dir)
    quarantine = Store(spark, f"{out_dir}/logged_answers").read("quarantine")
    assert_matches_sql(
        quarantine,
        awkward_dir,
        "FROM prediction_log WHERE json_valid(prediction) IS NOT TRUE",
    )
