"""Tests that CSV exports parse identically regardless of file splits and that no files or records are lost.

All test files, including the malformed ones, are synthetic.
"""

import csv
import io
import logging
from datetime import UTC, datetime
from os import utime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pannier.plans.ingestion import ingest_export
from pannier.session import ddl_to_arrow_schema, create_local_df
from pannier.settings import BROADCAST_BYTES
from pannier.sinks.export_table import ExportTable
from pannier.sinks.paths import SharedPath
from pannier.sources import csv_records
from pannier.sources.export import (
    HEADER_NAMES,
    split_files_into_records,
    validate_records,
)
from pannier.sources.landing import Landing
from pannier.streaming.lines import stream_export_ingest
from tests.helpers import (
    JOBS,
    add_rows,
    assert_matches_sql,
    assert_same_rows,
    configured,
    get_executed_plan,
    collect_sorted_rows,
    get_reference_sql,
)

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
INGEST_JOBS = [ingest_export, stream_export_ingest]


def build_export_csv(products: list[str], line_terminator: str = "\n") -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_terminator)
    writer.writerows(
        [HEADER_NAMES, *(("b1", "ann", product, "", "", "") for product in products)]
    )
    return buffer.getvalue()


@given(
    st.lists(st.text(' ,"\r\n\\aé\ufeff\U0001f9fa', min_size=1), min_size=30),
    st.sampled_from(["\n", "\r\n"]),
)
@settings(max_examples=8, deadline=None)
def test_product_names_round_trip_through_csv(spark, products, line_terminator):
    file = (
        "lines.csv",
        datetime(2024, 1, 1),
        build_export_csv(products, line_terminator),
    )
    files = create_local_df(
        spark, [file], "file_name string, arrived_at timestamp_ntz, csv_text string"
    )
    validated = validate_records(split_files_into_records(files))
    assert validated.select("product", "reason").collect() == [
        (product, None) for product in products
    ]


@given(
    st.lists(st.tuples(st.text('",a\r', max_size=5), st.booleans()), max_size=20),
    st.integers(1, 30),
)
@settings(max_examples=1500, deadline=None)
def test_parsed_records_are_independent_of_split_boundaries(
    spark, lines, max_record_chars
):
    def parse_records(rows: list[tuple]) -> list[tuple]:
        summaries = list(
            csv_records.summarise_pieces(
                (file, split_id, text) for file, _, split_id, text in rows
            )
        )
        arrow_rows = pa.array(
            summaries, pa.struct(ddl_to_arrow_schema(csv_records.SUMMARY_SCHEMA))
        ).to_pylist()
        starts = {
            start[:2]: start[2:]
            for start in csv_records.find_starts(
                tuple(row.values()) for row in arrow_rows
            )
        }
        return [
            (header, record)
            for *_, header, batch in csv_records.parse_file_splits(rows, starts)
            for record in batch
        ]

    unsplit_rows = [("file", 0, 0, text) for text, _ in lines]
    split_rows = [
        ("file", 0, sum(ends_split for _, ends_split in lines[:i]), text)
        for i, (text, _) in enumerate(lines)
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(csv_records, "MAX_RECORD_CHARS", max_record_chars)
        assert parse_records(split_rows) == parse_records(unsplit_rows)
        assert all(
            "\n" not in record or len(record) <= max_record_chars
            for _, record in parse_records(unsplit_rows)
        )


@pytest.mark.parametrize("piece_bytes", [4000, 10**7])
def test_multiline_fields_are_preserved_regardless_of_split_size(
    spark, tmp_path, piece_bytes
):
    products = [f'{i} "a",\r\n\n' * (i % 7) + "é" for i in range(400)] + [
        '"\n' * 20_000
    ]
    arrived_at = datetime(2024, 11, 3, 4)
    path = tmp_path / "a+b 100%.csv"
    path.write_bytes(("\ufeff\r\n" + build_export_csv(products, "\r\n")).encode())
    utime(path, (0, arrived_at.replace(tzinfo=UTC).timestamp()))
    with configured(spark, {MAX_PARTITION_BYTES_KEY: piece_bytes}):
        landing = Landing(SharedPath(spark, str(tmp_path)))
        validated = validate_records(landing.records(landing.read()))
        expected = [(path.name, arrived_at, product, None) for product in products]
        assert_same_rows(
            validated.select("file_name", "arrived_at", "product", "reason"), expected
        )
        assert "Exchange" not in get_executed_plan(validated)


@pytest.mark.parametrize("name", ["ingest_export", "stream_export_ingest"])
def test_edge_case_files_match_reference_sql_with_small_splits(
    spark, awkward_dir, name
):
    with configured(spark, {MAX_PARTITION_BYTES_KEY: 700, BROADCAST_BYTES: 4000}):
        assert_matches_sql(
            JOBS[name](spark, awkward_dir), awkward_dir, get_reference_sql(name)
        )


@pytest.mark.parametrize("job", INGEST_JOBS)
@pytest.mark.parametrize("piece_bytes", [3000, 10**7])
def test_unbalanced_quote_does_not_drop_records(spark, tmp_path, job, piece_bytes):
    products = [
        {10: '12" pizza', 500: '"never closed'}.get(i, f"item {i}") for i in range(1000)
    ]
    (tmp_path / "a.csv").write_text(
        build_export_csv([]) + "".join(f"b1,ann,{product},,,\n" for product in products)
    )
    with configured(spark, {MAX_PARTITION_BYTES_KEY: piece_bytes}):
        assert_same_rows(
            job(spark, "unused", csv_dir=str(tmp_path)).select("product"), zip(products)
        )


@pytest.mark.parametrize("job", INGEST_JOBS)
def test_ingests_archived_file_with_arbitrary_name(spark, tmp_path, job):
    name = "_выгрузка/корзин " * 40 + ".csv"
    add_rows(
        tmp_path,
        "export_files",
        [(name, datetime(2024, 1, 1), build_export_csv(["milk"]))],
    )
    assert collect_sorted_rows(
        job(spark, str(tmp_path)).select("file_name", "product")
    ) == [(name, "milk")]


@pytest.mark.parametrize("job", INGEST_JOBS)
def test_hidden_file_is_logged_and_quarantined_once(
    spark, tmp_path, out_dir, caplog, job
):
    (input_dir := tmp_path / "in").mkdir()
    for name in ("a.csv", "_b.csv", "_SUCCESS"):
        (input_dir / name).write_text(build_export_csv(["milk"]))
    with caplog.at_level(logging.WARNING, "pannier"):
        job(spark, "unused", csv_dir=str(input_dir), out_dir=out_dir)
        assert (
            job(spark, "unused", csv_dir=str(input_dir), out_dir=out_dir).count() == 1
        )
    assert "_b.csv" in caplog.text
    assert collect_sorted_rows(ExportTable(spark, out_dir).quarantine()) == [
        ("_b.csv", None, "hidden_file", None)
    ]
