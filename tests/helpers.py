"""Test helpers for writing input tables, querying them with DuckDB, and comparing results."""

import importlib.util
import itertools
import math
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from pannier.cli import find_jobs
from pannier.session import ddl_to_arrow_schema, create_local_df
from pannier.settings import BLOCK_PAIRS, BROADCAST_BYTES, HOT_KEY_ROWS, IntSetting
from pannier.sources.tables import LINE_SCHEMA, SCHEMAS
from pannier.streaming import results_sql

JOBS = find_jobs()

# Thresholds low enough that a few dozen rows exercise the code paths for huge catalogues and hot keys.
TIGHT_LIMITS = {BROADCAST_BYTES: 900, HOT_KEY_ROWS: 10, BLOCK_PAIRS: 60}


@contextmanager
def configured(
    spark: SparkSession, settings: Mapping[IntSetting | str, object]
) -> Iterator[None]:
    overrides = {
        getattr(setting, "key", setting): str(value)
        for setting, value in settings.items()
    }
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def failing_call(owner: type, method: str, number: int = 1) -> Iterator[None]:
    """Inject an error in place of the `number`-th call to `method`, and assert that the block raises it."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def maybe_fail(*args, **kwargs):
        if next(call_counter) == number:
            raise RuntimeError("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, method, maybe_fail)
        yield


def line(
    basket,
    owner,
    product,
    selected=True,
    created=datetime(2024, 1, 1),
    updated=datetime(2024, 1, 1),
) -> tuple:
    return basket, owner, product, selected, created, updated


def create_lines_df(spark: SparkSession, lines: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, lines, LINE_SCHEMA)


def add_rows(data_dir: Path | str, table: str, rows: Iterable[Sequence]) -> None:
    """Append `rows` to an input table as a new Parquet file."""
    schema = ddl_to_arrow_schema(SCHEMAS[table])
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def get_reference_sql(job_name: str) -> str | None:
    """Return a job's reference SQL: the constant named after it in its companion SQL module, if any."""
    sql_module_name = f"{JOBS[job_name].__module__}_sql"
    module = (
        importlib.import_module(sql_module_name)
        if importlib.util.find_spec(sql_module_name)
        else results_sql
    )
    return getattr(module, job_name.upper(), None)


def connect_duckdb(data_dir: Path | str, **results: DataFrame):
    """Open a DuckDB connection with a view for each input table and each DataFrame in `results`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    for name, result in results.items():
        connection.register(name, result.toArrow())
    return connection


def query(data_dir: Path | str, sql: str, **results: DataFrame) -> list[tuple]:
    return connect_duckdb(data_dir, **results).sql(sql).fetchall()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def counting_input(
    spark: SparkSession, *, shuffled: bool = False
) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with each stage's input record count, or its shuffle write count if `shuffled`."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    counts = []

    def run_marker_stage() -> int:
        spark.sparkContext.setJobGroup(job_group := uuid.uuid4().hex, "mark")
        spark.range(1, numPartitions=1).collect()
        context.clearJobGroup()
        context.listenerBus().waitUntilEmpty()
        return tracker.getJobInfo(*tracker.getJobIdsForGroup(job_group)).stageIds[0]

    first_stage_id = run_marker_stage() + 1
    yield counts
    for stage_id in range(first_stage_id, run_marker_stage()):
        if tracker.getStageInfo(stage_id):
            attempt = context.statusStore().lastStageAttempt(stage_id)
            counts.append(
                attempt.shuffleWriteRecords() if shuffled else attempt.inputRecords()
            )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows in a deterministic order that depends only on their values."""
    return _sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order. Floats may differ by 1e-9."""
    left, right = (
        collect_sorted_rows(rows) if isinstance(rows, DataFrame) else _sort_rows(rows)
        for rows in (actual, expected)
    )
    mismatches = [pair for pair in zip(left, right) if not _is_close(*pair)]
    assert (len(left), mismatches[:3]) == (len(right), [])


def assert_matches_sql(result: DataFrame, data_dir: Path | str, sql: str) -> None:
    expected = connect_duckdb(data_dir).sql(sql)
    assert result.columns == list(expected.columns)
    assert_same_rows(result, expected.fetchall())


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for value in row if not isinstance(value, (float, list))
        ]
        return exact_values, [
            f"{value:.7g}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _is_close(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right
