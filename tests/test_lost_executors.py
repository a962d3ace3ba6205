"""Fault tolerance tests that simulate executor loss by repeatedly dropping shuffle output."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from pannier.settings import BLOCK_PAIRS, HOT_KEY_ROWS
from tests.helpers import JOBS, configured, collect_sorted_rows


@contextmanager
def losing_shuffle_output(
    spark, n_losses: int = 25, every_seconds: float = 0.4
) -> Iterator[None]:
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_shuffle_output() -> None:
        for _ in range(n_losses):
            if stop_event.wait(every_seconds):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "name", ["build_training_set", "train_and_serve", "stream_owner_ratings"]
)
def test_shuffle_output_loss_does_not_change_result(spark, awkward_dir, name):
    with configured(
        spark,
        {HOT_KEY_ROWS: 10, BLOCK_PAIRS: 60, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        expected = collect_sorted_rows(JOBS[name](spark, awkward_dir))
        with losing_shuffle_output(spark):
            assert collect_sorted_rows(JOBS[name](spark, awkward_dir)) == expected
