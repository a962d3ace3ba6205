"""Run a streaming query that writes to a stored table."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from pannier.session import create_local_df
from pannier.sinks.paths import SharedPath


def run_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    out_dir: str,
    name: str,
    interval: str | None,
) -> None:
    """Call `process_batch` with each micro-batch and its id, resuming from the checkpoint at `<out_dir>/streams/<name>`.

    Without `interval`, return once all available input is processed. With one, such as '1 minute',
    trigger at that interval until stopped. The last batch may be replayed after a restart.
    A new stream with no input processes one empty batch with id -1, so that its tables are created.
    """
    checkpoint_dir = SharedPath(stream_df.sparkSession, f"{out_dir}/streams/{name}")
    has_started = checkpoint_dir.exists()

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal has_started
        has_started = True
        process_batch(batch_df, batch_id)

    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    query = (
        stream_df.writeStream.foreachBatch(on_batch)
        .trigger(**trigger)
        .start(checkpointLocation=checkpoint_dir.path)
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not has_started:
        process_batch(
            create_local_df(stream_df.sparkSession, [], stream_df.schema.toDDL()), -1
        )
