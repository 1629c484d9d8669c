"""Apply each micro-batch of a stream to versioned tables, exactly once.

The stream writes to a Parquet staging sink (the *inbox*) with one partition per micro-batch, and a
batch job then processes each committed batch. The sink is exactly-once and target tables record
the batches they applied, so stopping at any point causes no data loss or duplicates.

Compared with ``foreachBatch``, a merge reads a staged batch instead of recomputing it, batches
stay available for auditing, and no callback port is opened in the Python process.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, unix_millis
from pyspark.sql.streaming import StreamingQuery

from dimlake.lake.snapshot import format_batch_name
from dimlake.sources.catalog import COMPRESSION
from dimlake.sources.files import Folder
from dimlake.workspace import make_unique_name

_SERIES_ID_FILE = "series"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming job.

    By default the job processes all available data and stops, which suits scheduled runs. With
    ``keep_running``, it polls for new files every ``poll_seconds`` while that callback returns true.
    """

    keep_running: Callable[[], bool] | None = None
    poll_seconds: float = 5.0


AVAILABLE_NOW = TriggerConfig()


class ParquetSink:
    """An exactly-once Parquet sink that stores its data and checkpoint under ``folder``."""

    def __init__(self, stream_df: DataFrame, folder: str, partition_by: Sequence[str]):
        self._stream = stream_df
        self._folder = folder
        self._partition_by = list(partition_by)

    def fill(
        self, trigger: TriggerConfig, on_progress: Callable[[], None] = lambda: None
    ) -> None:
        """Run the stream, calling ``on_progress`` at the first poll, after new rows and at the end.

        A poll does not access the sink's files if the source offsets are unchanged.
        """
        query, last_offsets = self._start(trigger), None
        try:
            while not query.awaitTermination(trigger.poll_seconds):
                if (current_offsets := _get_end_offsets(query)) != last_offsets:
                    on_progress()
                    last_offsets = current_offsets
                if trigger.keep_running and not trigger.keep_running():
                    break
        finally:
            query.stop()
        on_progress()

    def read(self) -> DataFrame:
        """Read all committed micro-batches."""
        reader = self._stream.sparkSession.read.schema(self._stream.schema)
        return reader.parquet(f"{self._folder}/rows")

    def _start(self, trigger: TriggerConfig) -> StreamingQuery:
        writer = self._stream.writeStream.format("parquet").partitionBy(
            self._partition_by
        )
        if trigger.keep_running:
            writer = writer.trigger(
                processingTime=f"{int(trigger.poll_seconds * 1000)} milliseconds"
            )
        else:
            writer = writer.trigger(availableNow=True)
        return writer.start(
            f"{self._folder}/rows",
            checkpointLocation=f"{self._folder}/checkpoint",
            compression=COMPRESSION,
        )


def _get_end_offsets(query: StreamingQuery) -> list[str]:
    progress = query.lastProgress
    return [source.endOffset for source in progress.sources] if progress else []


def apply_batches(
    stream_df: DataFrame,
    folder: str,
    apply_batch: Callable[[DataFrame, str], None],
    get_last_applied: Callable[[str], int],
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Call ``apply_batch(batch_df, batch_name)`` for each pending micro-batch, oldest first.

    An inbox's batches form a numbered series. ``apply_batch`` must record ``batch_name`` in its
    final commit, and ``get_last_applied`` must return the highest batch number recorded for a
    series. No other state is needed, however long the stream runs. Returns all rows in the inbox.
    """
    inbox_folder = Folder(stream_df.sparkSession, folder)
    inbox_folder.publish_text(_SERIES_ID_FILE, make_unique_name("inbox"))
    series_id = inbox_folder.read_text(_SERIES_ID_FILE)
    last_applied = get_last_applied(series_id)

    # In a stream, current_timestamp() is the micro-batch timestamp, which is checkpointed. Adding
    # the clock skew keeps batch numbers increasing after a restart on a host whose clock is behind.
    skew_ms = max(0, last_applied + 1 - time.time_ns() // 10**6)
    timestamped_df = stream_df.withColumn(
        "received_ms", unix_millis(current_timestamp()) + skew_ms
    )
    sink = ParquetSink(timestamped_df, folder, ["received_ms"])

    def apply_new_batches() -> None:
        nonlocal last_applied
        pending_df = sink.read().filter(col("received_ms") > last_applied)
        for (received_ms,) in sorted(
            pending_df.select("received_ms").distinct().collect()
        ):
            batch_df = pending_df.filter(col("received_ms") == received_ms).drop(
                "received_ms"
            )
            apply_batch(batch_df, format_batch_name(series_id, received_ms))
            last_applied = received_ms

    sink.fill(trigger, apply_new_batches)
    return sink.read()
