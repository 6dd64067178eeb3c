"""Starting, triggering and draining Structured Streaming queries.

Checkpoints live under the shared folder named by ``spark.checkpoint.dir``
(see :func:`tidewater.session.checkpoint_path`), so a restarted query resumes
its offsets and state after an executor or driver loss.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidewater.session import checkpoint_path


def trigger_options(interval: str | None = None, available_now: bool = False) -> dict:
    """``processingTime`` for a fixed micro-batch interval, or ``availableNow`` for bounded input."""
    if available_now:
        return {"availableNow": True}
    return {"processingTime": interval or "5 seconds"}


def run_stream(df: DataFrame, name: str, sink: str = "memory", output_mode: str = "append",
               interval: str | None = None, available_now: bool = False,
               checkpoint: str | None = None, options: dict | None = None) -> StreamingQuery:
    """Start a streaming query with a checkpoint named after the query.

    For ``sink="memory"`` the results are queryable as table ``name``.
    """
    location = checkpoint or checkpoint_path(df.sparkSession, name)
    writer = (df.writeStream.queryName(name).format(sink).outputMode(output_mode)
              .option("checkpointLocation", location)
              .trigger(**trigger_options(interval, available_now)))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    return writer.start()


def per_batch(df: DataFrame, name: str, fn: Callable[[DataFrame, int], None],
              interval: str | None = None, available_now: bool = False,
              checkpoint: str | None = None, output_mode: str = "append") -> StreamingQuery:
    """Apply a batch function to every micro-batch at a fixed interval.

    ``fn(batch_df, batch_id)`` should write idempotently by ``batch_id`` (the
    sinks in :mod:`tidewater.sinks.tables` do), since a batch can be replayed
    after a failure.
    """
    location = checkpoint or checkpoint_path(df.sparkSession, name)
    return (df.writeStream.queryName(name).foreachBatch(fn).outputMode(output_mode)
            .option("checkpointLocation", location)
            .trigger(**trigger_options(interval, available_now)).start())


def drain(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait until a bounded (``availableNow``) query has consumed its input and stopped."""
    if timeout_s is None:
        query.awaitTermination()
    else:
        query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
