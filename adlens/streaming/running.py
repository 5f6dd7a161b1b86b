"""Building blocks for reports kept current while their input arrives.

Two patterns, both exactly-once across restarts:

- ``running_aggregate``: Structured Streaming's stateful aggregation (state
  in the checkpointed state store) for reports with few keys. Each trigger
  emits the complete result, which ``foreachBatch`` writes as the snapshot
  ``v=<batch id>``; a replayed batch rewrites the same snapshot, so readers
  of the latest snapshot never see a partial or doubled result.
- ``partial_aggregates``: for high-cardinality results (user profiles) no
  state is kept: each micro-batch is pre-aggregated and written as its own
  partition ``batch=<id>`` (rewritten on replay), and the current result is
  the sum over partitions, a grouped aggregation that scales like any other.
  ``compact_partial_aggregates`` folds the batches so far into a base table,
  so reads stay proportional to the result, not to the number of batches.

Progress (which input files were consumed) lives in the checkpoint folder,
so a stopped job resumes without losing or repeating input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.session import remove_own_folder
from adlens.sources.sinks import VERSION, folders, read_latest

BATCH = "batch"


#: Snapshots that a running stream leaves for readers that have begun with them.
SNAPSHOTS_KEPT = 3


def _snapshot_writer(root: str) -> Callable[[DataFrame, int], None]:
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{root}/{VERSION}={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        written.append(path)
        while len(written) > SNAPSHOTS_KEPT:
            remove_own_folder(batch.sparkSession, written.pop(0))

    return write


def running_aggregate(
    stream: DataFrame,
    keys: Sequence[str | Column],
    aggregates: Sequence[Column],
    output_root: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start a stateful streaming aggregation that keeps ``output_root``
    current; returns the ``StreamingQuery``."""
    counts = stream.groupBy(*keys).agg(*aggregates)
    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(
        _snapshot_writer(output_root)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def read_running_aggregate(spark: SparkSession, output_root: str) -> DataFrame | None:
    """The current result of a running aggregate (latest complete snapshot)."""
    return read_latest(spark, output_root)


def partial_aggregates(
    stream: DataFrame,
    per_batch: Callable[[DataFrame], DataFrame],
    output_root: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start a stream that writes ``per_batch(micro_batch)`` as partition
    ``batch=<id>`` of ``output_root``; returns the ``StreamingQuery``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        per_batch(batch).write.mode("overwrite").parquet(f"{output_root}/{BATCH}={batch_id}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


UPTO = "upto"


def _base_root(output_root: str) -> str:
    return f"{output_root.rstrip('/')}_base"


def _latest_base(spark: SparkSession, output_root: str) -> tuple[DataFrame | None, int]:
    """The finished base that holds the most batches, and the last of these."""
    done = [name for name, finished in folders(spark, _base_root(output_root), f"{UPTO}=").items() if finished]
    if not done:
        return None, -1
    name = max(done, key=_last_batch)
    return spark.read.parquet(f"{_base_root(output_root)}/{UPTO}={name}"), _last_batch(name)


def _last_batch(name: str) -> int:
    """The batch that a base's folder names; a further try at it carries its number after a dot."""
    return int(name.split(".")[0])


def _current_rows(spark: SparkSession, output_root: str) -> tuple[DataFrame, int]:
    """Rows of the latest base plus the batches after it up to the last
    batch present now, and that batch id. Batches a running stream writes
    later are excluded, so a base never holds a batch it does not name."""
    base, upto = _latest_base(spark, output_root)
    parts = spark.read.parquet(output_root)
    last = parts.agg(F.max(BATCH)).first()[0]
    last = upto if last is None else last
    newer = parts.where((F.col(BATCH) > upto) & (F.col(BATCH) <= last)).drop(BATCH)
    rows = newer if base is None else base.unionByName(newer)
    return rows, last


def read_partial_aggregates(
    spark: SparkSession, output_root: str, keys: Sequence[str], sums: Sequence[str]
) -> DataFrame:
    """Current result of a partial-aggregate stream: the latest compacted
    base plus the sums of the batches written after it (the batch filter
    prunes older batch folders from the scan)."""
    rows, _ = _current_rows(spark, output_root)
    return rows.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in sums])


def compact_partial_aggregates(
    spark: SparkSession, output_root: str, keys: Sequence[str], sums: Sequence[str]
) -> int:
    """Fold every batch written so far into a new base version
    ``<output_root>_base/upto=<last batch>``; returns that batch id.

    Nothing is overwritten: readers keep using the previous base until the
    new one is complete, and then read only the batches after it. A base whose
    write was cut short is never read, and can be written anew. Removing folded
    batches is left to the storage retention policy.
    """
    rows, last = _current_rows(spark, output_root)
    totals = rows.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in sums])
    tries = [name for name in folders(spark, _base_root(output_root), f"{UPTO}=") if _last_batch(name) == last]
    name = f"{last}.{len(tries)}" if tries else str(last)
    totals.write.mode("errorifexists").parquet(f"{_base_root(output_root)}/{UPTO}={name}")
    return last
