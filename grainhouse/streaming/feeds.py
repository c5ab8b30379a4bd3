"""Streaming file sources and helpers for running streaming queries."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from grainhouse.errors import MissingInputError
from grainhouse.models.warehouse import Warehouse
from grainhouse.operators.sizing import estimated_bytes
from grainhouse.session import default_conf
from grainhouse.sources import files
from grainhouse.sources.schemas import SCHEMAS
from grainhouse.sources.scratch import materialised
from grainhouse.sources.store import TableStore
from grainhouse.streaming.replay import deliver_new_rows

# Use RocksDB so that state that grows with the data is kept on disk, not on the executor heap.
_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class IngestOptions:
    """Source, batching and trigger options for a streaming job.

    Attributes:
        inbox: Input directory with one subdirectory of incoming Parquet files per extract. If unset,
            each run replays the rows added to the source since the previous run.
        files_per_batch: Maximum number of inbox files per micro-batch. Defaults to all new files.
        replay_batches: Approximate number of micro-batches to split a replay into.
        replay_batch_bytes: Maximum bytes per replay micro-batch. Larger replays use more batches.
        every: Trigger interval, such as ``"5 minutes"``, that keeps the job running. By default the
            job processes all available data and exits, to be restarted by a scheduler.
    """

    inbox: str | None = None
    files_per_batch: int | None = None
    replay_batches: int = 3
    replay_batch_bytes: int = 64 * 1024**3
    every: str | None = None


def read_feed(
    warehouse: Warehouse, store: TableStore, extract_name: str, options: IngestOptions
) -> DataFrame:
    """Read an extract's incoming files as a streaming DataFrame with its declared schema."""
    # With the default maxFileAge, Spark skips files modified more than a week before the newest file.
    reader = warehouse.spark.readStream.schema(SCHEMAS[extract_name]).options(
        maxFileAge="36500d", recursiveFileLookup=True
    )
    if options.inbox is None:
        replay_paths = deliver_new_rows(
            warehouse, store, extract_name, options.replay_batches
        )
        latest_replay_bytes = estimated_bytes(
            warehouse.spark.read.schema(SCHEMAS[extract_name]).parquet(replay_paths[-1])
        )
        batch_bytes = min(
            math.ceil(latest_replay_bytes / options.replay_batches),
            options.replay_batch_bytes,
        )
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(
            files.build_glob(replay_paths)
        )
    input_dir = f"{options.inbox}/{extract_name}"
    if not files.exists(warehouse.spark, input_dir):
        raise MissingInputError(
            f"The inbox has no folder {input_dir} for {extract_name} to arrive in."
        )
    if options.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", options.files_per_batch)
    return reader.parquet(input_dir)


def run_stream(
    stream_df: DataFrame,
    store: TableStore,
    table: str,
    write_batch: Callable[[DataFrame, int], object],
    options: IngestOptions,
    output_mode: str = "append",
) -> DataFrame:
    """Run a streaming query that updates ``table`` through ``write_batch``, then return the table."""
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/{table}/checkpoint")
        .trigger(**trigger)
        .foreachBatch(write_batch)
    )
    # Complete mode is used only where the state is small, so it doesn't need RocksDB.
    with default_conf(
        stream_df.sparkSession, _STATE_ON_DISK if output_mode == "update" else {}
    ):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return store.read(table)


def write_complete_aggregate(
    agg_df: DataFrame, store: TableStore, table: str, options: IngestOptions
) -> DataFrame:
    """Overwrite ``table`` with the full streaming aggregate after each micro-batch.

    Use only for small aggregates, namely totals per company and period.
    """
    store.create_if_missing(table, agg_df.schema)
    return run_stream(
        agg_df,
        store,
        table,
        lambda batch_df, _: store.replace(table, batch_df),
        options,
        "complete",
    )


def apply_aggregate_updates(
    agg_df: DataFrame,
    store: TableStore,
    table: str,
    apply_updates: Callable[[DataFrame], None],
    options: IngestOptions,
) -> DataFrame:
    """Call ``apply_updates`` with the aggregate rows changed by each micro-batch. Supports state of any size.

    The rows are materialised first, so that reading them twice doesn't update the state twice.
    """

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with materialised(batch_df) as updates_df:
            apply_updates(updates_df)

    return run_stream(agg_df, store, table, write_batch, options, "update")
