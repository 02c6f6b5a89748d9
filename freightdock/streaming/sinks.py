"""Streaming sinks that write to a warehouse with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from freightdock.runtime import materialise, sql_settings
from freightdock.sources.warehouse import FOLDER_COLUMN, Warehouse

_QUERY_ID_PROPERTY = "sql.streaming.queryId"

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: Callable[[DataFrame, str], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``handler(batch_df, batch_label)`` for each micro-batch.

    A batch replayed after a crash has the same label, so the handler can detect batches it has
    already committed. The checkpoint is stored in the warehouse folder, alongside the output
    tables. With an ``interval`` such as ``"1 minute"`` the query runs until stopped; otherwise it
    processes the available data and terminates. State is stored off-heap in RocksDB unless the
    session configures another state store provider.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            _QUERY_ID_PROPERTY
        )
        handler(batch_df, f"{name} {query_id} batch {batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{warehouse.folder}/streams/{name}")
        .trigger(**trigger)
    )
    spark = stream_df.sparkSession
    provider = spark.conf.get(STATE_STORE_SETTING, None) or ROCKSDB_PROVIDER
    with sql_settings(spark, {STATE_STORE_SETTING: provider}):
        return writer.start()


def last_batch_key(table: str) -> str:
    """Return the metadata key for a table's last committed micro-batch, used to detect replays."""
    return f"last batch of {table}"


def start_upsert_stream(
    aggregated_df: DataFrame,
    keys: list[str],
    warehouse: Warehouse,
    table: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each batch of a streaming aggregate into a table, matching on non-null keys."""

    def upsert_batch(batch_df: DataFrame, batch_label: str) -> None:
        # Even a replayed batch must be evaluated so that Spark updates its state store.
        updates_df = materialise(batch_df)
        if warehouse.facts.get(last_batch_key(table)) == batch_label:
            return
        folders, merged_df = [], updates_df
        if warehouse.has(table):
            matched_df = warehouse.read_located(table).join(updates_df, keys, "semi")
            folders = [
                name
                for (name,) in matched_df.select(FOLDER_COLUMN).distinct().collect()
            ]
            unchanged_df = warehouse.read(table, folders).join(updates_df, keys, "anti")
            merged_df = unchanged_df.unionByName(updates_df)
        part = warehouse.write(table, merged_df, folders)
        warehouse.commit(batch_label, [part], **{last_batch_key(table): batch_label})

    return start_stream(aggregated_df, warehouse, table, upsert_batch, interval)
