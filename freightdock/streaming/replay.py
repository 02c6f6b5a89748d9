"""Replay a stored table through a streaming job to rebuild its output or do a dry run."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from freightdock.runtime import run_in_parallel, temporary_folder
from freightdock.sources.warehouse import Warehouse

ARRIVALS = 3

StartJob = Callable[[DataFrame, Warehouse], StreamingQuery]


def split_arrivals_by_range(
    df: DataFrame, column: str, num_batches: int = ARRIVALS
) -> list[DataFrame]:
    """Split a DataFrame into roughly equal batches by consecutive ranges of ``column``."""
    quantiles = [index / num_batches for index in range(1, num_batches)]
    bounds = df.select(F.percentile_approx(column, quantiles)).first()[0] or []
    batch_index = sum(
        ((F.col(column) > bound).cast("int") for bound in bounds), F.lit(0)
    )
    return [df.filter(batch_index == index) for index in range(num_batches)]


def split_arrivals_by_hash(
    df: DataFrame, column: str, num_batches: int = ARRIVALS
) -> list[DataFrame]:
    """Split a DataFrame into batches by the hash of ``column`` to simulate late-arriving rows."""
    batch_index = F.pmod(F.xxhash64(column), num_batches)
    return [df.filter(batch_index == index) for index in range(num_batches)]


def replay(
    arrivals: Sequence[DataFrame], warehouse: Warehouse, start: StartJob
) -> Warehouse:
    """Feed batches to a streaming job via a landing directory and return the populated warehouse.

    The job stops after the first batch. The remaining batches are written while it is down, and it
    then restarts using only its checkpoint and the persisted tables.
    """
    spark = warehouse.spark
    schema = arrivals[0].schema
    with temporary_folder(spark, "landing") as landing_dir:
        write_tasks = [
            partial(batch_df.write.parquet, f"{landing_dir}/arrival-{index}")
            for index, batch_df in enumerate(arrivals)
        ]
        for pending_writes in (write_tasks[:1], write_tasks[1:]):
            run_in_parallel(spark, pending_writes)
            stream_df = spark.readStream.schema(schema).parquet(
                landing_dir, recursiveFileLookup=True
            )
            warehouse = warehouse.reopen()
            start(stream_df, warehouse).awaitTermination()
    return warehouse
