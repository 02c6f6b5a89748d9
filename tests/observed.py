"""Helpers for inspecting Spark execution: physical plans, row count metrics and job counts."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def _find_plan_nodes(
    node_type: str, node: JavaObject, ancestors: tuple = ()
) -> Iterator[tuple[JavaObject, tuple]]:
    class_name = node.getClass().getSimpleName()
    if class_name == node_type:
        yield node, ancestors
    if class_name == "AdaptiveSparkPlanExec":
        children = [node.executedPlan()]
    elif class_name.endswith("QueryStageExec"):
        children = [node.plan()]
    elif class_name == "InMemoryTableScanExec":
        children = [node.relation().cachedPlan()]
    else:
        children = [node.children().apply(i) for i in range(node.children().size())]
    for child in children:
        yield from _find_plan_nodes(node_type, child, (class_name, *ancestors))


def _execute_plan(df: DataFrame) -> JavaObject:
    df.collect()
    return df._jdf.queryExecution().executedPlan()


def measure_scans(df: DataFrame, table: str) -> dict[int, tuple[int, bool]]:
    """Execute `df` and return (rows read, is shuffled) per warehouse table scan, by metric ID."""
    scan_stats = {}
    for scan, ancestors in _find_plan_nodes("FileSourceScanExec", _execute_plan(df)):
        if f"/data/{table}/" in scan.relation().location().rootPaths().toString():
            consumers = (
                name for name in ancestors if re.search("Join|Exchange|Aggregate", name)
            )
            rows_metric = scan.metrics().apply("numOutputRows")
            scan_stats[rows_metric.id()] = (
                rows_metric.value(),
                "Exchange" in next(consumers, ""),
            )
    return scan_stats


def measure_shuffles(df: DataFrame, column: str = "") -> list[int]:
    """Execute `df` and return the row count of each shuffle with the given column or field."""
    return [
        exchange.metrics().apply("shuffleRecordsWritten").value()
        for exchange, _ in _find_plan_nodes("ShuffleExchangeExec", _execute_plan(df))
        if f"{column}:" in exchange.schema().catalogString()
    ]


def measure_broadcasts(df: DataFrame) -> list[int]:
    """Execute `df` and return the row count of each broadcast exchange."""
    return [
        exchange.metrics().apply("numOutputRows").value()
        for exchange, _ in _find_plan_nodes("BroadcastExchangeExec", _execute_plan(df))
    ]


def list_input_files(df: DataFrame) -> list[Path]:
    return [Path(unquote(uri).removeprefix("file:")) for uri in df.inputFiles()]


def count_spark_jobs(spark: SparkSession, func: Callable[[], object]) -> int:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        func()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))
