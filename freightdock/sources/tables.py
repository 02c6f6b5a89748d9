"""Read tables from a data directory that stores each as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightdock.schemas import TABLES
from freightdock.sources.filesystem import Folder

# Tables of unparsed text. They compress so well that a few megabytes, which Spark reads in a
# single task, take seconds to parse.
_TEXT_TABLES = {"report_files", "staged_waybills", "staged_statements"}
_TEXT_BYTES_PER_TASK = 256 << 10
_MIN_SCAN_BYTES = 4 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan a table with its declared schema, without repartitioning."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with enough parallelism for row-level processing.

    A text table too small for its scan to use all cores is repartitioned; a large one is
    never shuffled.
    """
    df = scan_table(spark, data_dir, name)
    if name not in _TEXT_TABLES:
        return df
    size_bytes = Folder(spark, table_path(data_dir, name)).size()
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _TEXT_BYTES_PER_TASK)
    if num_partitions > 1 and size_bytes < num_cores * _MIN_SCAN_BYTES:
        return df.repartition(num_partitions, TABLES[name][0].name)
    return df


def read_mapping(spark: SparkSession, path: str) -> DataFrame:
    """Read mapping rules from Parquet, or from a ``.csv`` file with a header line."""
    reader = spark.read.schema(TABLES["mapping_rules"])
    if str(path).endswith(".csv"):
        return reader.csv(
            str(path), header=True, enforceSchema=False, escape='"', mode="FAILFAST"
        )
    return reader.parquet(str(path))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables with ``read_table``, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
