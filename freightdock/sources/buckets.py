"""Bucketed Parquet I/O, for shuffle-free joins and aggregations on the bucket column.

Spark gets bucketing metadata only from its catalog, so an external table is registered
temporarily while the files are written or a scan is defined.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from freightdock.functions.text import quote, sql_string
from freightdock.operators.skew import join_small_aggregate
from freightdock.sources.layout import Layout

ROWS_PER_BUCKET = 4_000_000
MAX_BUCKETS = 1 << 16


def compute_bucket_count(rows: int) -> int:
    """Return a power of two, to limit a table's distinct bucket counts. 1 means no bucketing."""
    return min(1 << (max(rows // ROWS_PER_BUCKET, 1).bit_length() - 1), MAX_BUCKETS)


def split_skewed_rows(rows: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Split into bucketable rows and rows whose key is null or has over ``ROWS_PER_BUCKET`` rows.

    One task reads a whole bucket, so skewed rows go in unbucketed files for parallel reads.
    """
    hot_keys = rows.groupBy(column).count().filter(F.col("count") > ROWS_PER_BUCKET)
    flagged = join_small_aggregate(
        rows, hot_keys.toDF(column, "_crowd"), [column], "left"
    )
    is_bucketable = F.isnull("_crowd") & F.isnotnull(column)
    input_cols = [quote(name) for name in rows.columns]
    return flagged.filter(is_bucketable).select(input_cols), flagged.filter(
        ~is_bucketable
    ).select(input_cols)


def write_bucketed(df: DataFrame, path: str, layout: Layout, buckets: int) -> None:
    """Write one sorted file per partition and bucket, splitting large ones into several files."""
    bucket_id = F.pmod(F.hash(layout.sort_key), buckets)
    rebalanced = df.withColumn("_bucket", bucket_id).hint(
        "rebalance", layout.partition, "_bucket"
    )
    writer = (
        rebalanced.drop("_bucket")
        .write.partitionBy(layout.partition)
        .options(**layout.options)
    )
    with _temporary_catalog_table(df.sparkSession) as name:
        bucketed_writer = writer.bucketBy(buckets, layout.sort_key).sortBy(
            layout.sort_key
        )
        bucketed_writer.saveAsTable(name, "parquet", path=path)


def read_bucketed(
    spark: SparkSession,
    root: str,
    folders: Sequence[str],
    schema: StructType,
    column: str,
    buckets: int,
) -> DataFrame:
    """Read ``folders`` under ``root`` in a single scan. All must have the given bucket count."""
    location = (
        re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", root) + "/{" + ",".join(folders) + "}"
    )
    with _temporary_catalog_table(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({quote(column)}) INTO {buckets} BUCKETS LOCATION {sql_string(location)}"
        )
        return spark.table(name)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. External table files are kept."""
    name = f"freightdock_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
