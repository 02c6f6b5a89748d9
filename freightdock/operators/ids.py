"""Generate surrogate keys for new rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Number of hash buckets, each with its own interleaved id sequence. Fixed so that ids do not depend
# on cluster size.
ID_LANES = 16_384


def assign_ids(
    df: DataFrame, id_column: str, unique_key: Sequence[str], high_water_mark: int
) -> DataFrame:
    """Assign each row a new id greater than ``high_water_mark``.

    Pass the highest id the table has ever held so that ids are never reused.

    The ``unique_key`` columns must uniquely identify each row. Ids depend only on these columns,
    so they are deterministic regardless of partitioning or task retries. Rows are hashed into
    buckets, and bucket ``n`` takes every ``ID_LANES``-th id starting at offset ``n``. This needs
    one shuffle and no coordination, but leaves gaps in the sequence.
    """
    row_index = (
        F.row_number()
        .over(Window.partitionBy("_lane").orderBy(*unique_key))
        .cast("long")
        - 1
    )
    return (
        df.withColumn("_lane", F.pmod(F.xxhash64(*unique_key), ID_LANES))
        .withColumn(
            id_column, row_index * ID_LANES + F.col("_lane") + high_water_mark + 1
        )
        .drop("_lane")
    )
