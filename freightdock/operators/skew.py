"""Aggregations and joins for skewed data.

A window over a hot key sends all of its rows to one task, and Spark cannot split a window. These
operators produce the same results using partial aggregation, salting and splittable joins.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maximum number of rows that ``join_small_aggregate`` will broadcast from the driver.
FEW_ROWS = 10_000

# Job row count up to which ``force_shuffle_if_large`` lets Spark choose the join strategy.
BROADCAST_ROWS = 50_000

_SALT = "_salt"
_KEY_HASH = "_key_hash"
_MIN_SALTS = 64

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def max_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order``. Nulls sort lowest.

    With map-side partial aggregation, a hot key shuffles only one row per task.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    max_row = F.max_by(F.struct(*value_columns), F.struct(*order))
    return rows.groupBy(*keys).agg(max_row.alias("_best")).select(*keys, "_best.*")


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: AggregateSpec
) -> DataFrame:
    """Add group aggregates to each row, like an unordered window but salted to handle skew.

    Each aggregate is ``(F.min | F.max | F.sum, value)``. ``salt_by`` names a high-cardinality
    column, such as an id. Rows with a null key belong to no group and get null aggregates.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn(
        _SALT, F.pmod(F.xxhash64(salt_by), max(num_partitions, _MIN_SALTS))
    )
    partial_aggregates = salted.groupBy(*keys, _SALT).agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in aggregates.items())
    )
    # Each group now has one row per salt, regardless of its original size.
    group_window = Window.partitionBy(*keys)
    merged = partial_aggregates.withColumns(
        {
            name: agg_func(name).over(group_window)
            for name, (agg_func, _) in aggregates.items()
        }
    )
    return salted.join(merged, [*keys, _SALT], "left").drop(_SALT)


def skew_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split hot keys in ``rows``.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. Aggregating on the keys just before the join
    violates the first condition, and grouping by them afterwards violates the second. Adding the
    key hash as an extra join key forces a dedicated shuffle, which satisfies both.
    """
    key_hash = F.xxhash64(*keys)
    left = rows.withColumn(_KEY_HASH, key_hash)
    right = other.withColumn(_KEY_HASH, key_hash)
    return left.join(right, [*keys, _KEY_HASH], how).drop(_KEY_HASH)


def force_shuffle_if_large(rows: DataFrame, row_count: int) -> DataFrame:
    """Hint a sort-merge join to prevent broadcasting either side if the job's row count is high.

    Spark estimates a join side from its share of the compressed files. The in-memory size can be
    dozens of times larger, so an entire table may be mistakenly broadcast through the driver.
    """
    return rows.hint("merge") if row_count > BROADCAST_ROWS else rows


def join_small_aggregate(
    rows: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with an aggregate that is expected, but not guaranteed, to be small.

    Spark estimates an aggregate's size from its input and would shuffle all of ``rows`` before
    runtime statistics are available. Instead, ``aggregated`` is computed eagerly and broadcast,
    falling back to ``skew_join`` if it has more than ``FEW_ROWS`` rows.
    """
    collected = aggregated.limit(FEW_ROWS + 1).toArrow()
    if collected.num_rows > FEW_ROWS:
        return skew_join(rows, aggregated, keys, how)
    small_df = rows.sparkSession.createDataFrame(collected, aggregated.schema)
    return rows.join(F.broadcast(small_df), list(keys), how)
