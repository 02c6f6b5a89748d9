"""Row numbering, pagination and lag/lead without sorting a whole table or group in one task.

Rows are range-partitioned by sort key, with the partition id stored in ``_segment``. Partitions
are processed independently and exchange only a few summary values. The sort order must be total
so that recomputed tasks produce the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from freightdock.runtime import materialise

_SEGMENT = "_segment"

# ``monotonically_increasing_id`` holds a row's index within its partition in the low 33 bits.
_INDEX_MASK = (1 << 33) - 1

# Maximum rank error of the quantile sketch used to locate a page, as a fraction of the row count.
_RANK_ERROR = 1e-4


def with_position(
    df: DataFrame, order: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add a consecutive, zero-based row index in the given ``order``."""
    indexed = materialise(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(_SEGMENT, F.spark_partition_id())
        .withColumn(
            output_column, F.monotonically_increasing_id().bitwiseAND(_INDEX_MASK)
        )
    )
    sizes = dict(_empty_if_single_segment(indexed).groupBy(_SEGMENT).count().collect())
    preceding_sizes = (
        sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))
    )
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(preceding_sizes, initial=0)
    )
    offset = F.expr(f"array({offsets})[{_SEGMENT}]")
    return indexed.withColumn(output_column, F.col(output_column) + offset).drop(
        _SEGMENT
    )


def page(
    df: DataFrame,
    sort_key: Column,
    tiebreakers: Sequence[Column | str],
    start: int,
    size: int,
    row_count: int | None = None,
) -> DataFrame:
    """Return ``size`` rows starting at index ``start``, with each row's index in ``position``.

    Rows are sorted by the numeric ``sort_key`` (ascending, nulls last), then by ``tiebreakers``.
    Pass ``row_count`` if it is already known to avoid recounting.

    Spark's ``offset`` would send all skipped rows to one task. Instead, a quantile sketch with
    bounded rank error finds a narrow ``sort_key`` range guaranteed to contain the page. Only that
    range is sorted; rows below it are just counted.
    """
    if start < 0 or size < 0:
        raise ValueError("start and size of a page cannot be negative")
    keyed = df.withColumn("_lead", F.coalesce(sort_key.cast("double"), F.lit(math.inf)))
    total = max(df.count() if row_count is None else row_count, 1)
    margin = 2 * _RANK_ERROR + 1 / total
    rank_bounds = (start / total - margin, (start + size) / total + margin)
    probabilities = [min(max(bound, 0.0), 1.0) for bound in rank_bounds]
    lower, upper = keyed.approxQuantile("_lead", probabilities, _RANK_ERROR) or (
        -math.inf,
        math.inf,
    )
    skipped_count = keyed.select(F.count_if(F.col("_lead") < lower)).scalar()
    candidates = keyed.filter(F.col("_lead").between(lower, upper))
    return (
        with_position(candidates, ["_lead", *tiebreakers], "position")
        .select((F.col("position") + skipped_count).alias("position"), *df.columns)
        .filter(F.col("position").between(start, start + size - 1))
    )


def with_group_sequence(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
    max_before: Sequence[str] = (),
) -> DataFrame:
    """Compute window columns per group in ascending ``order``, splitting hot keys across tasks.

    Adds ``position`` (one-based) and ``group_size``. Each column ``c`` in ``previous``,
    ``following`` or ``max_before`` adds ``previous_c`` (lag), ``next_c`` (lead) or
    ``max_c_before`` (maximum over the group's preceding rows). Keys must not be null.
    """
    partitioned = materialise(
        df.repartitionByRange(*keys, *order).withColumn(
            _SEGMENT, F.spark_partition_id()
        )
    )
    local_window = Window.partitionBy(_SEGMENT, *keys)
    ordered_window = local_window.orderBy(*order)
    index = F.row_number().over(ordered_window)
    size = F.count("*").over(local_window)

    new_columns = {
        "position": index + F.coalesce("_rows_before", F.lit(0)),
        "group_size": F.coalesce("_group_size", size),
    }
    for name in previous:
        local_value = F.lag(name).over(ordered_window)
        new_columns[f"previous_{name}"] = F.when(index > 1, local_value).otherwise(
            F.col(f"_last_{name}")
        )
    for name in following:
        local_value = F.lead(name).over(ordered_window)
        new_columns[f"next_{name}"] = F.when(index < size, local_value).otherwise(
            F.col(f"_first_{name}")
        )
    for name in max_before:
        local_value = F.max(name).over(_preceding_rows_window(ordered_window))
        new_columns[f"max_{name}_before"] = F.greatest(local_value, f"_max_{name}")

    # Only a partition's first and last groups can cross a boundary, so the broadcast has at most
    # two rows per partition.
    boundary_rows = _first_groups_per_segment(
        _empty_if_single_segment(partitioned), keys
    )
    context = F.broadcast(
        _cross_segment_context(
            boundary_rows, keys, order, previous, following, max_before
        )
    )
    return partitioned.join(context, [_SEGMENT, *keys], "left").select(
        *df.columns, *(value.alias(name) for name, value in new_columns.items())
    )


def _first_groups_per_segment(partitioned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows of groups that start a partition, as any multi-partition group must."""
    first_keys = partitioned.groupBy(_SEGMENT).agg(
        F.min(F.struct(*keys)).alias("_first")
    )
    return partitioned.join(
        F.broadcast(first_keys.select("_first.*")), list(keys), "left_semi"
    )


def _cross_segment_context(
    partitioned: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    previous: Sequence[str],
    following: Sequence[str],
    max_before: Sequence[str],
) -> DataFrame:
    """Compute per-partition offsets and boundary values for groups that span partitions."""
    sort_key = F.struct(*order) if len(order) > 1 else F.col(order[0])
    partial_aggregates = partitioned.groupBy(_SEGMENT, *keys).agg(
        F.count("*").alias("_rows"),
        *(F.max_by(name, sort_key).alias(f"_last_{name}") for name in previous),
        *(F.min_by(name, sort_key).alias(f"_first_{name}") for name in following),
        *(F.max(name).alias(f"_max_{name}") for name in max_before),
    )
    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy(_SEGMENT)
    preceding_window = _preceding_rows_window(ordered_window)
    return partial_aggregates.withColumns(
        {
            "_group_size": F.sum("_rows").over(group_window),
            "_rows_before": F.sum("_rows").over(preceding_window),
            **{
                f"_last_{name}": F.lag(f"_last_{name}").over(ordered_window)
                for name in previous
            },
            **{
                f"_first_{name}": F.lead(f"_first_{name}").over(ordered_window)
                for name in following
            },
            **{
                f"_max_{name}": F.max(f"_max_{name}").over(preceding_window)
                for name in max_before
            },
        }
    ).filter("_group_size > _rows")


def _empty_if_single_segment(partitioned: DataFrame) -> DataFrame:
    """Return no rows for single-partition input so Catalyst can prune the boundary handling."""
    return (
        partitioned if partitioned.rdd.getNumPartitions() > 1 else partitioned.limit(0)
    )


def _preceding_rows_window(ordered_window: WindowSpec) -> WindowSpec:
    return ordered_window.rowsBetween(Window.unboundedPreceding, -1)
