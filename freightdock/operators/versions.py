"""Select the latest document versions and identify voided documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightdock.functions.text import quote


def max_version(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the maximum of each version column per key, computed independently per column."""
    return df.groupBy(*keys).agg(*(F.max(name).alias(name) for name in version_columns))


def latest_version(
    df: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str],
    max_versions: DataFrame | None = None,
) -> DataFrame:
    """Keep the rows that match their key's maximum in every version column.

    Ties are kept because they represent the wagons of one waybill. Null is the lowest version, and
    rows with a null key are dropped. If ``df`` is filtered or pre-aggregated, pass the
    ``max_version`` of the full dataset as ``max_versions``.

    Joining on both key and version distributes a frequently reissued document across tasks, and
    adaptive query execution can split any single version that is still too large.
    """
    if max_versions is None:
        max_versions = max_version(df, keys, version_columns)
    max_versions = max_versions.toDF(
        *(f"_latest_{name}" for name in max_versions.columns)
    )
    same_key = [F.col(name) == F.col(f"_latest_{name}") for name in keys]
    same_version = [
        F.col(name).eqNullSafe(F.col(f"_latest_{name}")) for name in version_columns
    ]
    return df.join(max_versions, same_key + same_version, "left_semi")


def is_void(state_column: str, void_state: str) -> Column:
    """Check whether the state equals ``void_state``, ignoring trailing spaces. Null is not void."""
    return F.rtrim(quote(state_column)).eqNullSafe(void_state)


def is_live(state_cell: str, void_state: str, ignore_case: bool = False) -> Column:
    """Check whether a report's state cell is neither void nor null. Empty strings count as live."""
    state = F.rtrim(quote(state_cell))
    if ignore_case:
        state = F.lower(state)
        void_state = void_state.lower()
    return F.coalesce(state != void_state, F.lit(False))
