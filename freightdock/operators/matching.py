"""Match incoming report rows to stored rows, and parents to their children.

``incoming`` rows must already have their natural key attached; stored tables are passed as is.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from freightdock.functions.keys import NaturalKey
from freightdock.functions.text import quote
from freightdock.operators.skew import skew_join


def new_rows(incoming: DataFrame, target: DataFrame, key: NaturalKey) -> DataFrame:
    """Return incoming rows whose key is not in the target. Incomplete keys always count as new."""
    stored_keys = key.attach(target).select(*key.names).distinct()
    return skew_join(incoming, stored_keys, key.names, "left_anti")


def filter_by_reported_keys(
    target: DataFrame, incoming: DataFrame, key: NaturalKey
) -> DataFrame:
    """Return stored rows whose key appears in ``incoming``."""
    incoming_keys = incoming.select(*key.names).distinct()
    return join_on_natural_key(target, incoming_keys, key, "left_semi")


def join_on_natural_key(
    target: DataFrame, incoming: DataFrame, key: NaturalKey, how: str = "inner"
) -> DataFrame:
    """Join stored rows to incoming rows on the natural key."""
    return skew_join(key.attach(target), incoming, key.names, how).drop(*key.names)


def attach_parent_key(
    incoming: DataFrame,
    parents: DataFrame,
    key: NaturalKey,
    keep_columns: Sequence[str] = (),
) -> DataFrame:
    """Replace the natural key with each matching parent's id and ``keep_columns``; drop orphans."""
    parent_ids = key.attach(parents).select(
        parents.columns[0], *key.names, *keep_columns
    )
    return skew_join(incoming, parent_ids, key.names, "inner").drop(*key.names)


def find_new_children(
    df: DataFrame, children: DataFrame, parent_id: str, child_key: NaturalKey
) -> DataFrame:
    """Return rows whose parent has no stored child with the same ``child_key``."""
    key = NaturalKey((parent_id, *child_key.columns), child_key.ignore_case)
    return new_rows(key.attach(df), children, key).drop(*key.names)


def conform_to_schema(
    df: DataFrame, schema: StructType, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Select and cast columns to match ``schema``, filling missing columns with null."""
    existing_columns = set(df.columns)

    def build_cast_expr(field: StructField) -> str:
        value = quote(field.name) if field.name in existing_columns else "NULL"
        return (
            f"CAST({value} AS {field.dataType.simpleString()}) AS {quote(field.name)}"
        )

    return df.selectExpr(*map(build_cast_expr, schema), *map(quote, keep_columns))


def with_child_totals(
    parents: DataFrame, children: DataFrame, /, **aggregates: Column
) -> DataFrame:
    """Add aggregates over each parent's children, defaulting null results to 0."""
    parent_id = parents.columns[0]
    totals = children.groupBy(parent_id).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    joined = parents.join(totals, parent_id, "left")
    return joined.withColumns({name: F.coalesce(name, F.lit(0)) for name in aggregates})


def with_children(
    parents: DataFrame,
    children: DataFrame,
    count_as: str,
    bucketed: Sequence[DataFrame] = (),
) -> DataFrame:
    """Left-join parents to their children and add each parent's child count.

    Implemented as an inner join unioned with the childless parents, because Spark cannot split a
    hot key on the nullable side of an outer join. Additional children that are already
    ``bucketed`` by parent are joined without being shuffled.
    """
    parent_id = parents.columns[0]
    all_children = reduce(DataFrame.union, bucketed, children)
    with_counts = with_child_totals(parents, all_children, **{count_as: F.count("*")})
    bucket_joins = (
        scan.join(_clear_partitioning(with_counts), parent_id) for scan in bucketed
    )
    joined = reduce(
        DataFrame.union,
        bucket_joins,
        skew_join(children, with_counts, [parent_id], "inner"),
    )
    return joined.unionByName(
        with_counts.filter(F.col(count_as) == 0), allowMissingColumns=True
    )


def filter_children_by_parents(children: DataFrame, parents: DataFrame) -> DataFrame:
    """Return the children that belong to the given parents.

    Catalyst pushes this semi-join down to each table scan, so bucketed children are not shuffled
    even when ``parents`` is too large to broadcast.
    """
    matched = children.join(
        _clear_partitioning(parents), parents.columns[0], "left_semi"
    )
    return matched.select(*map(quote, children.columns))


def _clear_partitioning(parents: DataFrame) -> DataFrame:
    """Discard partitioning metadata so Spark does not shuffle the bucketed side to match it."""
    return parents.coalesce(1 << 30)
