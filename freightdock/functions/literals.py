"""Helpers for embedding configuration in a query as literals."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def typed_literal(value: Any, data_type: str | DataType) -> Column:
    """Build a typed literal from nested lists and dicts, which ``lit`` does not support."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str | StructType
) -> DataFrame:
    """Create a single-partition DataFrame from a small number of rows."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0, 1, 1, 1).select(
        F.inline(typed_literal(rows, ArrayType(struct_type)))
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that Catalyst recognises as an empty relation."""
    return create_literal_df(spark, [], schema).limit(0)
