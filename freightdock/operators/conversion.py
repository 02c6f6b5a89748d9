"""Convert staged text columns to typed columns using a field mapping."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from freightdock.functions.cells import non_blank_condition, to_type
from freightdock.functions.text import quote

_FIELDS_PER_GENERATOR = 5


def cell_column(staged_column: str) -> str:
    """Return the name of a staged column in the output of ``apply_mapping``."""
    return f"cell_{staged_column}"


@dataclass(frozen=True)
class Field:
    """The mapping of a report field from its source column to a target column and type.

    ``name`` is the column holding the typed value. It differs from the target ``column`` when two
    fields share a target column name, such as a parent and a child field, or two fees.
    """

    rule_id: int
    source: str
    name: str
    column: str
    data_type: DataType
    max_length: int | None = None
    is_key: bool = False
    is_update: bool = False
    version_role: int | None = None
    charge_type_id: int | None = None

    @property
    def cell(self) -> str:
        """The column holding the field's raw text after ``apply_mapping``."""
        return cell_column(self.source)

    @property
    def is_text(self) -> bool:
        return isinstance(self.data_type, StringType)

    @property
    def bad_condition(self) -> str:
        """A SQL predicate on mapped rows: true if the cell failed to parse, else false or null."""
        if self.is_text:
            return "false"
        return f"({quote(self.name)} IS NULL AND {non_blank_condition(self.cell)})"


def apply_mapping(
    staged: DataFrame,
    fields: Sequence[Field],
    keep_columns: Sequence[str],
    day_first: bool = True,
) -> DataFrame:
    """Add a typed column per field and rename the staged columns using ``cell_column``.

    Columns in ``keep_columns`` are also retained under their original names.

    Cells are parsed in single-row generators, a few fields at a time. With a plain projection,
    Catalyst would inline the parsing into downstream filters and join conditions and generate one
    method too large for the JVM to optimise, which more than doubles the runtime.
    """

    def cast_field(field: Field) -> Column:
        return to_type(field.cell, field.data_type, field.max_length, day_first)

    mapped = staged.toDF(*map(cell_column, staged.columns))
    non_text_fields = [field for field in fields if not field.is_text]
    for start in range(0, len(non_text_fields), _FIELDS_PER_GENERATOR):
        batch = non_text_fields[start : start + _FIELDS_PER_GENERATOR]
        generator = F.inline(F.array(F.struct(*map(cast_field, batch))))
        mapped = mapped.select("*", generator.alias(*(field.name for field in batch)))
    return mapped.select(
        *(
            F.expr(f"{quote(cell_column(name))} AS {quote(name)}")
            for name in keep_columns
        ),
        "*",
        *(cast_field(field).alias(field.name) for field in fields if field.is_text),
    )


def count_invalid_cells(fields: Sequence[Field]) -> Column:
    """Count the fields that failed to parse in each mapped row."""
    return F.expr(
        " + ".join(["0", *(f"if({field.bad_condition}, 1, 0)" for field in fields)])
    )
