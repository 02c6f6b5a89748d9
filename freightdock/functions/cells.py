"""Conversion of text cells to target column types.

Each function takes the name of a string column. A cell is *blank* if it is null, empty or only
spaces, and *invalid* if it is not blank but cannot be parsed as the target type. Both convert to
null, so a conversion never fails a job. Spark's built-in casts are too permissive for reports
(they accept ``NaN``, ``1d`` and ``yes``), so values are validated with a regex before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from freightdock.functions.text import quote

INTEGER_PATTERN = r"[+-]?[0-9]+"
NUMBER_PATTERN = r"[+-]?[0-9]+(?:[.,][0-9]+)?"
YEAR_FROM_1753_PATTERN = r"(?:[2-9]\d{3}|1[89]\d\d|17[6-9]\d|175[3-9])"
DATE_PATTERN = (
    rf"\d\d?\.\d\d?\.{YEAR_FROM_1753_PATTERN}|{YEAR_FROM_1753_PATTERN}-\d\d-\d\d"
)
DATE_TIME_PATTERN = rf"(?:{DATE_PATTERN})(?: \d\d?:\d\d(?::\d\d)?)?"

# A number of at most this many characters cannot overflow a double.
_SAFE_DOUBLE_LENGTH = 308


def _matches(name: str, pattern: str) -> str:
    return rf"{quote(name)} RLIKE r'\A *(?:{pattern}) *\z'"


def _with_decimal_point(name: str) -> str:
    return f"replace({quote(name)}, ',', '.')"


def non_blank_condition(name: str) -> str:
    """Return a SQL predicate that is true for non-blank cells, and false or null otherwise."""
    return f"rtrim({quote(name)}) != ''"


def blank_to_null(name: str) -> Column:
    """Replace blank cells with null, leaving other values unchanged."""
    return F.expr(f"CASE WHEN {non_blank_condition(name)} THEN {quote(name)} END")


def to_text(name: str, max_length: int | None) -> Column:
    """Truncate text to ``max_length`` characters, if set, without trimming spaces."""
    if max_length is None:
        return blank_to_null(name)
    return F.expr(
        f"CASE WHEN {non_blank_condition(name)} THEN left({quote(name)}, {max_length}) END"
    )


def to_int(name: str, data_type: IntegralType = IntegerType()) -> Column:
    """Parse an optionally signed integer. Numeric codes lose their leading zeros."""
    value = f"try_cast({quote(name)} AS {data_type.simpleString()})"
    return F.expr(f"CASE WHEN {_matches(name, INTEGER_PATTERN)} THEN {value} END")


def to_double(name: str) -> Column:
    """Parse a double, allowing a decimal comma or point but no thousands separators or exponent."""
    value = f"try_cast({_with_decimal_point(name)} AS double)"
    is_finite = f"octet_length({quote(name)}) <= {_SAFE_DOUBLE_LENGTH} OR abs({value}) < double('inf')"
    return F.expr(
        f"CASE WHEN {_matches(name, NUMBER_PATTERN)} AND ({is_finite}) THEN {value} END"
    )


def to_decimal(name: str, data_type: DecimalType) -> Column:
    """Parse a decimal in the format accepted by ``to_double``, rounding half away from zero."""
    value = f"try_cast({_with_decimal_point(name)} AS {data_type.simpleString()})"
    return F.expr(f"CASE WHEN {_matches(name, NUMBER_PATTERN)} THEN {value} END")


def to_datetime(name: str, day_first: bool = True) -> Column:
    """Parse a dotted or ISO date, with optional ``H:mm`` or ``H:mm:ss``, as ``timestamp_ntz``."""
    iso_order = "$3-$2-$1" if day_first else "$3-$1-$2"
    iso_text = (
        rf"regexp_replace({quote(name)}, r'\A *(\d+)\.(\d+)\.(\d+)', '{iso_order}')"
    )
    value = f"try_cast({iso_text} AS timestamp_ntz)"
    return F.expr(f"CASE WHEN {_matches(name, DATE_TIME_PATTERN)} THEN {value} END")


def to_flag(name: str) -> Column:
    """Parse a boolean from case-insensitive ``true``/``false`` or an integer (non-zero is true)."""
    is_false = _matches(name, "(?i:false)|[+-]?0+")
    is_true = _matches(name, f"(?i:true)|{INTEGER_PATTERN}")
    return F.expr(f"CASE WHEN {is_false} THEN false WHEN {is_true} THEN true END")


def to_type(
    name: str,
    data_type: DataType,
    max_length: int | None = None,
    day_first: bool = True,
) -> Column:
    """Convert a string column using the parser for ``data_type``."""
    match data_type:
        case StringType():
            return to_text(name, max_length)
        case IntegralType():
            return to_int(name, data_type)
        case DoubleType():
            return to_double(name)
        case DecimalType():
            return to_decimal(name, data_type)
        case TimestampNTZType():
            return to_datetime(name, day_first)
        case DateType() | TimestampType():
            return to_datetime(name, day_first).cast(data_type)
        case BooleanType():
            return to_flag(name)
    raise TypeError(
        f"cells of {name!r} cannot be converted to {data_type.simpleString()}"
    )
