"""Parse text cells into typed values."""

from __future__ import annotations

import math
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

_INTEGER_BITS = {"smallint": 16, "int": 32, "bigint": 64}
_TIME_PATTERN = r"(?: (?P<hour>\d\d?):(?P<minute>\d\d)(?::(?P<second>\d\d))?)?"
_DATE_PATTERNS = (
    r"(?P<day>\d\d?)\.(?P<month>\d\d?)\.(?P<year>\d{4})",
    r"(?P<year>\d{4})-(?P<month>\d\d)-(?P<day>\d\d)",
)


def is_blank(cell: str | None) -> bool:
    return not (cell or "").strip(" ")


def is_bad(cell: str | None, data_type: str) -> bool:
    return not is_blank(cell) and typed(cell, data_type) is None


def typed(cell: str | None, data_type: str) -> object:
    if is_blank(cell):
        return None
    if data_type == "string":
        return cell[:255]
    text = cell.strip(" ")
    if data_type == "timestamp_ntz":
        return _parse_timestamp(text)
    if data_type == "boolean" and text.lower() in ("true", "false"):
        return text.lower() == "true"
    number_match = re.fullmatch(r"[+-]?[0-9]+([.,][0-9]+)?", text)
    if not number_match:
        return None
    value = Decimal(text.replace(",", "."))
    if data_type == "double":
        return float(value) if math.isfinite(value) else None
    if data_type == "decimal(18,0)":
        rounded = value.to_integral_value(ROUND_HALF_UP)
        return rounded if abs(rounded) < 10**18 else None
    if number_match[1]:
        return None
    if data_type == "boolean":
        return value != 0
    return (
        int(value)
        if -(2 ** (_INTEGER_BITS[data_type] - 1))
        <= value
        < 2 ** (_INTEGER_BITS[data_type] - 1)
        else None
    )


def _parse_timestamp(text: str) -> datetime | None:
    for date_pattern in _DATE_PATTERNS:
        if match := re.fullmatch(date_pattern + _TIME_PATTERN, text, re.ASCII):
            try:
                timestamp = datetime(
                    **{name: int(part) for name, part in match.groupdict(0).items()}
                )
            except ValueError:
                return None
            return timestamp if timestamp.year >= 1753 else None
    return None
