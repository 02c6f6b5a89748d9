import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import BinaryType, DataType

from freightdock.functions.cells import to_type
from tests.by_hand.cells import typed

# Raw cells and their expected values by data type. None marks a blank or invalid cell.
CASES = {
    "int": {
        "007": 7,
        " -12  ": -12,
        "+2147483647": 2147483647,
        "2147483648": None,
        "1.5": None,
        "1.0": None,
        "7\n": None,
        "\t7": None,
        "٧": None,
    },
    "smallint": {"200": 200, "40000": None},
    "double": {
        "1,5": 1.5,
        "1.5": 1.5,
        "0" * 400 + "1": 1.0,
        "1" + "0" * 308: 1e308,
        "9" * 309: None,
        "1 234,5": None,
        "NaN": None,
        "1d": None,
        "1e3": None,
        ",5": None,
        "5,": None,
    },
    "decimal(18,0)": {
        "12.5": Decimal(13),
        "-12,5": Decimal(-13),
        "12345678901": Decimal(12345678901),
        "9" * 18 + ".5": None,
        "x": None,
    },
    "timestamp_ntz": {
        "15.05.2012": datetime(2012, 5, 15),
        " 5.5.2012 9:05 ": datetime(2012, 5, 5, 9, 5),
        "2024-03-31 2:30:59": datetime(2024, 3, 31, 2, 30, 59),
        "29.02.2024": datetime(2024, 2, 29),
        "1.1.1753": datetime(1753, 1, 1),
        "31.12.1752": None,
        "29.02.2023": None,
        "14.09.24": None,
        "2024-3-31": None,
        "2024-03-31T02:30": None,
        "1.1.2024 24:00": None,
        "1.1.2024 1:00:60": None,
        "1.1.2024  1:00": None,
    },
    "boolean": {
        "1": True,
        "-2": True,
        "9" * 30: True,
        "tRUE": True,
        "-00": False,
        "yes": None,
    },
}


def convert(spark, cells, type_ddl, **options):
    df = spark.createDataFrame([(cell,) for cell in cells], "`a.b c;1` string")
    parsed_col = to_type("a.b c;1", DataType.fromDDL(type_ddl), **options)
    return df.select(parsed_col).toArrow()[0].to_pylist()


@pytest.mark.parametrize("kind", CASES)
def test_cells_convert_to_expected_values(spark, kind):
    cases = CASES[kind] | dict.fromkeys([None, "", "   "])
    assert dict(zip(cases, convert(spark, cases, kind))) == cases


@pytest.mark.parametrize("kind", CASES)
def test_fuzzed_cell_conversion_matches_python_reference(spark, kind):
    rng = random.Random(7)
    cells = []
    for cell in rng.choices(list(CASES[kind]), k=3000):
        pos = rng.randrange(len(cell) + 1)
        replacement = rng.choice(["", *"0123456789 ,.:-+\n"])
        cells.append(cell[:pos] + replacement + cell[pos + rng.randint(0, 1) :])
    assert convert(spark, cells, kind) == [typed(cell, kind) for cell in cells]


def test_strings_keep_whitespace_and_are_truncated_by_character_count(spark):
    cells = [" a ", "abcdef", "🦔🦔🦔🦔", "  ", "\xa0"]
    assert convert(spark, cells, "string", max_length=3) == [
        " a ",
        "abc",
        "🦔🦔🦔",
        None,
        "\xa0",
    ]


def test_dotted_dates_support_month_first_format(spark):
    values = convert(
        spark,
        ["02.01.2024", "2024-02-01", "13.1.2024"],
        "timestamp_ntz",
        day_first=False,
    )
    assert values == [datetime(2024, 2, 1), datetime(2024, 2, 1), None]


def test_decimals_keep_their_declared_scale(spark):
    assert convert(spark, ["1,005"], "decimal(9,2)") == [Decimal("1.01")]


def test_unsupported_type_raises_type_error(spark):
    with pytest.raises(TypeError, match="binary"):
        to_type("cell", BinaryType())
