"""Decode binary file contents to text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightdock.runtime import sql_settings

UTF8_BOM = b"\xef\xbb\xbf"

# With these settings, ``decode`` accepts any Java charset and replaces invalid bytes with U+FFFD.
# An expression captures the settings when it is defined, so they can be restored afterwards.
_LENIENT_DECODING = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}


def has_utf8_bom(content: Column) -> Column:
    return F.substring(content, 1, len(UTF8_BOM)) == F.lit(UTF8_BOM)


def strip_utf8_bom(content: Column) -> Column:
    without_bom = F.substr(content, F.lit(len(UTF8_BOM) + 1))
    return F.when(has_utf8_bom(content), without_bom).otherwise(content)


def with_decoded_text(
    df: DataFrame, output_col: str, content: Column, encoding: str
) -> DataFrame:
    """Decode ``content`` into ``output_col``, as UTF-8 if ``is_utf8`` and otherwise ``encoding``."""
    utf8 = F.make_valid_utf8(content.cast("string"))
    text = F.when(F.col("is_utf8"), utf8).otherwise(F.decode(content, encoding))
    with sql_settings(df.sparkSession, _LENIENT_DECODING):
        return df.withColumn(output_col, text)
