"""User-facing summary messages for import steps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operation codes used by load steps and the change log.
INSERT = "I"
UPDATE = "U"
DELETE = "D"

# Step summaries: "N records added to table T", "N records updated in table T".
INSERTED_TEMPLATE = "Добавлено %d записей в таблицу %s."
UPDATED_TEMPLATE = "Обновлено %d записей в таблице %s."

# "Could not add records to table T: ...", "Could not update records in table T: ...".
INSERT_FAILED_TEMPLATE = "Не удалось добавить записи в таблицу %s: %s"
UPDATE_FAILED_TEMPLATE = "Не удалось обновить записи в таблице %s: %s"


def summary_text(error: Column | None = None) -> Column:
    """Build a step's summary message from its ``operation``, ``row_count`` and ``table_name``."""
    success_message = _format_message(
        INSERTED_TEMPLATE, UPDATED_TEMPLATE, "row_count", "table_name"
    )
    if error is None:
        return success_message
    failure_message = _format_message(
        INSERT_FAILED_TEMPLATE, UPDATE_FAILED_TEMPLATE, "table_name", error
    )
    return F.when(error.isNull(), success_message).otherwise(failure_message)


def _format_message(
    insert_template: str, update_template: str, *values: Column | str
) -> Column:
    insert_message, update_message = (
        F.format_string(fmt, *values) for fmt in (insert_template, update_template)
    )
    return F.when(F.col("operation") == INSERT, insert_message).otherwise(
        update_message
    )
