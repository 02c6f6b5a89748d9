"""Reconcile footer totals against records to detect truncated files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightdock.functions.cells import blank_to_null, to_double
from freightdock.functions.literals import typed_literal
from freightdock.intake.verdicts import (
    ACCEPTED,
    validate_lines,
    aggregate_file_verdicts,
)
from freightdock.operators.charges import MONEY_TOLERANCE
from freightdock.plans.mapping import RuleBook
from freightdock.sources.reports import FOOTER, RECORD, Reports

# Destination columns whose source field is summed in the report footer.
TOTALLED_COLUMNS = ("load_kg", "total")


def check_footer_totals(reports: Reports, rules: RuleBook) -> DataFrame:
    """Compare the sum of each accepted file's totalled column with the total in its last footer.

    ``outcome`` is ``ok``, ``mismatch``, or ``no_total`` if the footer is missing or unparseable.
    Validation and summation happen in a single pass.
    """
    total_field_by_source = {
        rule.src_table: rule.src_field
        for rule in reversed(rules.rules)
        if rule.dst_field in TOTALLED_COLUMNS
    }
    total_field = typed_literal(total_field_by_source, "map<string, string>")[
        F.col("src_table")
    ]
    index = F.array_position("header", total_field).cast("int") - 1
    lines = (
        validate_lines(
            reports.of_sources(list(total_field_by_source)), rules, index=index
        )
        .withColumn("cell", F.get("cells", "index"))
        .withColumn("value", to_double("cell"))
    )
    is_record = F.col("kind") == RECORD
    value = F.col("value")
    footer_line_no = F.when(F.col("kind") == FOOTER, F.col("line_no"))
    file_totals = aggregate_file_verdicts(
        lines,
        F.coalesce(F.sum(F.when(is_record, value)), F.lit(0.0)).alias("record_sum"),
        F.count(F.when(is_record & value.isNull(), blank_to_null("cell"))).alias(
            "bad_cells"
        ),
        F.max_by(value, footer_line_no).alias("footer_total"),
    )
    outcome = (
        F.when(F.col("footer_total").isNull(), "no_total")
        .when(
            F.abs(F.col("footer_total") - F.col("record_sum")) > MONEY_TOLERANCE,
            "mismatch",
        )
        .otherwise("ok")
    )
    return file_totals.filter(F.col("verdict") == ACCEPTED).select(
        "file_id", "record_sum", "bad_cells", "footer_total", outcome.alias("outcome")
    )
