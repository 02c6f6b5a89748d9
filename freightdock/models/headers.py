"""Mapping rule suggestions for files rejected because a header was renamed."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightdock.functions.literals import typed_literal
from freightdock.intake.headers import explode_cells_by_header, unmapped_names
from freightdock.intake.verdicts import (
    ACCEPTED,
    MISSING_FIELDS,
    missing_mapped_fields,
    validate_lines,
    aggregate_file_verdicts,
)
from freightdock.operators.skew import max_row_per_key, join_small_aggregate, skew_join
from freightdock.plans.mapping import RuleBook
from freightdock.runtime import materialise
from freightdock.sources.reports import HEADER, RECORD, Reports

# Weight of content similarity in a suggestion's score; name similarity gets the remainder.
CONTENT_WEIGHT = 0.6

_PAIR_COLUMNS = ["src_table", "header_name", "src_field"]
_SCORE_COLUMNS = ["name_score", "content_score", "score"]


def find_rejected_files(reports: Reports, rules: RuleBook) -> DataFrame:
    """Return the rejected files with their verdict and ``header``, scanning all files once."""
    header_line = F.max(F.when(F.col("kind") == HEADER, F.col("line"))).alias(
        "header_line"
    )
    verdicts = aggregate_file_verdicts(validate_lines(reports, rules), header_line)
    return reports.format.with_header(
        materialise(verdicts.filter(F.col("verdict") != ACCEPTED))
    )


def filter_recoverable_files(rejected: DataFrame, renames: DataFrame) -> DataFrame:
    """Return rejected files whose missing fields are all resolved by the header ``renames``."""
    file_columns = ["file_id", "src_table", "file_name", MISSING_FIELDS, "record_count"]
    is_well_formed = F.isnull("first_long_line") & F.isnull("first_wide_line")
    incomplete = rejected.filter((F.col("verdict") == MISSING_FIELDS) & is_well_formed)
    header_names = incomplete.select(
        *file_columns, F.explode("header").alias("header_name")
    )
    return (
        skew_join(
            header_names,
            renames.select(*_PAIR_COLUMNS),
            ["src_table", "header_name"],
            "inner",
        )
        .groupBy(*file_columns)
        .agg(F.collect_set("src_field").alias("regained"))
        .filter(F.size(F.array_except(MISSING_FIELDS, "regained")) == 0)
        .select(
            *("file_id", "src_table", "file_name"),
            F.size(MISSING_FIELDS).alias("missing_count"),
            F.array_join(MISSING_FIELDS, ", ").alias(MISSING_FIELDS),
            "record_count",
        )
    )


def suggest_rules(
    reports: Reports, rejected: DataFrame, rules: RuleBook, min_score: float = 0.4
) -> DataFrame:
    """Suggest the most likely missing field for each unmapped header in the rejected files.

    Mapped fields are profiled from their values in accepted files. An unmapped header is compared
    only with the fields missing from its own files, by value (``content_score``) and by name
    (``name_score``). Within a layout, the top-scoring field is selected per header, then the
    top-scoring of those headers per field. ``rule_id``, ``dst_table`` and ``dst_field`` identify
    the rule that should read the header.
    """
    content_score = F.zeroifnull("content_score")
    name_score = _name_similarity("header_name", "src_field")
    score = CONTENT_WEIGHT * content_score + (1 - CONTENT_WEIGHT) * name_score
    scored = (
        _candidate_renames(rejected, rules)
        .join(_content_similarity(reports, rejected, rules), _PAIR_COLUMNS, "left")
        .withColumns(dict(zip(_SCORE_COLUMNS, (name_score, content_score, score))))
        .filter(F.col("score") >= min_score)
    )
    best_per_header = max_row_per_key(
        scored, ["layout", "header_name"], ["score", "src_field"]
    )
    matched = max_row_per_key(
        best_per_header, ["layout", "src_field"], ["score", "header_name"]
    )
    suggestions = matched.groupBy(*_PAIR_COLUMNS, *_SCORE_COLUMNS).agg(
        F.sum("file_count").alias("file_count")
    )
    return (
        max_row_per_key(
            suggestions, ["src_table", "header_name"], ["score", "src_field"]
        )
        .withColumn("rule", _first_rule(rules))
        .select(*_PAIR_COLUMNS, "rule.*", "file_count", *_SCORE_COLUMNS)
    )


def _candidate_renames(rejected: DataFrame, rules: RuleBook) -> DataFrame:
    """Pair each unmapped name with each missing field, per header ``layout`` of incomplete files."""
    layout_columns = ["src_table", "absent", "unknown"]
    return (
        rejected.withColumnRenamed(MISSING_FIELDS, "absent")
        .withColumn(
            "unknown", F.when(F.size("absent") > 0, _unmapped_header_names(rules))
        )
        .groupBy(*layout_columns)
        .agg(
            F.count("*").alias("file_count"),
            F.bool_or(F.size("unknown") > 0).alias("has_both"),
        )
        .filter("has_both")
        .withColumn("layout", F.sha2(F.to_json(F.struct(*layout_columns)), 256))
        .withColumn("header_name", F.explode("unknown"))
        .withColumn("src_field", F.explode("absent"))
        .select("layout", *_PAIR_COLUMNS, "file_count")
    )


def _unmapped_header_names(rules: RuleBook) -> Column:
    """Return a header's unmapped names, or null if it matches another source (a misrouted file)."""
    required_fields = [list(rules.first_rules(source)) for source in rules.sources]
    matches_any_source = F.exists(
        typed_literal(required_fields, "array<array<string>>"),
        lambda fields: F.size(F.array_except(fields, "header")) == 0,
    )
    return F.when(~matches_any_source, F.sort_array(unmapped_names(rules)))


def _content_similarity(
    reports: Reports, rejected: DataFrame, rules: RuleBook
) -> DataFrame:
    """Score the value similarity of each unmapped header and each mapped field, from 0 to 1.

    Columns are compared by the Bhattacharyya coefficient of their cell feature distributions.
    Join fan-out is bounded: each feature matches at most one row per mapped field.
    """
    column_keys = ["src_table", "is_known", "header_name"]
    feature_counts = materialise(
        _count_cell_values(reports, rejected, rules)
        .select(
            *column_keys,
            "cells",
            F.explode(_cell_features(F.trim("cell"))).alias("trait"),
        )
        .groupBy(*column_keys, "trait")
        .agg(F.sum("cells").alias("cells"))
    )
    column_totals = feature_counts.groupBy(*column_keys).agg(
        F.sum("cells").alias("size")
    )
    profiles = join_small_aggregate(feature_counts, column_totals, column_keys, "inner")
    join_keys = ["src_table", "trait"]
    mapped = profiles.filter("is_known").selectExpr(
        *join_keys, "header_name src_field", "cells / size p"
    )
    unmapped = profiles.filter("NOT is_known").selectExpr(
        *join_keys, "header_name", "cells / size q"
    )
    return (
        unmapped.join(mapped, join_keys)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.expr("round(sum(sqrt(p * q)), 9) AS content_score"))
    )


def _count_cell_values(
    reports: Reports, rejected: DataFrame, rules: RuleBook
) -> DataFrame:
    """Count values in mapped columns of accepted files and unmapped columns of incomplete files."""
    is_complete = F.size(missing_mapped_fields(rules)) == 0
    mapped_names = F.map_keys(rules.first_rules_of_row())
    header_names = F.when(is_complete, mapped_names).otherwise(
        _unmapped_header_names(rules)
    )
    malformed = rejected.filter(F.col("verdict") != MISSING_FIELDS)
    return (
        explode_cells_by_header(reports, header_names, is_known=is_complete)
        .filter(F.col("kind") == RECORD)
        .join(malformed, ["src_table", "file_id"], "left_anti")
        .groupBy("src_table", "is_known", "header_name", "cell")
        .agg(F.count("cell").alias("cells"))
        .filter("cells > 0")
    )


def _cell_features(cell: Column) -> Column:
    """Hash cell features, coarse to fine: character classes, digit counts, leading digits, value."""
    letters_masked = F.regexp_replace(cell, r"\p{L}+", "a")
    features = {
        "kinds": F.regexp_replace(letters_masked, r"\d+", "9"),
        "digits": F.regexp_replace(letters_masked, r"\d", "9"),
        "magnitude": F.regexp_replace(letters_masked, r"(?<=..)\d", "9"),
        "value": cell,
    }
    return F.array(
        *(F.xxhash64(F.lit(name), feature) for name, feature in features.items())
    )


def _name_similarity(left: str, right: str) -> Column:
    """Return 1 minus the normalised Levenshtein distance, ignoring case and surrounding spaces."""
    left_name = F.lower(F.trim(left))
    right_name = F.lower(F.trim(right))
    return 1 - F.levenshtein(left_name, right_name) / F.greatest(
        F.length(left_name), F.length(right_name), F.lit(1)
    )


def _first_rule(rules: RuleBook) -> Column:
    lookup: dict[str, dict[str, dict]] = {source: {} for source in rules.sources}
    for rule in rules.rules:
        lookup[rule.src_table].setdefault(rule.src_field, asdict(rule))
    rule_schema = "struct<rule_id: bigint, dst_table: string, dst_field: string>"
    rules_by_source = typed_literal(lookup, f"map<string, map<string, {rule_schema}>>")
    return rules_by_source[F.col("src_table")][F.col("src_field")]
