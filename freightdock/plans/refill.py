"""Backfill a newly mapped column of stored documents from historical reports."""

from __future__ import annotations

from freightdock.intake.staging import staged_records
from freightdock.intake.verdicts import refused_files
from freightdock.plans.documents import DocumentKind
from freightdock.plans.load import Load, resolve_load_spec
from freightdock.plans.mapping import MappingError, RuleBook
from freightdock.plans.run import Run
from freightdock.plans.spec import ALL_FILES
from freightdock.sources.reports import Reports


def backfill_column(
    run: Run,
    reports: Reports,
    rules: RuleBook,
    kind: DocumentKind,
    header: str,
    column: str,
) -> Run:
    """Set ``column`` of each stored document from its latest valid row, and close the run.

    ``rules`` may already contain the mapping for ``header``. Files without that header are skipped
    and listed with the other rejected files in ``skipped_files``. No rows are inserted and no other
    column changes.
    """
    rules = rules.with_rule(kind.source, header, kind.table, column)
    spec = resolve_load_spec(
        run.warehouse, kind, rules.of(kind.source), ALL_FILES
    ).updating_only(column)
    headers = {rule.rule_id: rule.src_field for rule in rules.rules}
    if [headers[field.rule_id] for field in spec.update_fields] != [header]:
        raise MappingError(
            f"{kind.table} has no column {column!r} that {header!r} may fill"
        )
    reports = reports.of_sources([kind.source])
    skipped = run.append("skipped_files", lambda: refused_files(reports, rules))
    Load.of(run, staged_records(reports, rules, kind.source, skipped), spec).update()
    run.close()
    return run
