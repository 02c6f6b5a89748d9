"""Select each step's input from a load's converted rows, regardless of the load target."""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from freightdock.operators.skew import join_small_aggregate
from freightdock.plans import rows as conversion
from freightdock.plans import strict
from freightdock.plans.run import StepError
from freightdock.plans.spec import LoadSpec
from freightdock.plans.steps import CHILD_STEP, Versions
from freightdock.runtime import materialise


class ReportedRows(ABC):
    """Wrap ``rows``, the output of ``convert`` for staged rows with the schema ``staged``."""

    def __init__(self, rows: DataFrame, staged: StructType, spec: LoadSpec) -> None:
        self.rows = rows
        self.spec = spec
        self.is_strict = spec.options.on_error == "fail"
        self._staged_schema = staged

    @abstractmethod
    def inserted_documents(self) -> DataFrame | None:
        """Return the inserted documents with their lineage, or None if the insert step failed."""

    @cached_property
    def latest(self) -> Versions:
        """The latest versions in the reports, computed over all their rows."""
        return conversion.latest_versions(self.rows, self.spec)

    @cached_property
    def failures(self) -> DataFrame:
        """The reports and steps that fail on invalid cells; empty unless the load is strict."""
        failed = strict.find_failed_steps(self.quarantined(), self.spec)
        return materialise(failed) if self.is_strict else failed.limit(0)

    def failed_reports(self, step: int) -> int:
        return (
            self.failures.filter(F.col("step") == step).count() if self.is_strict else 0
        )

    def rows_for(self, step: int) -> DataFrame:
        """Return the input rows for a step. A strict load excludes reports that fail the step."""
        return self.passing(self.rows, step)

    def passing(self, rows: DataFrame, step: int) -> DataFrame:
        """Filter converted rows to those whose reports pass validation for a step."""
        if not self.is_strict:
            return rows
        failed = self.failures.filter(F.col("step") == step)
        if self.spec.order.report is None:
            if failure := failed.first():
                raise StepError(failure.error)
            return rows
        passed = join_small_aggregate(
            rows, failed, self.spec.order.reports, "left_anti"
        )
        if step == CHILD_STEP:
            return strict.drop_rows_before_insert(
                passed, self.inserted_documents(), self.spec
            )
        return passed

    def for_join(self, rows: DataFrame) -> DataFrame:
        """Prepare ``rows`` for a join whose inputs scale with the load or the stored tables."""
        return rows

    def quarantined(self) -> DataFrame:
        """Return the staged rows that cannot be fully loaded, with their validation errors."""
        invalid_rows = conversion.get_invalid_rows(self.rows, self._staged_schema)
        return conversion.quarantined(invalid_rows, self.spec)
