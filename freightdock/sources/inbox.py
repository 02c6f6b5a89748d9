"""Read and write an inbox: a landing folder for incoming files, with one subfolder per source.

A file named ``<number>__<name>`` uses that number as its ``file_id``, which defines arrival order
and must be unique. Other files get an id derived from their modification time and path. Names may
be percent-encoded or use the report encoding. Names starting with ``.`` or ``_`` are ignored, so a
sender can upload under such a name and then rename. Otherwise, neither name nor size affects how a
file is read.

Executors list the files breadth-first and read them in splits. The listing is a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from freightdock.runtime import materialise, ship_library, temporary_folder
from freightdock.sources import listing, loose_files
from freightdock.sources.filesystem import Folder
from freightdock.sources.loose_files import NUMBER_SEPARATOR, Batches
from freightdock.sources.reports import (
    FILE_COLUMNS,
    ReportError,
    ReportFormat,
    Reports,
    decode_splits,
)

# Split size in bytes. Each line is read with the split in which it starts.
SPLIT_BYTES = 8 << 20

_MIN_BYTES_PER_TASK = 1 << 20
_MAX_BYTES_PER_TASK = 128 << 20
_SIZE_AGGREGATES = (
    "coalesce(sum(byte_count), 0) AS total",
    "coalesce(max(byte_count), 0) AS largest",
)


@dataclass(frozen=True)
class Inbox:
    """A snapshot of an inbox. ``files`` also has ``inbox``, ``path`` and ``modified_ns``."""

    files: DataFrame
    total_bytes: int
    largest_bytes: int

    @classmethod
    def at(
        cls, spark: SparkSession, folder: str, encoding: str = ReportFormat.encoding
    ) -> Inbox:
        """List a folder or single file. It must exist, and file ids must be unique per source.

        Names that are not valid UTF-8 are decoded with ``encoding`` for display.
        """
        root = Folder(spark, folder)
        if not root.exists():
            raise FileNotFoundError(f"there is nothing at {root.uri}")
        key_cols = ("src_table", "file_id", "is_pending")
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        first_file = F.min(F.struct("path", "shown")).over(
            Window.partitionBy(*key_cols)
        )
        duplicate_id_sql = "min(if(twin.path < path AND NOT is_pending, twin.shown || ' and ' || shown, NULL))"
        metrics = [
            *_SIZE_AGGREGATES,
            f"{duplicate_id_sql} AS clash",
            "count_if(is_pending) AS pending",
        ]

        entries = listing.list_root(spark, root.uri, encoding)
        while True:
            entries = materialise(
                _add_file_metadata(
                    listing.list_next_level(entries, root.uri, encoding), root.uri
                )
                .repartition(num_partitions, *key_cols)
                .withColumn("twin", first_file)
                .observe(observation := Observation(), *map(F.expr, metrics))
                .drop("twin")
            )
            if observation.get["clash"]:
                raise ReportError(f"{observation.get['clash']} have the same number")
            if not observation.get["pending"]:
                files = entries.select(*FILE_COLUMNS, "inbox", "path", "modified_ns")
                return cls(files, observation.get["total"], observation.get["largest"])

    @classmethod
    def of_listing(cls, files: DataFrame) -> Inbox:
        """Build an inbox from ``files``, a subset of an earlier listing."""
        num_partitions = int(
            files.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return cls(
            files.repartition(num_partitions, "path"),
            *files.selectExpr(*_SIZE_AGGREGATES).first(),
        )

    def of_sources(self, sources: Collection[str]) -> Inbox:
        return replace(self, files=self.files.filter(F.col("src_table").isin(*sources)))

    def in_tasks(self) -> DataFrame:
        """Repartition or coalesce the listing so that tasks are neither too small nor too large."""
        max_partitions = self.total_bytes // _MIN_BYTES_PER_TASK + 1
        min_partitions = self.total_bytes // _MAX_BYTES_PER_TASK + 1
        if min_partitions > int(
            self.files.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ):
            return self.files.repartition(min_partitions, "path")
        return self.files.coalesce(max_partitions)


class InboxReports(Reports):
    """Reports read from an inbox in line-aligned splits."""

    def __init__(
        self,
        inbox: Inbox,
        report_format: ReportFormat = ReportFormat(),
        split_bytes: int = SPLIT_BYTES,
    ) -> None:
        self._inbox = inbox
        self._split_bytes = split_bytes
        super().__init__(self._read, report_format)

    def of_sources(self, sources: Collection[str]) -> Reports:
        return InboxReports(
            self._inbox.of_sources(sources), self.format, self._split_bytes
        )

    def splits(self) -> DataFrame:
        """Read the raw splits for ``decode_splits``, each with an ``is_outdated`` flag."""
        ship_library(self._inbox.files.sparkSession)
        split_offsets = self._places()
        schema = f"{split_offsets.schema.toDDL()}, head binary, file_bytes binary, is_outdated boolean"
        return split_offsets.mapInArrow(self._task(loose_files.read_splits), schema)

    def _read(self) -> DataFrame:
        error_sql = "raise_error(file_name || ' changed while it was being read')"
        return decode_splits(
            self.splits().filter(f"if(is_outdated, {error_sql}, true)"), self.format
        )

    def _places(self) -> DataFrame:
        """Compute each split's ``offset`` and ``lines_before``, counting earlier splits' lines."""
        inbox = self._inbox
        split_bytes = self._split_bytes
        if inbox.largest_bytes <= split_bytes:
            return inbox.in_tasks().selectExpr(
                "*", "0L AS offset", "0L AS lines_before"
            )
        parallelism = inbox.files.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(parallelism, inbox.total_bytes // _MAX_BYTES_PER_TASK)
        offsets_sql = f"explode(sequence(0L, greatest(byte_count - 1, 0), {split_bytes})) AS offset"
        splits = inbox.files.selectExpr("*", offsets_sql).repartition(num_partitions)
        schema = f"{splits.schema.toDDL()}, line_ends bigint"
        cumulative_lines = F.sum("line_ends").over(
            Window.partitionBy("path").orderBy("offset")
        )
        return materialise(
            splits.mapInArrow(self._task(loose_files.count_line_ends), schema)
            .withColumn(
                "lines_before", cumulative_lines + (F.col("offset") > 0).cast("int")
            )
            .repartition(num_partitions)
        )

    def _task(self, func: Callable[..., Batches]) -> Callable[[Batches], Batches]:
        line_end = self.format.line_end.encode()
        return partial(func, line_end=line_end, split_bytes=self._split_bytes)


def write_inbox(files: DataFrame, folder: str) -> None:
    """Write rows with the ``report_files`` schema as inbox files, on the executors."""
    root = Folder(files.sparkSession, folder)
    root.create()
    inbox_uri = root.uri

    def write_files(batches: Batches) -> Batches:
        for batch in batches:
            for file in batch.to_pylist():
                with loose_files.new_file(inbox_uri, file) as stream:
                    stream.write(file["file_bytes"] or b"")
            yield batch.select(["file_id"])

    ship_library(files.sparkSession)
    projected = files.select("file_id", "src_table", "file_name", "file_bytes")
    projected.mapInArrow(write_files, "file_id bigint").write.format("noop").mode(
        "append"
    ).save()


@contextmanager
def restored_inbox(files: DataFrame) -> Iterator[str]:
    """Restore archived files to a temporary inbox, yield its path and delete it on exit."""
    with temporary_folder(files.sparkSession, "inbox") as folder:
        write_inbox(files, folder)
        yield folder


def _add_file_metadata(files: DataFrame, inbox: str) -> DataFrame:
    """Add the file id, source, name and received timestamp to a listing."""
    id_pattern = rf"(?<![^/])(-?[0-9]+){NUMBER_SEPARATOR}(?=[^/]*\z)"
    explicit_id = f"try_cast(regexp_extract(below, r'{id_pattern}') AS bigint)"
    fallback_id = (
        "((modified_ns DIV 1000000000) << 31) + pmod(xxhash64(path), 1L << 31)"
    )
    source = r"regexp_extract(below, r'\A([^/]*)/')"
    name = rf"regexp_replace(below, r'\A[^/]*/|{id_pattern}', '')"
    relative_path = F.when(F.col("shown") != "", F.col("shown")).otherwise(
        inbox.rpartition("/")[2]
    )
    return files.withColumns(
        {"below": relative_path, "inbox": F.lit(inbox)}
    ).selectExpr(
        f"coalesce({explicit_id}, {fallback_id}) AS file_id",
        f"coalesce(full_names[0], {_percent_decode_sql(source)}, {source}) AS src_table",
        f"coalesce(full_names[1], {_percent_decode_sql(name)}, {name}) AS file_name",
        "CAST(timestamp_micros(modified_ns DIV 1000) AS timestamp_ntz) AS received_at",
        *("inbox", *listing.Entry._fields),
    )


def _percent_decode_sql(expr: str) -> str:
    """Return SQL that percent-decodes ``expr``, preserving ``+``. Malformed input yields null."""
    return f"try_url_decode(replace({expr}, '+', '%2B'))"
