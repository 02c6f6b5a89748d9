"""Splittable WARC reader that validates record boundaries by following the offset chain.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload, so each
task lists every candidate in its split along with its successor's offset. Only candidates reachable
from the start of the file are real records. Pointer jumping finds them in a logarithmic number of
steps: first within each split, then across splits.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import partial
from typing import Literal
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightdock.llm.tasks import CHUNK_BYTES, Batches, map_batches
from freightdock.llm.warc_writer import PAGE_ID_FIELD
from freightdock.operators.skew import skew_join
from freightdock.runtime import materialise
from freightdock.sources.loose_files import locate

_LOOK_AHEAD_BYTES = 1 << 20
_TYPICAL_HEADER_BYTES = 2 << 10
_WARC_MAGIC = b"WARC/"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_HEADER_LINES_PATTERN = rb"WARC/\d+\.\d+\r\n(?:(?:[!-9;-~]++:|[ \t])[^\r\n]*+\r\n)*+"
_HEADER_RE = re.compile(_HEADER_LINES_PATTERN + rb"\r\n")
_PARTIAL_HEADER_RE = re.compile(_HEADER_LINES_PATTERN + rb"[^\r\n]*+\r?")
_CONTENT_LENGTH_RE = re.compile(
    rb"\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r", re.IGNORECASE
)
_HTTP_CONTENT_TYPE_RE = re.compile(
    rb"\ncontent-type:[ \t]*application/http", re.IGNORECASE
)
_INFLATE_BYTES = 16 << 10

_CANDIDATE_SCHEMA = (
    "file string, size bigint, offset bigint, successor bigint, exit bigint"
)
_RECORD_SCHEMA = "file string, offset bigint, head string, payload binary"
_RECORD_TYPE = pa.struct(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "head": pa.string(),
        "payload": pa.binary(),
    }
)


def read_warc(
    spark: SparkSession,
    path: str,
    *,
    split_bytes: int = 16 << 20,
    on_damage: Literal["fail", "report"] = "fail",
) -> DataFrame:
    """Read the WARC archives under ``path``, either uncompressed or gzipped per record.

    Returns ``file``, ``offset``, ``record_type``, ``record_id``, ``refers_to``, ``page_id``,
    ``url``, ``payload_digest``, ``head`` (the full WARC header) and ``payload`` (without HTTP
    headers). Executors read byte ranges with ``pyarrow.fs``. Empty files and folders yield no rows.

    A broken offset chain makes the rest of the file unreliable. This fails the job or, with
    ``on_damage="report"``, emits one row of type ``damaged`` at that offset.
    """
    if split_bytes < 1 or on_damage not in ("fail", "report"):
        raise ValueError(
            "split_bytes must be positive, and on_damage 'fail' or 'report'"
        )
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    files = materialise(
        listing.filter("length > 0").selectExpr(
            "_metadata.file_path AS file", "length AS size"
        )
    )
    splits_per_file = F.ceil(F.col("size") / split_bytes)
    num_tasks, max_splits = (
        value or 1
        for value in files.agg(F.sum(splits_per_file), F.max(splits_per_file)).first()
    )
    splits = files.selectExpr(
        "*", f"explode(sequence(0L, size - 1, {split_bytes})) AS offset"
    )
    scan = partial(_candidates, split_bytes=split_bytes)
    candidates = materialise(
        map_batches(splits.repartition(num_tasks), scan, _CANDIDATE_SCHEMA)
    )

    entry_offsets = _find_split_entry_offsets(
        files.withColumn("offset", F.lit(0).cast("long")), candidates, max_splits
    )
    read = partial(_read_records, split_bytes=split_bytes, fail=on_damage == "fail")
    return map_batches(
        entry_offsets.repartition(num_tasks), read, _RECORD_SCHEMA
    ).select(
        "file",
        "offset",
        F.when(F.isnull("head"), "damaged")
        .otherwise(_extract_header_field("WARC-Type"))
        .alias("record_type"),
        _extract_header_field("WARC-Record-ID").alias("record_id"),
        _extract_header_field("WARC-Refers-To").alias("refers_to"),
        _extract_header_field(PAGE_ID_FIELD).try_cast("long").alias("page_id"),
        _extract_header_field("WARC-Target-URI").alias("url"),
        _extract_header_field("WARC-Payload-Digest").alias("payload_digest"),
        "head",
        "payload",
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct of the referenced response's ``columns``; null for non-revisits."""
    originals = (
        records.filter("record_type = 'response'")
        .groupBy(F.col("record_id").alias("refers_to"))
        .agg(F.min(F.struct(*columns)).alias("original"))
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    resolved = skew_join(records.filter(is_revisit), originals, ["refers_to"], "left")
    return records.filter(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _extract_header_field(name: str) -> Column:
    return F.get(
        F.regexp_extract_all("head", F.lit(rf"(?i)\n{name}:[ \t]*([^\r]*)")), 0
    )


def _find_split_entry_offsets(
    file_starts: DataFrame, candidates: DataFrame, max_splits: int
) -> DataFrame:
    """Return the first offset in each split that is reachable from the start of its file."""

    def union_starts_and_exits(df: DataFrame) -> DataFrame:
        return file_starts.union(
            df.filter("exit < size").select("file", "size", "exit")
        ).distinct()

    join_keys = ["file", "offset"]
    chain = candidates.join(
        union_starts_and_exits(candidates), join_keys, "left_semi"
    ).withColumns({"target": F.col("exit"), "reached": F.col("offset") == 0})
    # Pointer jumping: each iteration doubles the jump distance and the number of splits reached.
    for _ in range(max(max_splits - 2, 0).bit_length()):
        reached_targets = chain.filter("reached").selectExpr(
            "file", "target AS offset", "true AS landed"
        )
        next_targets = chain.selectExpr(
            "file", "offset AS target", "target AS next_target"
        )
        marked = chain.join(reached_targets.distinct(), join_keys, "left")
        chain = materialise(
            marked.join(next_targets, ["file", "target"], "left").selectExpr(
                *candidates.columns,
                "coalesce(next_target, target) AS target",
                "reached OR landed IS NOT NULL AS reached",
            )
        )
    return union_starts_and_exits(chain.filter("reached"))


class _Split:
    """A file split, buffered in memory from ``start`` to its end. Reads may go past the buffer."""

    def __init__(
        self, name: str, stream: pa.NativeFile, start: int, split_bytes: int
    ) -> None:
        self.name = name
        self.stream = stream
        self.start = start
        self.size = stream.size()
        self.end = min((start // split_bytes + 1) * split_bytes, self.size)
        self.data = stream.read_at(
            min(self.end + _LOOK_AHEAD_BYTES, self.size) - start, start
        )
        self.gzipped = stream.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC

    def magic_offsets(self) -> Iterator[int]:
        magic = _GZIP_MAGIC if self.gzipped else _WARC_MAGIC
        matches = re.compile(magic).finditer(
            self.data, 0, self.end - self.start + len(magic) - 1
        )
        return (self.start + match.start() for match in matches)

    def successor(self, offset: int) -> int | None:
        """Return the next record's offset, or None if no record starts at ``offset``."""
        if self.gzipped:
            return self._inflate(offset, None)
        size = _record_size(self._head(offset))
        if size is None or offset + size > self.size:
            return None
        end = offset + size
        return end if self._read(end - len(_BLANK_LINE), end) == _BLANK_LINE else None

    def record(self, offset: int) -> tuple[int, str | None, bytes]:
        """Parse a record into (next offset, header, payload). The header is None if corrupt."""
        chunks: list[bytes] = []
        successor = (
            self._inflate(offset, chunks) if self.gzipped else self.successor(offset)
        )
        if successor is None:
            return self.size, None, b""
        record = b"".join(chunks) if self.gzipped else self._read(offset, successor)
        header = _HEADER_RE.match(record)
        if _record_size(header) != len(record):
            return successor, None, b""
        block = record[header.end() : -len(_BLANK_LINE)]
        _, separator, body = block.partition(_BLANK_LINE)
        payload = (
            body if separator and _HTTP_CONTENT_TYPE_RE.search(header[0]) else block
        )
        return successor, header[0].decode(errors="replace"), payload

    def _head(self, offset: int) -> re.Match | None:
        """Match the header at ``offset``, extending the read while its lines are well formed."""
        length = _TYPICAL_HEADER_BYTES
        while True:
            prefix = self._read(offset, min(offset + length, self.size))
            if len(prefix) < length or not _PARTIAL_HEADER_RE.fullmatch(prefix):
                return _HEADER_RE.match(prefix)
            length *= 4

    def _read(self, start: int, end: int) -> bytes:
        if end - self.start <= len(self.data):
            return self.data[start - self.start : end - self.start]
        return self.stream.read_at(end - start, start)

    def _inflate(self, offset: int, chunks: list[bytes] | None) -> int | None:
        """Decompress a gzip member, into ``chunks`` if given, and return its end offset."""
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        while not decompressor.eof and offset < self.size:
            end = min(offset + _INFLATE_BYTES, self.size)
            try:
                content = decompressor.decompress(self._read(offset, end))
            except zlib.error:
                return None
            if chunks is not None:
                chunks.append(content)
            offset = end
        return offset - len(decompressor.unused_data) if decompressor.eof else None


def _record_size(header: re.Match | None) -> int | None:
    length_match = header and _CONTENT_LENGTH_RE.search(header[0])
    return (
        len(header[0]) + int(length_match[1]) + len(_BLANK_LINE)
        if length_match
        else None
    )


def _read_splits(batches: Batches, split_bytes: int) -> Iterator[_Split]:
    for batch in batches:
        for row in batch.to_pylist():
            filesystem, location = locate(unquote(row["file"]))
            with filesystem.open_input_file(location) as stream:
                yield _Split(row["file"], stream, row["offset"], split_bytes)


def _candidates(batches: Batches, split_bytes: int) -> Batches:
    """Yield each candidate's successor and ``exit``, where its chain leaves the split or breaks."""
    for split in _read_splits(batches, split_bytes):
        links = [
            (offset, successor)
            for offset in split.magic_offsets()
            if (successor := split.successor(offset))
        ]
        if not links:
            continue
        offsets, successors = np.array(links, np.int64).T
        next_idx = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
        last_idx = np.where(
            offsets[next_idx] == successors, next_idx, np.arange(len(offsets))
        )
        for _ in range(len(offsets).bit_length()):
            last_idx = last_idx[last_idx]
        yield pa.record_batch(
            {
                "file": pa.repeat(split.name, len(offsets)),
                "size": pa.repeat(split.size, len(offsets)),
                "offset": offsets,
                "successor": successors,
                "exit": successors[last_idx],
            }
        )


def _read_records(batches: Batches, split_bytes: int, fail: bool) -> Batches:
    """Read the records from each verified entry offset to the end of its split."""
    for split in _read_splits(batches, split_bytes):
        offset, rows, buffered_bytes = split.start, [], 0
        while offset < split.end:
            successor, header, payload = split.record(offset)
            if header is None and fail:
                raise ValueError(
                    f"{split.name} has no whole WARC record at offset {offset}"
                )
            rows.append((split.name, offset, header, payload))
            offset = successor
            buffered_bytes = buffered_bytes + len(payload)
            if buffered_bytes >= CHUNK_BYTES or offset >= split.end:
                yield pa.RecordBatch.from_struct_array(pa.array(rows, _RECORD_TYPE))
                rows, buffered_bytes = [], 0
