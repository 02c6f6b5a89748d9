"""Read and write inbox files inside Spark tasks.

Spark's built-in file sources skip empty files and certain names, infer compression from the
extension, and cannot write standalone files. A delivered file's name must not affect how it is
handled, so tasks use ``pyarrow.fs`` instead.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, suppress
from functools import lru_cache
from typing import Any, TypeVar
from urllib.parse import quote as percent_encode

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

NUMBER_SEPARATOR = "__"

# File systems limit names to 255 bytes. Overlong names are stored in a hidden sidecar file.
_MAX_NAME_LENGTH = 200
_HASHED_NAME_PATTERN = re.compile(rb"[0-9a-f]{64}")
_BYTES_PER_BATCH = 16 << 20
_LOOK_AHEAD_BYTES = 64 << 10

# Hadoop object store URI schemes mapped to their Arrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}

_SPLIT_COLUMNS = ["inbox", "path", "byte_count", "modified_ns", "offset"]
_CONTENT_TYPE = pa.struct(
    {"head": pa.binary(), "file_bytes": pa.binary(), "is_outdated": pa.bool_()}
)

Result = TypeVar("Result")
Batches = Iterator[pa.RecordBatch]
File = Mapping[str, Any]


@lru_cache(maxsize=16)
def locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file" or uri.startswith("/"):
        return LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(
        f"{_SCHEME_ALIASES.get(scheme, scheme)}:{percent_encode(rest, '/:@')}"
    )


def resolve_inbox_path(inbox: str, path: bytes) -> bytes:
    """Resolve an inbox-relative path to its full file system path."""
    return b"/".join(filter(None, [locate(inbox)[1].encode(), path]))


def open_file(file: File) -> pa.NativeFile:
    """Open a listed file for reading, using its ``inbox`` and ``path``."""
    return locate(file["inbox"])[0].open_input_file(
        resolve_inbox_path(file["inbox"], file["path"])
    )


def read_full_names(inbox: str, path: bytes) -> list[str] | None:
    """Read the original source and file name from the sidecar if ``new_file`` hashed either."""
    if _HASHED_NAME_PATTERN.search(path):
        sidecar_path = _get_sidecar_path(path.decode(errors="replace")).encode()
        with suppress(FileNotFoundError), open_file(
            {"inbox": inbox, "path": sidecar_path}
        ) as stream:
            return json.load(stream)
    return None


def count_line_ends(batches: Batches, line_end: bytes, split_bytes: int) -> Batches:
    """Add ``line_ends``: the number of terminators whose next line starts in the previous split."""

    def count_in_previous_split(split: File, stream: pa.NativeFile) -> int:
        start = max(split["offset"] - split_bytes - 1, 0)
        end = split["offset"] - 1
        return stream.read_at(end - start, start).count(line_end)

    for batch in batches:
        splits = batch.select(_SPLIT_COLUMNS).to_pylist()
        counts = [
            (
                _read_if_unchanged(split, count_in_previous_split) or 0
                if split["offset"]
                else 0
            )
            for split in splits
        ]
        yield batch.append_column("line_ends", pa.array(counts, pa.int64()))


def read_splits(batches: Batches, line_end: bytes, split_bytes: int) -> Batches:
    """Add the complete lines starting in each split, plus the header as ``head`` for later splits.

    If the file has changed since it was listed, the split is empty and flagged ``is_outdated``.
    """

    def read_split(
        split: File, stream: pa.NativeFile
    ) -> tuple[bytes | None, bytes, bool]:
        offset = split["offset"]
        size = split["byte_count"]
        lines = _read_split_lines(stream, offset, offset + split_bytes, size, line_end)
        return (
            (
                _read_split_lines(stream, 0, 1, size, line_end)
                if offset and lines
                else None
            ),
            lines,
            False,
        )

    for batch in batches:
        emitted_rows, buffered_bytes, buffer = 0, 0, []
        for split in batch.select(_SPLIT_COLUMNS).to_pylist():
            header, lines, _ = content = _read_if_unchanged(split, read_split) or (
                None,
                b"",
                True,
            )
            buffer.append(content)
            buffered_bytes += len(header or b"") + len(lines)
            if (
                buffered_bytes >= _BYTES_PER_BATCH
                or emitted_rows + len(buffer) == batch.num_rows
            ):
                columns = (
                    batch.slice(emitted_rows, len(buffer)).columns
                    + pa.array(buffer, _CONTENT_TYPE).flatten()
                )
                yield pa.record_batch(
                    columns, [field.name for field in (*batch.schema, *_CONTENT_TYPE)]
                )
                emitted_rows = emitted_rows + len(buffer)
                buffered_bytes = 0
                buffer = []


@contextmanager
def new_file(inbox: str, file: File) -> Iterator[pa.NativeFile]:
    """Open an inbox file for writing, named from ``file_id``, ``src_table`` and ``file_name``.

    The name includes the ID, so files with the same name do not overwrite each other. The file
    becomes visible only once it is complete, and task retries are idempotent.
    """
    filesystem, root = locate(inbox)
    full_names = [file["src_table"], file["file_name"]]
    encoded_source, encoded_name = map(_encode_path_name, full_names)
    folder = f"{root}/{encoded_source or _hash_name(full_names[0])}"
    path = f"{folder}/{file['file_id']}{NUMBER_SEPARATOR}{encoded_name or _hash_name(full_names[1])}"
    filesystem.create_dir(folder)
    if not (encoded_source and encoded_name):
        with filesystem.open_output_stream(
            _get_sidecar_path(path), compression=None
        ) as stream:
            stream.write(json.dumps(full_names).encode())
    with whole_file(filesystem, path) as stream:
        yield stream


@contextmanager
def whole_file(filesystem: FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Open a hidden temporary file for writing and move it to ``path`` on success."""
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _encode_path_name(name: str) -> str | None:
    encoded = percent_encode(name, safe="")
    if name.startswith((".", "_")):
        encoded = f"%{ord(name[0]):X}{encoded[1:]}"
    return encoded if len(encoded) <= _MAX_NAME_LENGTH else None


def _hash_name(name: str) -> str:
    return hashlib.sha256(name.encode()).hexdigest()


def _get_sidecar_path(path: str) -> str:
    folder, _, name = path.rpartition("/")
    return f"{folder}/.{name}.names"


def _read_if_unchanged(
    file: File, read_fn: Callable[[File, pa.NativeFile], Result]
) -> Result | None:
    """Apply ``read_fn`` to a file; return None if it was replaced or deleted since listing."""

    def is_unchanged() -> bool:
        current_info = locate(file["inbox"])[0].get_file_info(
            resolve_inbox_path(file["inbox"], file["path"])
        )
        # Some object stores report milliseconds in listings but whole seconds for a single file.
        expected_mtimes = (file["modified_ns"], file["modified_ns"] // 10**9 * 10**9)
        return (
            current_info.size == file["byte_count"]
            and (current_info.mtime_ns or 0) in expected_mtimes
        )

    try:
        with open_file(file) as stream:
            result = read_fn(file, stream)
    except OSError:
        if is_unchanged():
            raise
        return None
    return result if is_unchanged() else None


def _read_split_lines(
    stream: pa.NativeFile, first: int, end: int, size: int, line_end: bytes
) -> bytes:
    """Read the complete lines starting in byte range ``[first, end)`` of a ``size``-byte file."""
    start, end = max(first - 1, 0), min(end, size)
    chunks = [stream.read_at(end - start, start)]
    if first > 0:
        chunks = [chunks[0].partition(line_end)[2]]
    while chunks[-1] and not chunks[-1].endswith(line_end) and end < size:
        lookahead = stream.read_at(min(_LOOK_AHEAD_BYTES, size - end), end)
        chunks.append(b"".join(lookahead.partition(line_end)[:2]))
        end += len(lookahead)
    return b"".join(chunks)
