"""Breadth-first directory listing, with each level's directories distributed across Spark tasks.

A mounted file system lists names quickly, but needs one request per file for its size and mtime.
A task listing a very large directory therefore defers most stat calls, so all tasks share them.

Paths are bytes, because a sender's file names need not be valid in any one encoding. Symbolic links
are followed unless they are broken or point to an ancestor directory.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import suppress
from functools import partial
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileInfo, FileSelector, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

from freightdock.runtime import ship_library
from freightdock.sources.loose_files import (
    Batches,
    read_full_names,
    resolve_inbox_path,
    locate,
)

# Maximum entries that a task stats while listing a mounted directory; the rest are deferred.
LOOKUPS_PER_FOLDER = 10_000

_LISTING_SCHEMA = (
    "path binary, is_pending boolean, byte_count bigint, modified_ns bigint, shown string, "
    "full_names array<string>"
)
_ENTRIES_PER_BATCH = 10_000


class Entry(NamedTuple):
    """A file or pending path. ``path`` is relative to the root; ``shown`` is its decoded form."""

    path: bytes
    is_pending: bool
    byte_count: int = 0
    modified_ns: int = 0
    shown: str = ""
    full_names: list[str] | None = None


def list_root(spark: SparkSession, root: str, encoding: str) -> DataFrame:
    """List the entries of the directory ``root``, or ``root`` itself if it is a file."""
    ship_library(spark)
    # Unlike spark.range, an RDD has no size estimate, so Spark won't treat derived data as small.
    root_rdd = spark.sparkContext.parallelize([tuple(Entry(b"", True))], 1)
    return _expand_pending_entries(
        spark.createDataFrame(root_rdd, _LISTING_SCHEMA), root, encoding
    )


def list_next_level(entries_df: DataFrame, root: str, encoding: str) -> DataFrame:
    """Keep listed files and replace each pending path with its file entry or directory contents."""
    num_partitions = int(
        entries_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return _expand_pending_entries(
        entries_df.select(*Entry._fields).repartition(num_partitions, "path"),
        root,
        encoding,
    )


def _expand_pending_entries(
    entries_df: DataFrame, root: str, encoding: str
) -> DataFrame:
    return entries_df.mapInArrow(
        partial(_expand_pending_batches, root=root, encoding=encoding), _LISTING_SCHEMA
    )


def _expand_pending_batches(batches: Batches, root: str, encoding: str) -> Batches:
    def resolve_names(entry: Entry) -> Entry:
        display_path = "/".join(
            _decode_name(name, encoding) for name in entry.path.split(b"/")
        )
        return entry._replace(
            shown=display_path, full_names=read_full_names(root, entry.path)
        )

    for batch in batches:
        yield batch.filter(pc.invert(batch["is_pending"]))
        pending_paths = batch["path"].filter(batch["is_pending"]).to_pylist()
        entries = (
            resolve_names(entry)
            for path in pending_paths
            for entry in _list_visible_entries(root, path)
        )
        while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(
                pa.array(chunk, pa.struct(batch.schema))
            )


def _decode_name(name: bytes, encoding: str) -> str:
    try:
        return name.decode()
    except UnicodeDecodeError:
        return name.decode(encoding, "replace")


def _list_visible_entries(root: str, path: bytes) -> Iterator[Entry]:
    """Yield the file at ``path`` or the directory's non-hidden entries; skip a deleted subpath."""
    filesystem = locate(root)[0]
    location = resolve_inbox_path(root, path)
    info = filesystem.get_file_info(location)
    if not path and info.type == FileType.NotFound:
        raise FileNotFoundError(f"an executor finds nothing at {root}")
    if info.is_file:
        yield Entry(path, False, info.size, info.mtime_ns or 0)
    if info.type != FileType.Directory:
        return
    if isinstance(filesystem, LocalFileSystem):
        entries = (
            () if _is_directory_cycle(root, path) else _list_local_entries(location)
        )
    else:
        selector = FileSelector(location.decode(), allow_not_found=True)
        entries = map(_build_remote_entry, filesystem.get_file_info(selector))
    for entry in entries:
        if not entry.path.startswith((b".", b"_")):
            yield entry._replace(path=path + b"/" + entry.path if path else entry.path)


def _build_remote_entry(info: FileInfo) -> Entry:
    """Build an entry for HDFS or an object store, both of which allow only UTF-8 names."""
    return Entry(
        info.base_name.encode(), not info.is_file, info.size or 0, info.mtime_ns or 0
    )


def _is_directory_cycle(root: str, path: bytes) -> bool:
    """Return whether a mounted directory resolves to one of its own ancestors."""
    segments = path.split(b"/") if path else []
    folder = resolve_inbox_path(root, path)
    ancestors = (
        resolve_inbox_path(root, b"/".join(segments[:depth]))
        for depth in range(len(segments))
    )
    with suppress(FileNotFoundError):
        return any(os.path.samefile(folder, ancestor) for ancestor in ancestors)
    return False


def _list_local_entries(folder: bytes) -> Iterator[Entry]:
    """Yield entries lazily to support directories of any size. Skip files deleted mid-listing."""
    with suppress(FileNotFoundError), os.scandir(folder) as dir_entries:
        for index, entry in enumerate(dir_entries):
            if entry.is_symlink() and not os.path.exists(entry.path):
                continue
            with suppress(FileNotFoundError):
                if index >= LOOKUPS_PER_FOLDER or entry.is_dir():
                    yield Entry(entry.name, True)
                elif entry.is_file():
                    yield Entry(
                        entry.name,
                        False,
                        entry.stat().st_size,
                        entry.stat().st_mtime_ns,
                    )
