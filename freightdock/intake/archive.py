"""File-level archive operations: duplicate delivery detection and UTF-8 transcoding."""

from __future__ import annotations

import codecs
import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightdock.functions.time import seconds_between
from freightdock.operators.ordering import with_group_sequence
from freightdock.operators.skew import skew_join
from freightdock.runtime import materialise, ship_library
from freightdock.sources.encoding import UTF8_BOM
from freightdock.sources.filesystem import Folder
from freightdock.sources.inbox import Inbox
from freightdock.sources.loose_files import Batches, File, new_file, open_file
from freightdock.sources.reports import ReportFormat

_CHUNK_BYTES = 4 << 20
_TRANSCODE_SCHEMA = "file_id bigint, encoding string, char_count bigint, byte_count bigint, sha256 string"


def redelivered_files(files: DataFrame) -> DataFrame:
    """Return files that duplicate an earlier file from the same source, with the original's ID.

    Files are compared by SHA-256 digest, computed once, so file contents are never shuffled.
    """
    dedup_keys = ["src_table", "digest"]
    digests = materialise(
        files.filter(F.length("file_bytes") > 0).select(
            "file_id",
            "src_table",
            "received_at",
            F.sha2("file_bytes", 256).alias("digest"),
        )
    )
    first_deliveries = digests.groupBy(*dedup_keys).agg(
        F.min("file_id").alias("first_file_id"),
        F.min_by("received_at", "file_id").alias("first_received_at"),
        F.count("*").alias("copies"),
    )
    duplicates = skew_join(
        digests, first_deliveries.filter("copies > 1"), dedup_keys, "inner"
    )
    delay = seconds_between(F.col("first_received_at"), F.col("received_at"))
    delays = duplicates.select("file_id", "first_file_id", delay.alias("delay_seconds"))
    return (
        with_group_sequence(delays, ["first_file_id"], ["file_id"])
        .filter("position > 1")
        .select(
            "file_id",
            "first_file_id",
            F.col("position").alias("copy_no"),
            "delay_seconds",
        )
    )


def transcode(
    inbox: Inbox, folder: str, encoding: str = ReportFormat.encoding
) -> DataFrame:
    """Write a UTF-8 copy of each file, without a BOM, to a new inbox at ``folder``.

    Returns one row per copy with its source ``encoding``, character count, byte count and
    SHA-256 digest. Files are streamed within tasks, so they do not need to fit in memory.
    """
    spark = inbox.files.sparkSession
    output_folder = Folder(spark, folder)
    output_folder.create()
    output_uri = output_folder.uri

    def transcode_batches(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            file_stats = [
                _copy_as_utf8(file, output_uri, encoding) for file in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(file_stats)

    ship_library(spark)
    return materialise(
        inbox.in_tasks().mapInArrow(transcode_batches, _TRANSCODE_SCHEMA)
    )


def _copy_as_utf8(file: File, output_uri: str, encoding: str) -> dict[str, object]:
    digest = hashlib.sha256()
    char_count = 0
    byte_count = 0
    with open_file(file) as reader, new_file(output_uri, file) as writer:
        if reader.read(len(UTF8_BOM)) == UTF8_BOM:
            encoding = "utf-8"
        else:
            reader.seek(0)
        chunks = iter(lambda: reader.read(_CHUNK_BYTES), b"")
        for text in codecs.iterdecode(chunks, encoding, "replace"):
            digest.update(encoded := text.encode())
            char_count, byte_count = char_count + len(text), byte_count + writer.write(
                encoded
            )
    return {
        "file_id": file["file_id"],
        "encoding": encoding,
        "char_count": char_count,
        "byte_count": byte_count,
        "sha256": digest.hexdigest(),
    }
