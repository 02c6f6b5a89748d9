"""Writing pages as WARC 1.1 archives in which equal payloads are stored once."""

from __future__ import annotations

import string
import zlib
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightdock.llm.tasks import Batches, map_batches
from freightdock.operators.skew import join_small_aggregate
from freightdock.sources.filesystem import Folder
from freightdock.sources.loose_files import locate, whole_file

# The header that carries a record's page id; the format allows fields of one's own.
PAGE_ID_FIELD = "WARC-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_END = b"\r\n\r\n"
_WRITE_BUFFER_BYTES = 1 << 20

# The digits that ``conv`` uses in base 32, and those of RFC 4648.
_CONV_DIGITS = (string.digits + string.ascii_uppercase)[:32]
_BASE32_DIGITS = string.ascii_uppercase + "234567"


def write_warc(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 0,
    gzip_level: int | None = 1,
    content_type: str = "text/html; charset=utf-8",
    captured_at: datetime | None = None,
) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``payload``) to a new folder, an archive per task.

    Of equal payloads with at least ``min_revisit_bytes`` bytes, the page with the smallest id is a
    response and the others are revisits of it. Pages are shuffled only if too many payloads repeat
    for their digests to be broadcast.

    The archives are ``.warc.gz`` files with a gzip member per record, so that a reader can start at
    any record; without a ``gzip_level`` they are plain ``.warc``. Each appears only when whole and
    is named after its partition, so a retried task leaves no second copy. ``_SUCCESS`` comes last.

    A null payload is empty and a null URL is ``about:blank``; white space and control characters
    in a URL become ``%20``. A page without an id is always a response. Repeated rows give repeated
    records, other columns are ignored, and an empty table gives a folder without records. A very
    long payload is one record, which a worker holds whole.
    """
    folder = Folder(pages.sparkSession, path)
    if folder.exists():
        raise FileExistsError(f"{folder.uri} exists already")
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    url = F.regexp_replace(
        F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7f]", "%20"
    )
    hashed = pages.select(
        F.col("page_id").cast("long"),
        url.alias("url"),
        payload.alias("payload"),
        F.sha1(payload).alias("sha1"),
    )
    repeated = (
        hashed.filter(
            F.col("page_id").isNotNull() & (F.length("payload") >= min_revisit_bytes)
        )
        .groupBy("sha1")
        .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
        .filter("first_id < last_id")
        .drop("last_id")
    )
    date = (
        (captured_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = join_small_aggregate(hashed, repeated, ["sha1"], "left").select(
        _serialize_record(date, content_type)
    )
    folder.create()
    write = partial(_write_archive, folder=folder.uri, gzip_level=gzip_level)
    map_batches(records, write, "file string").write.format("noop").mode(
        "append"
    ).save()
    folder.write_note("_SUCCESS", b"")


def sha1_to_base32(sha1: Column) -> Column:
    """A hexadecimal SHA-1 in the base 32 of WARC digests, 40 bits at a time."""
    quarters = (
        F.lpad(F.conv(sha1.substr(at, 10), 16, 32), 8, "0") for at in range(1, 40, 10)
    )
    return F.translate(F.concat(*quarters), _CONV_DIGITS, _BASE32_DIGITS)


def _write_archive(batches: Batches, folder: str, gzip_level: int | None) -> Batches:
    """Write a task's records, if it has any, and give the archive's path."""
    records = (record.as_py() for batch in batches for record in batch["record"])
    filesystem, root = locate(folder)
    path = f"{root}/part-{TaskContext.get().partitionId():06d}.warc"
    if gzip_level is not None:
        path += ".gz"
        records = (
            zlib.compress(record, gzip_level, zlib.MAX_WBITS | 16) for record in records
        )
    if (first := next(records, None)) is None:
        return
    with whole_file(filesystem, path) as stream:
        with pa.BufferedOutputStream(stream, _WRITE_BUFFER_BYTES) as buffered:
            buffered.writelines(chain([first], records))
    yield pa.record_batch({"file": [path]})


def _serialize_record(date: str, content_type: str) -> Column:
    """The bytes of a ``record``. A revisit keeps the HTTP head and leaves out the payload."""
    is_revisit = F.coalesce(F.col("page_id") > F.col("first_id"), F.lit(False))
    http_head = _head(
        "HTTP/1.1 200 OK",
        {"Content-Type": F.lit(content_type), "Content-Length": F.length("payload")},
    )
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    warc_head = _head(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _record_id("page_id"),
            "WARC-Date": F.lit(date),
            "WARC-Target-URI": F.col("url"),
            PAGE_ID_FIELD: F.col("page_id"),
            "WARC-Payload-Digest": F.concat(
                F.lit("sha1:"), sha1_to_base32(F.col("sha1"))
            ),
            "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": F.when(is_revisit, _record_id("first_id")),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.octet_length(http_head) + F.length(body),
        },
    )
    heads = F.concat(warc_head, http_head).cast("binary")
    return F.concat(heads, body, F.lit(_RECORD_END)).alias("record")


def _head(first_line: str, fields: dict[str, Column]) -> Column:
    """A line for each field that is not null, and the empty line that ends them."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def _record_id(id_column: str) -> Column:
    """A name-based UUID, which a revisit can work out without seeing the response."""
    digits = F.md5(F.concat_ws("/", F.col(id_column).cast("string"), "sha1"))
    groups = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digits, groups, "<urn:uuid:$1-$2-3$3-8$4-$5>")
