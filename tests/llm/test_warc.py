"""WARC read and write tests on synthetic pages, including embedded records and corrupt archives."""

import base64
import gzip
import hashlib
import random
from itertools import accumulate
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem

from freightdock.llm import warc_reader, warc_writer
from freightdock.llm.queries import archived_pages
from freightdock.llm.warc_reader import read_warc, resolve_revisits
from freightdock.llm.warc_writer import write_warc
from freightdock.operators import skew
from freightdock.sources import loose_files
from tests.compare import collect_tuples
from tests.llm.helpers import with_clashing_columns

PAGE_SCHEMA = "page_id bigint, url string, payload binary"


def record(block: bytes, content_length: int | None = None) -> bytes:
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n"
    return (
        header % (len(block) if content_length is None else content_length)
        + block
        + b"\r\n\r\n"
    )


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


BLOCKS = [
    b"plain",
    b"".join(record(b"quoted %d" % i) for i in range(30)),
    b"",
    # This embedded record ends at the same offset as its enclosing record, so a real one follows.
    b"see " + record(b"inner")[:-4],
    record(b"runs past the end", 10**9) + b"WARC/1.0 WARC/",
    random.Random(1).randbytes(900) + gzip.compress(record(b"packed")),
] * 2


@pytest.mark.parametrize("split_bytes", [37, 1000, 1 << 20])
def test_reads_only_top_level_records(spark, tmp_path, split_bytes):
    records = [record(block) for block in BLOCKS]
    expected = []
    # Compression level 0 stores embedded records and gzip members verbatim.
    gzip_members = [
        gzip.compress(raw_record, compresslevel=0) for raw_record in records
    ]
    for name, members in {
        "a 100%.warc": records,
        "b.warc.gz": gzip_members,
        "empty.warc": [],
    }.items():
        (tmp_path / name).write_bytes(b"".join(members))
        expected += zip(
            accumulate(map(len, members), initial=0), BLOCKS[: len(members)]
        )
    records_df = read_warc(spark, str(tmp_path), split_bytes=split_bytes)
    assert collect_tuples(records_df, "offset", "payload") == sorted(expected)


@pytest.mark.parametrize("pack", [bytes, gzip.compress], ids=["plain", "gzipped"])
def test_reads_record_with_multi_megabyte_header(spark, tmp_path, pack):
    long_record = record(b"second").replace(
        b"resource", b"resource\r\nNote: " + b"x" * (3 << 20)
    )
    records = [record(b"first"), long_record, record(b"third")]
    (tmp_path / "a.warc").write_bytes(b"".join(map(pack, records)))
    records_df = read_warc(spark, str(tmp_path), split_bytes=1 << 20)
    assert collect_tuples(records_df, "payload") == [
        (b"first",),
        (b"second",),
        (b"third",),
    ]


def test_reader_and_writer_resolve_object_store_uris_consistently(
    tmp_path, monkeypatch
):
    def from_uri(uri):
        assert uri.startswith("s3://bucket/a%20b")
        return LocalFileSystem(), uri.replace("s3://bucket/a%20b", str(tmp_path))

    task_context = SimpleNamespace(partitionId=lambda: 0)
    batch = pa.record_batch({"record": [record(b"x")]})
    monkeypatch.setattr(
        warc_writer, "TaskContext", SimpleNamespace(get=lambda: task_context)
    )
    monkeypatch.setattr(loose_files, "FileSystem", SimpleNamespace(from_uri=from_uri))
    list(warc_writer._write_archive(iter([batch]), "s3a://bucket/a b", None))
    split = pa.record_batch(
        {"file": ["s3a://bucket/a%20b/part-000000.warc"], "offset": [0]}
    )
    (result_batch,) = warc_reader._read_records(iter([split]), 1000, fail=True)
    assert result_batch["payload"].to_pylist() == [b"x"]


def test_corrupt_record_raises_or_is_reported(spark, tmp_path):
    valid_record = record(b"whole")
    (tmp_path / "cut.warc").write_bytes(
        valid_record + record(b"too long", 20) + valid_record
    )
    with pytest.raises(
        Exception, match=f"no whole WARC record at offset {len(valid_record)}"
    ):
        read_warc(spark, str(tmp_path)).collect()
    records_df = read_warc(spark, str(tmp_path), split_bytes=60, on_damage="report")
    assert collect_tuples(records_df, "offset", "record_type") == [
        (0, "resource"),
        (len(valid_record), "damaged"),
    ]


@pytest.mark.parametrize(
    "gzip_level, broadcast_digests", [(1, skew.FEW_ROWS), (None, 0)]
)
def test_edge_case_pages_round_trip_and_large_duplicates_become_revisits(
    spark, tmp_path, monkeypatch, gzip_level, broadcast_digests
):
    monkeypatch.setattr(skew, "FEW_ROWS", broadcast_digests)
    large_payload = b"\xff\xfe" + BLOCKS[1] * 1000
    rows = [
        (9, "a", large_payload),
        (3, "b\r\nWARC-Type: x", large_payload),
        (9, "a", large_payload),
        (None, None, large_payload),
    ]
    rows += [
        (1, "c", None),
        (2, "d", b""),
        (4, "é", b"\r\n\r\n"),
        (5, "e", b"\r\n\r\n"),
    ]
    pages_df = with_clashing_columns(spark.createDataFrame(rows, PAGE_SCHEMA))
    write_warc(pages_df, f"{tmp_path}/out", min_revisit_bytes=5, gzip_level=gzip_level)

    records_df = read_warc(spark, f"{tmp_path}/out", split_bytes=400_000).checkpoint()
    resolved_df = resolve_revisits(records_df, "page_id", "payload").selectExpr(
        "*",
        "original.page_id AS source_id",
        "coalesce(original.payload, payload) AS content",
    )
    assert collect_tuples(
        resolved_df, "page_id", "record_type", "source_id", "url"
    ) == [
        (None, "response", None, "about:blank"),
        (1, "response", None, "c"),
        (2, "response", None, "d"),
        (3, "response", None, "b%20%20WARC-Type:%20x"),
        (4, "response", None, "é"),
        (5, "response", None, "e"),
        *[(9, "revisit", 3, "a")] * 2,
    ]
    expected = {
        (row[0], row[2] or b"", f"sha1:{digest(row[2] or b'')}") for row in rows
    }
    assert (
        set(collect_tuples(resolved_df, "page_id", "content", "payload_digest"))
        == expected
    )


def test_writes_one_gzip_member_per_record_and_rejects_existing_output(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(n, "a", b"page %d" % n) for n in range(5)], PAGE_SCHEMA
    ).coalesce(1)
    write_warc(pages_df, f"{tmp_path}/out")
    (archive,) = tmp_path.glob("out/*.warc.gz")
    records = collect_tuples(read_warc(spark, f"{tmp_path}/out"), "offset", "payload")
    assert len(records) == 5 and (tmp_path / "out/_SUCCESS").exists()
    for (offset, payload), (end, _) in zip(records, [*records[1:], (None, None)]):
        member = gzip.decompress(archive.read_bytes()[offset:end])
        assert member.startswith(b"WARC/1.1\r\n") and member.endswith(
            payload + b"\r\n\r\n"
        )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, f"{tmp_path}/out")


def test_failed_task_leaves_no_visible_output_and_retries_are_idempotent(
    tmp_path, monkeypatch
):
    task_context = SimpleNamespace(partitionId=lambda: 7)
    batch = pa.record_batch({"record": [b"whole"]})
    monkeypatch.setattr(
        warc_writer, "TaskContext", SimpleNamespace(get=lambda: task_context)
    )

    def yield_then_fail():
        yield batch
        raise InterruptedError

    with pytest.raises(InterruptedError):
        list(warc_writer._write_archive(yield_then_fail(), str(tmp_path), None))
    assert not list(tmp_path.glob("[!.]*"))
    for _ in range(2):
        list(warc_writer._write_archive(iter([batch]), str(tmp_path), None))
    assert [file.read_bytes() for file in tmp_path.glob("[!.]*")] == [b"whole"]


def test_archived_pages_returns_record_metadata(spark, sample, tmp_path):
    rows = sample("pages", "page_id", "url", "html")
    rows += [(-1, None, rows[0][2]), (1000, "a", None), (1001, "b", "")]
    pages_df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    first_id_by_payload, expected = {}, []
    for page_id, _, html in sorted(rows):
        payload = (html or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_source = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append((page_id, len(payload), digest(payload), *type_and_source))
    assert collect_tuples(archived_pages(spark, str(tmp_path))) == expected
