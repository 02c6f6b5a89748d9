"""Listing very large or concurrently modified directories. All files are synthetic."""

import os

import pytest
from pyspark.errors import PythonException

from freightdock.sources import listing
from freightdock.sources.inbox import Inbox
from tests.compare import collect_tuples


def test_large_directory_listing_is_distributed_across_tasks(spark, tmp_path):
    folder, overflow_count = tmp_path / "card", 500
    (folder / "deeper").mkdir(parents=True)
    expected = []
    for file_id in range(listing.LOOKUPS_PER_FOLDER + overflow_count):
        name = f"{'deeper/' * (file_id == 0)}{file_id}__отчёт.txt".encode("cp1251")
        file = folder / os.fsdecode(name)
        file.write_bytes(b"x" * (file_id % 7))
        expected.append((file_id, file_id % 7, file.stat().st_mtime_ns))

    root = str(tmp_path)
    entries_df = listing.list_next_level(
        listing.list_root(spark, root, "cp1251"), root, "cp1251"
    )
    pending_df = entries_df.filter("is_pending").checkpoint()
    assert pending_df.count() in (overflow_count, overflow_count + 1)
    partition_ids_df = listing.list_next_level(pending_df, root, "cp1251").selectExpr(
        "spark_partition_id()"
    )
    assert partition_ids_df.distinct().count() == 8

    files_df = Inbox.at(spark, root).files
    assert (
        sorted(collect_tuples(files_df, "file_id", "byte_count", "modified_ns"))
        == expected
    )
    assert set(collect_tuples(files_df, "file_name")) == {
        ("отчёт.txt",),
        ("deeper/отчёт.txt",),
    }


def test_deleted_path_is_skipped_but_missing_root_raises(spark, tmp_path):
    for name in ("then/card", "then/gone", "now/card"):
        (tmp_path / name).mkdir(parents=True)
    (tmp_path / "now/card/a.txt").touch()
    stale_entries_df = listing.list_root(spark, f"{tmp_path}/then", "cp1251")
    entries_df = listing.list_next_level(stale_entries_df, f"{tmp_path}/now", "cp1251")
    assert collect_tuples(entries_df, "shown") == [("card/a.txt",)]
    with pytest.raises(PythonException, match="an executor finds nothing"):
        listing.list_root(spark, f"{tmp_path}/never", "cp1251").collect()


def test_symlinks_are_followed_unless_broken_or_cyclic(spark, tmp_path):
    inbox = tmp_path / "inbox"
    external_dir = tmp_path / "elsewhere"
    for file in (inbox / "card/a.txt", external_dir / "b.txt"):
        file.parent.mkdir(parents=True)
        file.touch()
    for name, target in dict(
        more=external_dir, here=".", up="..", itself="itself", lost="no"
    ).items():
        (inbox / "card" / name).symlink_to(target)
    (external_dir / "back").symlink_to(inbox / "card")
    actual = collect_tuples(Inbox.at(spark, inbox).files, "src_table", "file_name")
    assert actual == [("card", "a.txt"), ("card", "more/b.txt")]
