from types import SimpleNamespace

import pytest

from freightdock.runtime import (
    CHECKPOINT_SETTING,
    run_in_parallel,
    new_scratch_path,
    temporary_folder,
)
from freightdock.schemas import TABLES
from freightdock.sources.filesystem import Folder
from freightdock.sources.warehouse import FOLDER_COLUMN, Warehouse
from tests.compare import collect_tuples


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_SETTING) in new_scratch_path(spark, "test")


def test_temporary_folder_deletes_only_its_own_path_on_exit(spark):
    retained_path = new_scratch_path(spark, "test")
    with temporary_folder(spark, "test") as temp_path:
        for location in (retained_path, temp_path):
            Folder(spark, location).write_note("note", "text")
    assert (
        Folder(spark, retained_path).has("note")
        and not Folder(spark, temp_path).exists()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "test")


def test_parallel_tasks_all_finish_before_failure_is_raised(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, [lambda: 1 / 0, lambda: finished.append(spark.range(5).count())]
        )
    assert finished == [5]


def test_warehouse_initializes_from_existing_parquet_tables(spark, tmp_path):
    spark.range(2).write.parquet(f"{tmp_path}/numbers.parquet")
    warehouse = Warehouse(spark, tmp_path)
    warehouse.publish("more", append={"numbers": spark.range(2, 3)})
    assert collect_tuples(Warehouse(spark, tmp_path).read("numbers")) == [
        (0,),
        (1,),
        (2,),
    ]

    warehouse.publish(
        "fewer", replace={"numbers": warehouse.read("numbers").filter("id = 1")}
    )
    assert collect_tuples(Warehouse(spark, tmp_path).read("numbers")) == [(1,)]
    assert spark.read.parquet(f"{tmp_path}/numbers.parquet").count() == 2
    assert warehouse.read("wagons").schema == TABLES["wagons"]
    with pytest.raises(LookupError):
        warehouse.read("no_such_table")


def test_partition_overwrite_handles_special_characters_and_nulls(spark, tmp_path):
    partition_values = ["it's 100%", "a+b c", "x/y:[1]*", None]
    folder = tmp_path / "ware house"
    df = spark.createDataFrame(enumerate(partition_values), "id bigint, kind string")
    df.write.partitionBy("kind").parquet(f"{folder}/numbers.parquet")
    warehouse = Warehouse(spark, folder)
    for row_id in range(len(partition_values)):
        ((partition,),) = collect_tuples(
            warehouse.read_located("numbers").filter(f"id = {row_id}"), FOLDER_COLUMN
        )
        updated = warehouse.read("numbers", [partition]).selectExpr(
            "id + 10 AS id", "kind"
        )
        warehouse.commit("change", [warehouse.write("numbers", updated, [partition])])
    assert collect_tuples(warehouse.reopen().read("numbers")) == list(
        enumerate(partition_values, 10)
    )


def test_opening_warehouse_reads_only_latest_commit_marker(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, tmp_path)
    read_calls = []
    read_note = Folder.read_note
    monkeypatch.setattr(
        Folder, "read_note", lambda *args: read_calls.append(args) or read_note(*args)
    )
    for number in range(1, 20):
        warehouse.commit("count", number=number)
        assert (
            warehouse.reopen().facts == {"number": number} and len(read_calls) == number
        )


def test_writes_from_failed_commit_are_not_visible(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.publish("first", replace={"numbers": spark.range(1)})
    failing_df = spark.range(3).selectExpr("assert_true(id < 2) IS NULL AS ok")
    with pytest.raises(Exception, match="is not true"):
        warehouse.publish(
            "second", replace={"numbers": spark.range(5), "broken": failing_df}
        )
    assert collect_tuples(warehouse.reopen().read("numbers")) == [(0,)]


def test_concurrent_writer_commit_is_rejected(spark, tmp_path):
    first_writer = Warehouse(spark, tmp_path)
    second_writer = Warehouse(spark, tmp_path)
    first_writer.commit("first")
    with pytest.raises(FileExistsError):
        second_writer.commit("second")
