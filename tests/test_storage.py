from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pedalhouse import storage
from pedalhouse.errors import SharedFolderError
from tests.support.comparing import collect_sorted_rows


def test_materialize_writes_to_shared_folder_and_truncates_lineage(spark):
    materialized_df, metrics = storage.materialize_and_measure(
        spark.range(5), "numbers", total=F.sum("id")
    )
    root = storage.qualify_path(spark, spark.conf.get("spark.checkpoint.dir"))
    assert metrics == {"total": 10}
    assert materialized_df.inputFiles()
    assert all(
        storage.qualify_path(spark, file).startswith(root)
        for file in materialized_df.inputFiles()
    )


def test_partitions_are_ordered_and_contain_each_row_once(spark):
    partitions = storage.materialize_partitions(
        spark.range(5), -col("id") % 3, "numbers"
    )
    actual = [
        (key, collect_sorted_rows(partition_df))
        for key, partition_df in partitions.items()
    ]
    assert actual == [(-2, [(2,)]), (-1, [(1,), (4,)]), (0, [(0,), (3,)])]


def test_scratch_scope_removes_only_scratch_folders_created_within_it(spark):
    existing_dir = storage.create_scratch_folder(spark, "before")
    with pytest.raises(KeyError), storage.scratch_scope(spark):
        scratch_dir = storage.create_scratch_folder(spark, "a")
        output_dir = storage.create_unique_folder(spark, "b")
        raise KeyError
    assert not storage.exists(spark, scratch_dir)
    assert storage.exists(spark, existing_dir) and storage.exists(spark, output_dir)


def test_release_deletes_only_materialized_data(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    released_df = storage.materialize(source_df, "a")
    retained_df = storage.materialize(source_df, "b")
    files = released_df.inputFiles()
    storage.release(source_df, released_df, released_df)
    assert not any(storage.exists(spark, file) for file in files)
    assert source_df.count() == retained_df.count() == 3


def make_session_without_checkpoint_dir(master: str, warehouse: str) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": warehouse}
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    with pytest.raises(SharedFolderError):
        storage.get_shared_root(
            make_session_without_checkpoint_dir(master, "file:/warehouse")
        )


@pytest.mark.parametrize(
    ("master", "warehouse"), [("yarn", "hdfs:/w"), ("local[2]", "file:/w")]
)
def test_shared_root_falls_back_to_warehouse_without_checkpoint_dir(master, warehouse):
    root = storage.get_shared_root(
        make_session_without_checkpoint_dir(master, warehouse)
    )
    assert root.startswith(f"{warehouse}/")
