import pytest
from pyspark import TaskContext
from pyspark.sql.functions import expr, lit, raise_error

from pedalhouse.errors import StagingError, TableLayoutError
from pedalhouse.session import setting
from pedalhouse.sinks.staging import Staging
from pedalhouse.sinks.tables import Table
from pedalhouse.sinks.trip_table import TripTable
from tests.support.builders import frame, make_trip, write_files
from tests.support.comparing import collect_sorted_rows


def numbers(spark, *range_args: int):
    return spark.range(*range_args).withColumn("part", expr("id div 10"))


@pytest.fixture
def table(spark, database) -> Table:
    return Table(spark, f"{database}.numbers", ("part",))


def test_append_evolves_schema_without_rewriting_files(spark, table):
    assert table.append(numbers(spark, 2)) == 2
    original_files = set(table.read().inputFiles())
    assert table.append(numbers(spark, 2, 3).withColumn("note", lit("new"))) == 1
    assert original_files < set(table.read().inputFiles())
    assert collect_sorted_rows(table.read(), "id", "note") == [
        (0, None),
        (1, None),
        (2, "new"),
    ]


def test_task_retry_does_not_duplicate_rows_or_inflate_row_count(spark, database):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a failure made up for the test")

    table = Table(spark, f"{database}.numbers")
    df = spark.range(0, 30_000, numPartitions=2).mapInArrow(
        fail_first_attempt, "id long"
    )
    assert table.append(df) == table.read().count() == 30_000


@pytest.mark.parametrize(
    "write", [Table.append, Table.replace, Table.replace_partitions]
)
def test_large_partition_is_written_by_multiple_tasks(spark, table, write):
    df = spark.range(0, 200_000, numPartitions=8).withColumn("part", lit(1))
    with setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k"):
        write(table, df)
    assert len(table.read().inputFiles()) == 8
    assert table.read().count() == 200_000


def test_delete_can_empty_a_partition(spark, table):
    table.append(numbers(spark, 30))
    table.delete(numbers(spark, 15), ["id"], [0, 1])
    assert collect_sorted_rows(table.read(), "id") == [
        (row_id,) for row_id in range(15, 30)
    ]


def test_replace_drops_old_partitions_and_sorts_rows(spark, table):
    table.append(numbers(spark, 30))
    assert table.replace(numbers(spark, 9, -1, -1), sort_by=["id"]) == 10
    assert [row.id for row in table.read().collect()] == list(range(10))


def test_failed_replace_preserves_table(spark, table):
    table.append(numbers(spark, 30))
    with pytest.raises(Exception, match="stop"):
        table.replace(numbers(spark, 3).filter(raise_error("stop").isNull()))
    assert table.read().count() == 30


def test_interrupted_table_swap_completes_on_next_use(spark, table, monkeypatch):
    table.append(numbers(spark, 30))
    with monkeypatch.context() as patch:
        patch.setattr(Table, "_finish_swap", lambda table: False)
        table.replace(numbers(spark, 15))
    assert not spark.catalog.tableExists(table.name)
    table.append(numbers(spark, 15, 20))
    assert collect_sorted_rows(table.read(), "id") == [
        (row_id,) for row_id in range(20)
    ]


def test_replace_partitions_rejects_table_without_dynamic_overwrite(spark, table):
    numbers(spark, 30).write.partitionBy("part").saveAsTable(table.name)
    with pytest.raises(TableLayoutError):
        table.replace_partitions(numbers(spark, 1))
    assert table.read().count() == 30


def test_append_rejects_mismatched_partition_columns(spark, table):
    Table(spark, table.name).append(spark.range(3))
    with pytest.raises(TableLayoutError, match="not partitioned by part"):
        table.append(numbers(spark, 1))


@pytest.mark.parametrize("layout", ["month", "file"])
def test_trips_and_files_can_be_replaced_in_either_layout(spark, database, layout):
    def make_trips_df(*rows: tuple):
        return frame(
            spark,
            [make_trip(f"2024-{month}-01", source_file=name) for month, name in rows],
        )

    table = TripTable(spark, f"{database}.trips", layout)
    table.append(make_trips_df(("01", "a/b"), ("02", "a/b"), ("03", "A/b"), ("04", "")))
    table.replace_files(make_trips_df(("05", "a/b")))
    TripTable(spark, table.name).replace_trips(
        make_trips_df(("04", "fix")), months=[202404]
    )
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        make_trips_df(("03", "A/b"), ("04", "fix"), ("05", "a/b"))
    )


def test_staging_overwrite_preserves_sibling_files(spark, tmp_path):
    staging = Staging(spark, write_files(tmp_path, {"keep.txt": "mine"}), "numbers")
    with pytest.raises(StagingError, match="missing"):
        staging.read()

    staging.write(spark.range(5))
    staging.write(spark.range(2))
    assert staging.read().count() == 2
    assert (tmp_path / "keep.txt").read_text() == "mine"

    (tmp_path / "staged_numbers" / "_SUCCESS").unlink()
    with pytest.raises(StagingError, match="unfinished"):
        staging.read()
