import pytest
from pyspark.sql.functions import (
    explode,
    input_file_name,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from pedalhouse import session
from pedalhouse.errors import TableLayoutError
from pedalhouse.plans.queries import commit_trip_writes
from pedalhouse.plans.trip_upkeep import totals_by_file
from pedalhouse.sinks import committed_trips
from pedalhouse.sinks.committed_trips import CommittedTrips
from pedalhouse.sinks.tables import Table
from pedalhouse.sinks.trip_table import TripTable
from pedalhouse.storage import exists
from tests.support.builders import at, frame, make_trip
from tests.support.comparing import collect_sorted_rows


@pytest.fixture
def table(spark, database) -> CommittedTrips:
    return CommittedTrips(spark, f"{database}.trips")


@pytest.fixture
def write_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of each `Table.append` call, in order."""
    original_append, plans = Table.append, []

    def explain_and_append(target, df, *, as_dealt=False):
        insert_df = target._arranged(df if as_dealt else target._balanced(df))
        statement = f"EXPLAIN INSERT INTO {target.name} SELECT * FROM {{new}}"
        plans.append(spark.sql(statement, new=insert_df).first()[0])
        assert "WriteFiles" in plans[-1]
        return original_append(target, df, as_dealt=as_dealt)

    monkeypatch.setattr(Table, "append", explain_and_append)
    return plans


def trips(spark, *bike_ids: int):
    """Build one trip per bike ID, with a January, February or null departure by ID modulo 3."""
    return frame(
        spark,
        [
            make_trip(("2024-01-01", "2024-02-01", None)[n % 3], bike=n)
            for n in bike_ids
        ],
    )


def collect_bike_ids(df) -> list[int]:
    return [bike for (bike,) in collect_sorted_rows(df, "bike")]


@pytest.mark.parametrize("after_commit", [False, True])
@pytest.mark.parametrize(
    ("write", "new"), [("append", [0, 1, 2, 3]), ("replace", [2, 3])]
)
def test_interrupted_write_is_atomic_and_completes_on_retry(
    spark, table, monkeypatch, write, new, after_commit
):
    original_define_view = committed_trips.define_view

    def interrupt_commit(*args):
        if after_commit:
            original_define_view(*args)
        raise InterruptedError("a stop made up for the test")

    table.append(trips(spark, 0, 1), "first")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(committed_trips, "define_view", interrupt_commit)
        getattr(table, write)(trips(spark, 2, 3), "second")
    assert collect_bike_ids(spark.newSession().table(table.name)) == (
        new if after_commit else [0, 1]
    )

    getattr(table, write)(trips(spark, 2, 3), "second")
    assert (
        collect_bike_ids(table.read())
        == collect_bike_ids(spark.table(f"{table.name}_writes"))
        == new
    )


def test_compaction_merges_small_files_once_and_preserves_load_history(spark, table):
    for load_name, bike_ids in {"a": (0, 1, 2), "b": (0, 2), "c": (3,)}.items():
        table.append(trips(spark, *bike_ids), load_name)
    original_rows = collect_sorted_rows(table.read())
    original_files = collect_sorted_rows(table.read().select("bike", input_file_name()))

    assert table.compact() == [0, 202401]
    assert collect_sorted_rows(table.files(), "month_key", "n_files") == [
        (0, 1),
        (202401, 1),
        (202402, 1),
    ]
    assert [bike for bike, file in original_files if exists(spark, file)] == [1]
    assert table.compact() == []
    table.append(trips(spark, 3), "c")
    assert collect_sorted_rows(table.read()) == original_rows


def test_compaction_splits_oversized_files(spark, table):
    large_df = trips(spark, 0).withColumn(
        "bike", explode(sequence(lit(1), lit(50_000)))
    )
    table.append(large_df.withColumn("bike", xxhash64("bike")), "large")
    table.compact(file_bytes=100_000)
    (file_stats,) = table.files().collect()
    assert (
        file_stats.largest <= 200_000
        and 2 < file_stats.n_files <= 1 + 2 * file_stats.bytes / 100_000
    )
    assert table.read().distinct().count() == table.read().count() == 50_000


def test_rejects_incompatible_tables_and_unsafe_load_names(spark, table):
    with pytest.raises(ValueError, match="name must match"):
        table.append(trips(spark, 0), "it's")
    TripTable(spark, table.name).append(trips(spark, 0))
    with pytest.raises(TableLayoutError):
        table.replace(trips(spark, 1), "first")
    assert collect_bike_ids(spark.table(table.name)) == [0]


def test_append_and_compaction_write_without_sorting(spark, table, write_plans):
    for load_name in ("a", "b"):
        table.append(trips(spark, 0, 1, 2), load_name)
    assert table.compact() == [0, 202401, 202402]
    assert ["Sort " in plan for plan in write_plans] == [False] * 3


def test_duplicates_are_counted_in_small_single_month_partitions(
    spark, table, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 50)
    table.append(trips(spark), "none")
    assert table.counted().isEmpty()
    table.append(trips(spark, *range(1500), 7, 7), "many")
    counts_df = table.counted()
    assert collect_sorted_rows(counts_df, "bike", "copies") == [
        (n, 3 if n == 7 else 1) for n in range(1500)
    ]
    partition_sizes_df = (
        counts_df.withColumn("task", spark_partition_id())
        .groupBy("task", "departure")
        .count()
    )
    partition_ids, _, sizes = zip(*collect_sorted_rows(partition_sizes_df), strict=True)
    assert len(set(partition_ids)) == len(partition_ids) and max(sizes) < 100


def test_stored_trips_are_appended_without_a_shuffle_and_rebuilt_with_one(
    spark, awkward_dir, write_plans
):
    commit_trip_writes(spark, awkward_dir)
    assert [plan.count(" Exchange ") for plan in write_plans] == [0, 0, 0, 1, 1]


def test_writes_all_rows_when_months_exceed_open_file_limit(spark, table):
    years = range(2000, 2000 + 2 * committed_trips.OPEN_FILES_PER_TASK)
    multi_month_df = frame(
        spark, [make_trip(f"{year}-01-01") for year in years] * 2
    ).coalesce(1)
    table.append(multi_month_df, "years", as_dealt=True)
    table.append(multi_month_df.limit(0), "none", as_dealt=True)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(multi_month_df)


def test_writes_return_written_row_count(spark, table):
    assert [table.append(trips(spark, 0, 1, 2), "first") for _ in range(2)] == [3, 0]
    assert table.replace(trips(spark, 0, 0), "second") == 2


def test_partition_sizing_scans_table_once(spark, awkward_dir, monkeypatch):
    dataframe_cls = type(spark.range(0))
    scanned_columns = []

    def record_scans(action):
        def wrapper(df):
            if df.inputFiles():
                scanned_columns.append(df.columns)
            return action(df)

        return wrapper

    for action_name in ("count", "collect"):
        monkeypatch.setattr(
            dataframe_cls,
            action_name,
            record_scans(getattr(dataframe_cls, action_name)),
        )
    commit_trip_writes(spark, awkward_dir)
    assert scanned_columns == [["month_key", "count"]]


@pytest.mark.parametrize("expected_rows", [None, 0, 5_000_000])
def test_totals_by_file_counts_duplicates_and_null_keys_for_any_row_estimate(
    spark, expected_rows
):
    rows = [
        *[make_trip("08:00", source_file="a", covered_distance_m=1.5)] * 2,
        make_trip("08:00", source_file="a"),
        make_trip("09:00", origin=None, source_file="a", covered_distance_m=4.0),
        *[make_trip(None, origin=None, bike=None, source_file="b")] * 2,
        make_trip("08:00", source_file=None),
    ]
    schema = frame(spark, []).schema.toNullable()
    assert set(
        collect_sorted_rows(totals_by_file(frame(spark, rows, schema), expected_rows))
    ) == {
        ("a", 4, 2, 7.0, at("09:00")),
        ("b", 2, 1, None, None),
        (None, 1, 1, None, at("08:00")),
    }
    assert totals_by_file(frame(spark, []), expected_rows).isEmpty()
