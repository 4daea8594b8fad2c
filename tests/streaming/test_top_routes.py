import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id

from pedalhouse import schemas, session
from pedalhouse.streaming import live_counts, queries, sql
from tests.support.builders import make_arrow_table, make_trip_load
from tests.support.comparing import assert_matches_sql, collect_sorted_rows


def test_large_batch_is_aggregated_and_ranked_in_small_partitions(
    spark, tmp_path, monkeypatch
):
    original_top_ranked = live_counts.top_ranked
    partition_sizes = []

    def record_sizes_and_rank(df, *args):
        partition_sizes_df = (
            df.withColumn("task", spark_partition_id()).groupBy("task").count()
        )
        partition_sizes.extend(
            size for _, size in collect_sorted_rows(partition_sizes_df)
        )
        return original_top_ranked(df, *args)

    monkeypatch.setattr(live_counts, "top_ranked", record_sizes_and_rank)
    monkeypatch.setattr(session, "ROWS_PER_TASK", 200)
    origins = [*range(600), 1, 2, 2, 3, 3, 3]
    trip_loads = [
        make_trip_load(entry_id, "12:00", origin=str(origin))
        for entry_id, origin in enumerate(origins)
    ]
    pq.write_table(
        make_arrow_table(trip_loads, schemas.TRIP_LOADS),
        tmp_path / "trip_loads.parquet",
    )
    top_routes_df = queries.stream_top_routes(spark, str(tmp_path))
    assert_matches_sql(top_routes_df, sql.STREAM_TOP_ROUTES, str(tmp_path))
    assert max(partition_sizes) <= 200
