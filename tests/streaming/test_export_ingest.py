from pedalhouse.sinks.tables import Table
from pedalhouse.streaming import live_loads, running
from tests.support.builders import write_files
from tests.support.comparing import collect_sorted_rows


def test_small_exports_are_grouped_into_fewer_tasks(spark, tmp_path, database):
    # The exports are synthetic test data.
    csv_template = (
        "Departure,Bike,Departure station,Return station\n1/1/24 8:00,{},Alder,Birch"
    )
    bike_ids = range(20 * spark.sparkContext.defaultParallelism)
    input_dir = write_files(
        tmp_path / "inbox",
        {f"{bike}.csv": csv_template.format(bike) for bike in bike_ids},
    )
    table = Table(spark, f"{database}.trips")
    original_conf = spark.conf.getAll

    writer = live_loads.build_export_ingest_writer(
        spark, input_dir, table.name
    ).trigger(availableNow=True)
    query = running.start(spark, writer, str(tmp_path / "checkpoint"))
    query.awaitTermination()

    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < len(bike_ids) / 2
    assert collect_sorted_rows(table.read(), "bike") == [(bike,) for bike in bike_ids]
    assert spark.conf.getAll == spark.active().conf.getAll == original_conf
