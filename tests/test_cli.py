import pytest

from pedalhouse.cli import main, discover_queries
from tests.support.builders import at, write_files
from tests.support.comparing import collect_sorted_rows


@pytest.fixture
def run(spark, database):
    return lambda *args: main(["--database", database, *map(str, args)], spark)


def test_load_applies_custom_parsing_rules_and_commits_once(
    spark, run, database, tmp_path
):
    export_csv = "Departure,Departure station, RETURN STN ,Weather\r31/12/2023 8:00,Alder,Birch,wet\r"
    options = [
        "--header",
        " Return stn=return_station",
        "--time-layout",
        "d/M/yyyy H:mm",
    ]
    options += ["--commit-as", "december", "--report-table", f"{database}.report"]
    for _ in range(2):
        assert (
            run("load-trips", write_files(tmp_path, {"a.csv": export_csv}), *options)
            == 0
        )
    assert run("compact-trips") == 0
    stored_rows = collect_sorted_rows(
        spark.table(f"{database}.raw_bike_trips"), "departure", "return_station"
    )
    assert stored_rows == [(at("2023-12-31 08:00"), "Birch")]
    assert (
        collect_sorted_rows(spark.table(f"{database}.report"), "dropped")
        == [(["weather"],)] * 2
    )


@pytest.mark.parametrize(
    ("command", "message"), [("load-trips", "No csv"), ("load-stations", "No response")]
)
def test_failed_job_prints_error_and_exits_with_code_1(
    run, tmp_path, capsys, command, message
):
    assert run(command, tmp_path) == 1
    assert f"error: {message}" in capsys.readouterr().err


def test_queries_can_be_listed_and_run(run, awkward_dir, capsys):
    assert run("queries") == 0
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())
    assert run("query", "staging_rejects", awkward_dir) == 0
    assert "no_departure" in capsys.readouterr().out
