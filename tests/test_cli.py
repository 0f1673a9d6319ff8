import shlex
import subprocess
import sys

import pyarrow.parquet as pq
import pytest

from cabledger.catalog import discover_queries
from cabledger.cli import build_parser, main
from cabledger.feeds import GREEN
from cabledger.months import month_window
from tests.support.landing import overwrite_landed_file, create_landing_folder
from tests.support.rows import month, make_trip
from tests.support.sessions import get_local_spark_config


@pytest.fixture
def cabledger(spark, capsys):
    """Provide a function that runs a CLI command in the test session and returns its stdout."""

    def run_command(command_line: str) -> str:
        arguments = build_parser().parse_args(shlex.split(command_line))
        arguments.job(spark, arguments)
        return capsys.readouterr().out

    return run_command


def test_check_and_verify_fail_on_missing_corrupt_or_modified_files(
    spark, cabledger, folder
):
    landing = create_landing_folder(spark, f"{folder}/landing", [month("2021-01")])
    path_args = f"--landing {landing.root} --output {folder}/out"
    check_command = f"check --landing {landing.root} --year 2021 --month 1 --n-month"
    assert cabledger(f"{check_command} 1").count("loadable=True") == 2
    cabledger(f"backfill {path_args} --year 2021")

    # A deliberately corrupted passenger count.
    overwrite_landed_file(
        landing, GREEN, month("2021-01"), [make_trip(passenger_count="1.0")]
    )
    with pytest.raises(
        SystemExit, match="yellow_tripdata_2020-12.*green_tripdata_2021-01"
    ):
        cabledger(f"{check_command} 2")
    with pytest.raises(SystemExit, match="stale: green 2021-01$"):
        cabledger(f"verify {path_args}")
    assert "converted anew: green 2021-01" in cabledger(f"verify {path_args} --repair")
    assert "matches" in cabledger(f"verify {path_args}")


def test_ingest_processes_only_new_files(spark, cabledger, folder):
    for n_month in (1, 2):
        landing = create_landing_folder(
            spark, f"{folder}/landing", month_window(n_month, 2021, 1)
        )
        stdout = cabledger(f"ingest --landing {landing.root} --output {folder}/out")
        assert stdout.count(f"holds {3 * n_month} rows") == 2


def test_query_runs_in_subprocess_and_saves_result(data_dirs, tmp_path):
    conf_args = [
        f"--conf={key}={value}"
        for key, value in get_local_spark_config(tmp_path).items()
    ]
    command = [
        "query",
        "trips_by_service",
        "--data",
        data_dirs["odd"],
        "--save",
        tmp_path / "out",
    ]
    subprocess.run(
        [sys.executable, "-m", "cabledger", *command, *conf_args],
        check=True,
        timeout=300,
    )
    saved_table = pq.read_table(tmp_path / "out")
    assert sorted(saved_table["service_type"].to_pylist()) == ["green", "yellow"]


def test_list_describes_every_query(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()
    assert all(description.endswith(".") for description in descriptions.values())


@pytest.mark.parametrize(
    "arguments", ["query unknown --data d", "compact --output o --conf key"]
)
def test_invalid_arguments_are_rejected_before_spark_starts(arguments):
    with pytest.raises(SystemExit):
        main(arguments.split())
