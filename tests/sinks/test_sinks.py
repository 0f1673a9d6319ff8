from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cabledger.operators.revenue import revenue_by_location_id
from cabledger.session import temporary_settings
from cabledger.sinks.database import SETTINGS_PREFIX, URL_SETTING, Database
from cabledger.sinks.folders import overwrite_folder, write_new_folder
from cabledger.sinks.versioned import VersionedTable
from tests.support.compare import to_multiset, get_file_mtimes
from tests.support.rows import make_trip, make_trips_df


@pytest.fixture
def report(spark):
    """Return a five-row revenue report that totals 50.5 and includes null keys and values."""
    trips = [
        make_trip(pulocationid=zone_id, total_amount=10.1)
        for zone_id in (1, 2, 3, None)
    ]
    trips.append(make_trip(None, total_amount=10.1, tip_amount=None))
    return revenue_by_location_id(make_trips_df(spark, trips))


def test_overwrite_replaces_all_partitions_even_in_dynamic_mode(spark, folder):
    with temporary_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        overwrite_folder(
            spark.range(4).selectExpr("id", "id % 2 AS odd"), folder, ["odd"]
        )
        stored_df = overwrite_folder(
            spark.range(1).selectExpr("id", "id % 2 AS odd"), folder, ["odd"]
        )
    assert stored_df.collect() == [(0, 0)]


def test_report_can_be_written_as_single_file(report, folder):
    stored_df = overwrite_folder(report.repartition(3), folder, single_file=True)
    assert len(get_file_mtimes(folder)) == 1
    assert (stored_df.dtypes, to_multiset(stored_df)) == (
        report.dtypes,
        to_multiset(report),
    )


def test_export_raises_if_folder_exists(spark, folder):
    write_new_folder(spark.range(2), f"{folder}/export")
    mtimes_before = get_file_mtimes(folder)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_new_folder(spark.range(5), f"{folder}/export")
    assert get_file_mtimes(folder) == mtimes_before


def test_apply_is_idempotent_and_earlier_versions_stay_readable(spark, folder):
    table = VersionedTable(spark, folder)
    table.replace("first", spark.range(2))
    applied = [table.apply("doubled", lambda df: df.union(df)) for _ in range(2)]

    assert applied == [True, False]
    assert table.changes() == ["first", "doubled"]
    assert (table.read().count(), table.read("first").count()) == (4, 2)


def test_table_stays_writable_and_idempotent_after_old_versions_expire(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    for row_count, change in enumerate(["first", "second", "third"]):
        table.replace(change, spark.range(row_count))
    for expired_dir in sorted(tmp_path.glob("table/v*"))[:2]:
        expired_dir.rename(tmp_path / expired_dir.name)

    assert not table.replace("first", spark.range(9))
    assert table.replace("fourth", spark.range(4))
    assert table.read().count() == 4


def test_failed_overwrite_preserves_existing_rows(spark, folder):
    overwrite_folder(spark.range(3), f"{folder}/rows")
    failing_df = spark.range(5).filter(F.raise_error("made-up failure").cast("boolean"))
    with pytest.raises(Exception, match="made-up failure"):
        overwrite_folder(failing_df, f"{folder}/rows")
    assert spark.read.parquet(f"{folder}/rows").count() == 3


def test_uncommitted_change_is_not_visible_and_can_be_retried(spark, folder):
    table = VersionedTable(spark, folder)
    table.replace("first", spark.range(2))
    table.replace("second", spark.range(9))
    next(Path(folder).glob("*-second/_CHANGES")).unlink()

    assert table.read().count() == 2
    assert table.replace("second", spark.range(3))
    assert table.read().count() == 3


def test_table_rejects_read_before_first_commit_and_path_like_change_names(
    spark, folder
):
    table = VersionedTable(spark, folder)
    with pytest.raises(FileNotFoundError):
        table.read()
    with pytest.raises(ValueError):
        table.replace("../elsewhere", spark.range(1))


def test_database_replace_and_append_preserve_values(spark, report):
    database = Database.configured_or_embedded(spark)
    for _ in range(2):
        database.replace("report", report)
    assert database.read("report").dtypes == report.dtypes
    assert to_multiset(database.read("report")) == to_multiset(report)

    database.append("report", report)
    assert database.read("report").filter("service_type = 'yellow'").count() == 10


def test_database_append_deduplicates_rows_from_retried_task(
    spark, report, monkeypatch
):
    database = Database.configured_or_embedded(spark)
    original_write = database._write
    pending_duplicates = [report.limit(2)]

    def write_with_duplicates(table, df, mode):
        original_write(table, df, mode)
        if mode == "append" and pending_duplicates:
            original_write(table, pending_duplicates.pop(), mode)

    monkeypatch.setattr(database, "_write", write_with_duplicates)
    database.append("report", report)
    assert not pending_duplicates
    assert to_multiset(database.read("report")) == to_multiset(report)


def test_failed_database_load_preserves_target_and_drops_staging_table(spark, report):
    database = Database.configured_or_embedded(spark)
    database.replace("report", report)
    with pytest.raises(Py4JJavaError, match="unknown_column"):
        database.replace("report", report.withColumn("unknown_column", F.lit(1)))

    assert to_multiset(database.read("report")) == to_multiset(report)
    user_tables_query = (
        "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') AS own_tables"
    )
    assert database.read(user_tables_query).collect() == [("REPORT",)]


def test_database_reads_url_and_properties_from_session_config(spark):
    # Dummy JDBC URL and user; no connection is opened.
    settings = {
        URL_SETTING: "jdbc:example://host/db",
        f"{SETTINGS_PREFIX}user": "loader",
    }
    with temporary_settings(spark, settings):
        database = Database.configured_or_embedded(spark)
    assert (database.url, database.properties["user"]) == (
        "jdbc:example://host/db",
        "loader",
    )
    with pytest.raises(RuntimeError, match=URL_SETTING):
        Database.configured(spark)
