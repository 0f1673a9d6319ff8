from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cabledger.session import clone_session, map_concurrently, temporary_settings
from cabledger.storage import (
    CHECKPOINT_DIR_SETTING,
    IterationTables,
    Storage,
    materialize,
    get_shared_root,
    staging_folder,
)
from tests.support.compare import get_physical_plan


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5), "numbers")
    assert all(
        spark.conf.get(CHECKPOINT_DIR_SETTING) in path
        for path in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 5


def test_unreferenced_iteration_tables_are_deleted(spark):
    shared_root = Path(get_shared_root(spark))
    iteration_tables = IterationTables(spark, "counting")
    first_df = iteration_tables.store(spark.range(100))
    second_df, metrics = iteration_tables.store_and_measure(
        first_df.filter("id < 9"), total=F.sum("id")
    )
    assert len(list(shared_root.glob("*/counting-*"))) == 2

    distinct_df = second_df.distinct()
    iteration_tables.keep_only(distinct_df)
    assert len(list(shared_root.glob("*/counting-*"))) == 1
    assert (distinct_df.count(), metrics) == (9, {"total": 36})
    assert "Exchange" in get_physical_plan(distinct_df)


def test_get_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=cluster_context)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_shared_root(session)


def test_move_does_not_overwrite_existing_target(spark, tmp_path):
    (tmp_path / "source").write_text("new")
    (tmp_path / "target").write_text("old")
    with pytest.raises(FileExistsError):
        Storage(spark).move(str(tmp_path / "source"), str(tmp_path / "target"))
    assert (tmp_path / "target").read_text() == "old"


def test_staging_folder_is_retained_only_on_failure(spark, folder):
    with staging_folder(spark, folder) as succeeded_dir:
        Storage(spark).touch(f"{succeeded_dir}/part")
    with pytest.raises(ZeroDivisionError), staging_folder(spark, folder) as failed_dir:
        raise ZeroDivisionError

    assert [str(path) for path in Path(folder).iterdir()] == [failed_dir]


def test_temporary_settings_are_reverted_after_error(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.cabledger.example": "on"}
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    with pytest.raises(ZeroDivisionError), temporary_settings(spark, overrides):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise ZeroDivisionError
    assert {key: spark.conf.get(key, None) for key in overrides} == original_conf


def test_cloned_session_inherits_modifiable_settings(spark):
    spark = SparkSession.builder.config("spark.executor.memory", "1g").getOrCreate()
    with temporary_settings(spark, {"spark.cabledger.first": "1"}):
        clone = clone_session(spark, {"spark.cabledger.second": "2"})
    assert [
        clone.conf.get(f"spark.cabledger.{key}") for key in ("first", "second")
    ] == ["1", "2"]
    assert spark.conf.get("spark.cabledger.second", None) is None


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda divisor: 1 / divisor, [1, 0])
