"""Shared pytest fixtures."""

import os
from collections import UserDict
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from cabledger.session import open_session
from tests.support.odd_tables import write_edge_case_tables
from tests.support.rows import make_lookup_df, write_tables
from tests.support.sessions import get_local_spark_config


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    with open_session(
        "tests", get_local_spark_config(tmp_path_factory.mktemp("spark"))
    ) as session:
        yield session


class DataDirs(UserDict):
    """Data directories by name. ``TEST_DATA_DIR`` is required only by tests that use sample data."""

    def __missing__(self, name: str) -> str:
        sample_dir = {"small": "sf0.001", "medium": "sf0.01"}[name]
        if "TEST_DATA_DIR" not in os.environ:
            raise RuntimeError(
                f"set TEST_DATA_DIR to the folder that holds {sample_dir}"
            )
        return f"{os.environ['TEST_DATA_DIR']}/{sample_dir}"


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory: pytest.TempPathFactory) -> DataDirs:
    """Return paths to the sample (``small``, ``medium``), edge-case (``odd``) and ``empty`` data."""
    return DataDirs(
        odd=write_edge_case_tables(tmp_path_factory.mktemp("odd")),
        empty=write_tables(tmp_path_factory.mktemp("empty")),
    )


@pytest.fixture
def folder(tmp_path) -> str:
    """Return the path of an empty temporary directory."""
    return str(tmp_path)


@pytest.fixture(scope="session")
def lookup(spark: SparkSession) -> DataFrame:
    return make_lookup_df(spark)
