"""Spark session management, settings, and concurrent job execution within a session."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from operator import call
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# None of these settings affects results. Master, memory and parallelism are left to spark-submit,
# and the UI is disabled so jobs open no web port by default. Iterative and streaming jobs reuse
# more stages than fit in Spark's default codegen cache of 100 entries.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


@contextmanager
def open_session(
    app_name: str = "cabledger", settings: Mapping[str, str] | None = None
) -> Iterator[SparkSession]:
    """Yield a Spark session and stop it when the block exits, even on error."""
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    with SparkSession.builder.appName(app_name).config(
        map=merged_settings
    ).getOrCreate() as spark:
        yield spark


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override a session's SQL settings for the duration of the block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Copy the SQL settings to a new session on the same cluster, then apply ``settings``."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # A builder can leave cluster-level settings in a session; these cannot be set at runtime.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` concurrently on a few independent items, so none waits on another's stragglers."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run a few independent jobs concurrently; see :func:`map_concurrently`."""
    return map_concurrently(spark, call, jobs)
