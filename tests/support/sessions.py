"""Local Spark session config for tests, and a helper for running small jobs concurrently."""

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 5


def get_local_spark_config(scratch_dir: Path) -> dict[str, str]:
    """Return a local Spark config that keeps all session output under ``scratch_dir``."""
    # Tests run many short jobs, which are faster with the C1 JIT compiler than the optimising C2.
    jit_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    return {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"{jit_options} -Dderby.system.home={scratch_dir}",
        "spark.checkpoint.dir": str(scratch_dir / "shared"),
        "spark.default.parallelism": "4",
        "spark.log.level": "ERROR",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }


def submit_jobs(
    spark: SparkSession,
    job: Callable[..., object],
    cases: Iterable[tuple[Hashable, ...]],
) -> dict[tuple, Future]:
    """Run ``job(session, *case)`` in a new session per case and return the futures keyed by case.

    Stage scheduling dominates small Spark jobs, so running them concurrently improves CPU usage.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        return {case: pool.submit(job, spark.newSession(), *case) for case in cases}
