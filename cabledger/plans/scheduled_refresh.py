"""Refresh a persistent warehouse table with successive monthly runs and log their outcomes."""

import json
import logging
from collections.abc import Callable, Iterable
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabledger.feeds import to_ddl
from cabledger.months import month_window
from cabledger.outputs import OutputPaths
from cabledger.plans.monthly_run import build_layers
from cabledger.sinks.warehouse import PublishedReport
from cabledger.sources.landing import LandingFolder
from cabledger.storage import Storage

log = logging.getLogger(__name__)

PUBLISHED = "published"
MISSING_FILE = "missing_file"
INTERRUPTED = "interrupted"
OUTCOME_SCHEMA = {
    "anchor_month": "date",
    "status": "string",
    "live_month": "date",
    "live_rows": "bigint",
    "live_total": "double",
}


def refresh_warehouse(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    location: str,
    n_month: int,
    anchor_months: Iterable[date],
    open_warehouse: Callable[[SparkSession, str], PublishedReport] = PublishedReport,
) -> dict[date, str]:
    """For each anchor month in turn, publish the report for the ``n_month`` months ending with it.

    Returns the status of each run. A run that fails or is missing a file leaves the last published
    report in place and does not block the next run. Runs share state only through storage.
    """
    landing = LandingFolder(spark, landing_dir)
    outputs = OutputPaths(output_dir)
    storage = Storage(spark)

    def write_log_entry(run_id: int, step: int, anchor: date, status: str) -> None:
        outcome = zip(
            OUTCOME_SCHEMA,
            (anchor, status, *open_warehouse(spark, location).live_figures()),
        )
        entry = json.dumps({"run": run_id, "step": step, **dict(outcome)}, default=str)
        storage.write_text(f"{outputs.run_log}/{run_id:09d}-{step}.json", entry)

    def try_publish(anchor: date) -> str:
        months = month_window(n_month, anchor.year, anchor.month)
        if landing.absent_files(months):
            return MISSING_FILE
        try:
            build_layers(landing, outputs, months)
            open_warehouse(spark, location).publish(anchor, outputs.revenue_zones)
        except (OSError, RuntimeError, PySparkException, Py4JJavaError):
            log.exception("the run for %s stopped", anchor)
            return INTERRUPTED
        return PUBLISHED

    statuses = {}
    for anchor in anchor_months:
        run_id = storage.count(f"{outputs.run_log}/*-0.json")
        # Log the run as interrupted up front so that a killed process still leaves an entry.
        write_log_entry(run_id, 0, anchor, INTERRUPTED)
        statuses[anchor] = try_publish(anchor)
        write_log_entry(run_id, 1, anchor, statuses[anchor])
    return statuses


def read_run_log(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each ``run``, numbered from 0, with its final status and the resulting warehouse state."""
    schema = to_ddl({"run": "int", "step": "int", **OUTCOME_SCHEMA})
    entries = spark.read.schema(schema).json(OutputPaths(output_dir).run_log)
    latest_entries = entries.groupBy("run").agg(
        F.max_by(F.struct(*OUTCOME_SCHEMA), "step").alias("last")
    )
    return latest_entries.select("run", "last.*")
