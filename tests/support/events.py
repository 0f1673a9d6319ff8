"""Capture query plans and task metrics for a block of code from the Spark event log."""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    """Physical plans, including adaptive (AQE) updates, and the metrics of each finished task."""

    plans: list[dict] = field(default_factory=list)
    tasks: list[dict] = field(default_factory=list)

    def nodes(self, name: str) -> list[dict]:
        """Return the nodes with the given operator name across all plans."""
        return [
            node
            for plan in self.plans
            for node in _walk(plan)
            if node["nodeName"] == name
        ]

    def broadcast_unmeasured(self, column: str) -> bool:
        """Check if rows exploded into ``column`` were broadcast without shuffle size statistics."""
        return any(
            node["nodeName"] == "Generate" and f"[{column}#" in node["simpleString"]
            for broadcast in self.nodes("BroadcastExchange")
            for node in _walk(broadcast, until="Exchange")
        )

    def broadcast_columns(self) -> set[str]:
        """Return the names of all columns used to compute a broadcast table."""
        return {
            name
            for broadcast in self.nodes("BroadcastExchange")
            for node in _walk(broadcast)
            for name in re.findall(r"(\w+)#\d", node["simpleString"])
        }

    def rows_read(self) -> int:
        """Return the total number of rows read from files across all tasks."""
        return sum(task["Input Metrics"]["Records Read"] for task in self.tasks)

    def rows_shuffled(self) -> int:
        """Return the total number of shuffle records written across all tasks."""
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in self.tasks
        )

    def most_shuffled_rows(self) -> int:
        """Return the maximum number of shuffle records read by a single task."""
        return max(
            task["Shuffle Read Metrics"]["Total Records Read"] for task in self.tasks
        )


@contextmanager
def recorded_work(spark: SparkSession, scratch: Path) -> Iterator[ExecutionMetrics]:
    """Log Spark events to a new directory under ``scratch``; metrics are populated on exit."""
    log_dir = scratch / "events"
    metrics = ExecutionMetrics()
    log_dir.mkdir()
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = sc.getConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(key, "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "work", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (log_dir / "work").read_text().splitlines()):
        if "sparkPlanInfo" in event:
            metrics.plans.append(event["sparkPlanInfo"])
        if "Task Metrics" in event:
            metrics.tasks.append(event["Task Metrics"])


def _walk(node: dict, until: str | None = None) -> Iterator[dict]:
    yield node
    if node["nodeName"] != until:
        for child in node["children"]:
            yield from _walk(child, until)
