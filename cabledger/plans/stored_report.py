"""A revenue report that is updated incrementally, without rereading earlier trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabledger.operators.joins import join_null_safe
from cabledger.operators.revenue import (
    REPORT_KEYS,
    merge_totals,
    moved_figures,
    aggregate_zone_name_totals,
    negate_totals,
    build_revenue_report,
)
from cabledger.sinks.versioned import VersionedTable


class StoredReport:
    """The revenue report by zone name, stored as totals that each delivery adjusts.

    Updates are idempotent: every change has an id, and each id is applied only once.
    """

    def __init__(self, spark: SparkSession, root: str, lookup: DataFrame) -> None:
        self._table = VersionedTable(spark, root)
        self._lookup = lookup

    def read(self) -> DataFrame:
        """Return the current report."""
        return build_revenue_report(self._table.read())

    def merge(self, delivery_id: str, trips: DataFrame) -> bool:
        """Merge a delivery's trips, including late-arriving ones. Return False if already merged."""
        return self._add(delivery_id, aggregate_zone_name_totals(trips, self._lookup))

    def restate(
        self, change_id: str, old_trips: DataFrame, new_trips: DataFrame
    ) -> bool:
        """Replace previously merged trips with new ones, deleting groups that become empty."""
        retractions = negate_totals(aggregate_zone_name_totals(old_trips, self._lookup))
        return self._add(
            change_id, retractions, aggregate_zone_name_totals(new_trips, self._lookup)
        )

    def read_with_actions(self, since: str) -> DataFrame:
        """Return the report with ``merge_action``, showing how each row changed after ``since``."""
        baseline = self._table.read(since).selectExpr(
            *REPORT_KEYS, "trips AS trips_before"
        )
        action = (
            F.when(F.isnull("trips_before"), "inserted")
            .when(F.col("trips") == F.col("trips_before"), "untouched")
            .otherwise("updated")
        )
        totals = join_null_safe(self._table.read(), baseline, REPORT_KEYS, "left")
        return build_revenue_report(
            totals.withColumn("merge_action", action), "merge_action"
        )

    def moved_figures(self, since: str) -> DataFrame:
        """Return groups whose trip count or total differs from the version as of change ``since``."""
        return moved_figures(self._table.read(since), self._table.read())

    def _add(self, change_id: str, *deltas: DataFrame) -> bool:
        def apply_deltas(current: DataFrame | None) -> DataFrame:
            return (
                merge_totals(*deltas)
                if current is None
                else merge_totals(current, *deltas)
            )

        return self._table.apply(change_id, apply_deltas)
