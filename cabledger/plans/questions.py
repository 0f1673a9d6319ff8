"""Ad hoc SQL queries over the tables written by the batch jobs."""

from pyspark.sql import DataFrame, SparkSession

from cabledger.operators.explore import ask
from cabledger.outputs import OutputPaths
from cabledger.sources.archive import RawArchive
from cabledger.storage import Storage

CROSS_BOROUGH_REVENUE_SQL = """
    WITH journeys AS (
        SELECT pickup_zone, service_type AS service,
               CAST(trunc(date(pickup_datetime), 'month') AS timestamp_ntz) AS month,
               count(*) AS trips,
               count_if(dropoff_borough IS DISTINCT FROM pickup_borough) AS leaving_trips,
               sum(rint(total_amount * 100))
                   FILTER (WHERE dropoff_borough IS DISTINCT FROM pickup_borough) / 100 AS leaving
        FROM fact_trip
        GROUP BY ALL
    ),
    names AS (
        SELECT zone, count(*) AS zone_ids FROM zone_lookup GROUP BY zone
    )
    SELECT revenue_zone, revenue_month, service_type, zone_ids, trips, leaving_trips,
           revenue_monthly_total_amount AS reported_total,
           leaving AS leaving_total,
           CASE WHEN reported_total > 0 THEN zeroifnull(leaving) / reported_total END
               AS leaving_share
    FROM revenue_zones
    JOIN journeys
      ON pickup_zone <=> revenue_zone AND month <=> revenue_month AND service = service_type
    JOIN names ON zone <=> revenue_zone
"""


def query_warehouse(spark: SparkSession, output_dir: str, sql: str) -> DataFrame:
    """Register existing outputs as temp views and run ``sql`` against them and ``trips_data``."""
    outputs = OutputPaths(output_dir)
    for view, folder in outputs.views.items():
        if Storage(spark).exists(folder):
            spark.read.parquet(folder).createOrReplaceTempView(view)
    return ask(RawArchive(spark, outputs.archive).trips(), sql)
