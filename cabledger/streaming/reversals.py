"""Match incoming reversals to recent charges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabledger.functions.clock import month_of, months_late
from cabledger.operators.layout import repeat_rows
from cabledger.operators.zones import ROUTE_COLUMNS
from cabledger.streaming.job import UpdateModeTable, event_day

TRIP_KEY = ("service_type", "vendorid", "pickup_datetime", *ROUTE_COLUMNS)
INPUT_COLUMNS = (*TRIP_KEY, "total_amount", "file_month")
# A charge can be reversed in its own file month or in the following two.
PERIOD_MONTHS = 3
# A file's records belong to periods that start up to two months before or after its file month.
STATE_RETENTION = "124 days"


class ReversalMatches(UpdateModeTable):
    """Reversals with the ``charge_file_month`` of the earliest matching recent charge, or null.

    A stream-stream join would pair every duplicate of a reversal with every duplicate of its charge.
    Instead, both are aggregated into one state row per trip, amount and period, so a result is
    written as soon as the reversal arrives and updated if the charge arrives later. Periods span
    three file months and are aligned to the trip's pickup month, so a charge filed on time needs
    only one. A period's state is evicted once its months have passed.
    """

    def __init__(self, stream: DataFrame, root: str) -> None:
        super().__init__(_match_reversals(stream), root, keys=INPUT_COLUMNS)

    def read(self) -> DataFrame:
        """Return one row per reversal, including duplicates."""
        return repeat_rows(super().read(), "copies")


def _match_reversals(stream: DataFrame) -> DataFrame:
    is_charge = F.col("total_amount") > 0
    lookahead_months = F.when(is_charge, PERIOD_MONTHS - 1).otherwise(0)
    periods = F.sequence(
        F.floor(F.col("delay") / PERIOD_MONTHS),
        F.floor((F.col("delay") + lookahead_months) / PERIOD_MONTHS),
    )
    period_offset = (F.col("period") * PERIOD_MONTHS).cast("int")
    file_month_offset = F.col("delay") - period_offset

    def aggregate_month(offset: int) -> Column:
        """Aggregate the match result for reversals filed ``offset`` months into the period."""
        is_eligible_charge = is_charge & file_month_offset.between(
            offset - PERIOD_MONTHS + 1, offset
        )
        return F.struct(
            F.add_months("period_month", offset).alias("file_month"),
            F.min(F.when(is_eligible_charge, F.col("file_month"))).alias(
                "charge_file_month"
            ),
            F.count_if(~is_charge & (file_month_offset == offset)).alias("copies"),
        )

    return (
        stream.filter("pickup_datetime IS NOT NULL AND total_amount != 0")
        .withColumn("delay", months_late())
        .withColumn("period", F.explode(periods))
        .withColumn(
            "period_month", F.add_months(month_of("pickup_datetime"), period_offset)
        )
        .withColumn("period_start", event_day(F.col("period_month")))
        .withWatermark("period_start", STATE_RETENTION)
        .withColumn("refund", -F.abs("total_amount"))
        .groupBy("period_start", "period_month", *TRIP_KEY, "refund")
        .agg(
            F.array([aggregate_month(offset) for offset in range(PERIOD_MONTHS)]).alias(
                "per_month"
            )
        )
        .select(*TRIP_KEY, F.col("refund").alias("total_amount"), F.inline("per_month"))
        .filter("copies > 0")
    )
