"""Unsupervised anomaly scoring and ranking of trips against their peer groups.

Each signal is a robust z-score of one log-scaled trip value within a peer group. Using the median
and IQR keeps outliers from skewing the baselines they are scored against.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cabledger.functions.clock import MINUTE, trip_seconds
from cabledger.functions.hashing import fingerprint
from cabledger.operators.joins import broadcast_if_small, materialize_lookup
from cabledger.operators.order_statistics import (
    quantile_position,
    order_statistics,
    value_counts,
)
from cabledger.operators.zones import ROUTE_COLUMNS
from cabledger.storage import materialize

SIGNALS = ("distance_for_route", "duration_for_distance", "fare_for_distance")
# Values are binned in 2% steps, which limits a peer group to a few hundred distinct values.
STEPS_PER_LOG_UNIT = 50
MIN_SPREAD_STEPS = 5
MIN_PEERS = 8
IQR_PER_STANDARD_DEVIATION = 1.349
# Scores are ranked within 0.1% bands, giving at most about ten thousand bands.
BANDS_PER_LOG_UNIT = 1000


def fit_baselines(trips: DataFrame) -> DataFrame:
    """Compute each signal's median (``usual``) and ``spread`` per peer group with enough trips.

    Rows with null ``peers`` hold the global baseline, the fallback for trips with too few peers.
    """
    signal_structs = F.array(
        [
            F.struct(
                F.lit(name).alias("signal"),
                peer_key.alias("peers"),
                value.alias("reading"),
            )
            for name, (peer_key, value) in _build_signals().items()
        ]
    )
    group_cols = ["signal", "peers"]
    signal_values = trips.select(F.inline(signal_structs)).filter("reading IS NOT NULL")
    group_counts = materialize(
        value_counts(signal_values, group_cols, F.rint("reading")), "signal-counts"
    )
    global_counts = group_counts.groupBy("signal", "value").agg(
        F.sum("frequency").alias("frequency")
    )
    quartiles = {
        f"q{quartile}": quantile_position(quartile, 4) for quartile in (1, 2, 3)
    }
    spread = F.greatest(
        F.expr("q3 - q1") / IQR_PER_STANDARD_DEVIATION, F.lit(MIN_SPREAD_STEPS)
    )
    return (
        order_statistics(
            group_counts.unionByName(global_counts, allowMissingColumns=True),
            group_cols,
            quartiles,
        )
        .filter(F.isnull("peers") | (F.col("n") >= MIN_PEERS))
        .select(*group_cols, F.col("q2").alias("usual"), spread.alias("spread"))
    )


def with_anomaly_scores(trips: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add each signal's robust z-score, the combined ``anomaly_score``, and the ``main_signal``.

    ``baselines`` is the materialized output of :func:`fit_baselines`. A signal that cannot be
    computed due to null inputs is null and does not contribute to the score. A negative fare is a
    reversal, not an error: it is scored by absolute value and flagged as ``is_reversal``.
    """
    global_baselines = {
        row.signal: row for row in baselines.filter("peers IS NULL").collect()
    }
    scored = trips
    for name, (peer_key, value) in _build_signals().items():
        signal_baselines = broadcast_if_small(
            baselines.filter(F.col("signal") == name).drop("signal")
        )
        median, spread = (
            F.coalesce(
                stat,
                F.lit(
                    global_baselines[name][stat] if name in global_baselines else None
                ),
            )
            for stat in ("usual", "spread")
        )
        scored = (
            scored.withColumn("peers", peer_key)
            .join(signal_baselines, "peers", "left")
            .withColumn(name, (value - median) / spread)
            .drop("peers", "usual", "spread")
        )
    l2_norm = F.sqrt(sum(F.pow(F.zeroifnull(name), 2) for name in SIGNALS))
    max_deviation = F.greatest(*(F.abs(name) for name in SIGNALS))
    main_signal_candidates = (
        F.when(F.abs(name) == max_deviation, name) for name in SIGNALS
    )
    return scored.withColumns(
        {
            "anomaly_score": l2_norm,
            "main_signal": F.coalesce(*main_signal_candidates),
            "is_reversal": (F.col("fare_amount") < 0).eqNullSafe(True),
        }
    )


def with_anomaly_rank(scored: DataFrame) -> DataFrame:
    """Add ``anomaly_rank``, 1 plus the number of trips with a higher score.

    Trips are counted per distinct score. Each score is then ranked within its band and offset by
    the trip count of all higher bands, so no task sorts more than one band.
    """
    scored = materialize(scored, "anomaly-scores")
    band = F.floor(F.log1p("anomaly_score") * BANDS_PER_LOG_UNIT).alias("band")

    def count_preceding(window: WindowSpec) -> Column:
        return F.sum("count").over(window) - F.col("count")

    bands = scored.groupBy(band).count()
    bands = bands.select(
        "band", count_preceding(Window.orderBy(F.desc("band"))).alias("in_higher_bands")
    )
    offset_in_band = count_preceding(
        Window.partitionBy("band").orderBy(F.desc("anomaly_score"))
    )
    ranks = (
        scored.groupBy("anomaly_score", band)
        .count()
        .join(materialize_lookup(bands, "score-bands"), "band")
        .select(
            "anomaly_score",
            (1 + F.col("in_higher_bands") + offset_in_band).alias("anomaly_rank"),
        )
    )
    return scored.join(ranks, "anomaly_score", "left")


def _build_signals() -> dict[str, tuple[Column, Column]]:
    """Map each signal name to its peer group key and the value compared within that group."""
    log_distance = _to_log_scale(F.col("trip_distance"))
    distance_band = F.floor(log_distance / 10)
    tariff_key = fingerprint(["service_type", "ratecodeid"])
    definitions = (
        (fingerprint(ROUTE_COLUMNS), log_distance),
        (F.xxhash64(distance_band), _to_log_scale(trip_seconds() / MINUTE)),
        (F.xxhash64(tariff_key, distance_band), _to_log_scale(F.abs("fare_amount"))),
    )
    return dict(zip(SIGNALS, definitions))


def _to_log_scale(value: Column) -> Column:
    """Apply a scaled asinh, a log-like transform that is defined for zero and negative values.

    It is roughly linear below one unit, so the input unit determines how extreme zero appears. If
    durations were in seconds, the common zero-duration trips would outscore every overcharge.
    """
    return F.asinh(value) * STEPS_PER_LOG_UNIT
