"""Duplicate trip detection: exact duplicates, revised versions and clock-drift near-duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabledger.feeds import COMMON_COLUMNS
from cabledger.functions.clock import from_epoch_seconds, month_start, to_epoch_seconds
from cabledger.functions.money import to_hundredths, from_hundredths
from cabledger.operators.components import connected_components
from cabledger.operators.joins import join_null_safe, prefilter_by_hash
from cabledger.operators.zones import ROUTE_COLUMNS
from cabledger.storage import materialize

TRIP_KEY = ("service_type", "vendorid", "pickup_datetime", *ROUTE_COLUMNS)
NEAR_DUPLICATE_KEY = (
    "service_type",
    "vendorid",
    *ROUTE_COLUMNS,
    "trip_distance",
    "total_amount",
)
MAX_DRIFT_SECONDS = 60
CELLS_PER_TILE = 16


def find_duplicates(trips: DataFrame) -> DataFrame:
    """Find groups of rows with the same service, vendor, pickup time and route (null-safe).

    ``copies`` counts a group's rows and ``versions`` its distinct records. Most trips are unique
    and are filtered out by counting key hashes. Identical records among the rest are aggregated
    first, so neither many copies nor many versions cause skew.
    """
    key_hash = F.xxhash64(*TRIP_KEY)
    duplicate_hashes = trips.groupBy(key_hash).count().filter("count > 1").drop("count")
    candidates = prefilter_by_hash(trips, key_hash, duplicate_hashes)
    versions = candidates.groupBy("service_type", *COMMON_COLUMNS).agg(
        F.count("*").alias("copies"),
        F.min("file_month").alias("first_file_month"),
        F.max("file_month").alias("last_file_month"),
    )
    return (
        versions.groupBy(*TRIP_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
            F.min("first_file_month").alias("first_file_month"),
            F.max("last_file_month").alias("last_file_month"),
        )
        .filter("copies > 1")
    )


def measure_overstatement(trips: DataFrame) -> DataFrame:
    """Measure double-counted revenue per service and pickup month.

    Rows with the same service, vendor, route and timestamps are versions of one charge, or of one
    reversal if their total is negative. The settled version comes from the latest file, with ties
    broken by highest total because tips are added later. Rows with a null pickup time or total
    cannot be deduplicated, so each counts as settled.
    """
    cents = to_hundredths("total_amount")
    settled_cents = F.max(F.struct("file_month", cents.alias("cents")))["cents"]
    has_dedup_key = F.isnotnull("pickup_datetime") & F.isnotnull("is_reversal")
    return (
        trips.groupBy(
            *TRIP_KEY, "dropoff_datetime", F.expr("total_amount < 0 AS is_reversal")
        )
        .agg(
            F.count("*").alias("rows"),
            F.sum(cents).alias("reported"),
            settled_cents.alias("settled"),
        )
        .withColumn(
            "settled",
            F.when(has_dedup_key, F.col("settled")).otherwise(F.col("reported")),
        )
        .groupBy("service_type", month_start("pickup_datetime").alias("revenue_month"))
        .agg(
            F.sum("rows").alias("reported_rows"),
            F.sum(F.when(has_dedup_key, 1).otherwise(F.col("rows"))).alias(
                "settled_rows"
            ),
            from_hundredths(F.sum("reported")).alias("reported_total"),
            from_hundredths(F.sum("settled")).alias("settled_total"),
            from_hundredths(F.zeroifnull(F.sum("reported") - F.sum("settled"))).alias(
                "overstatement"
            ),
        )
    )


def cluster_near_duplicates(
    trips: DataFrame, max_drift: int = MAX_DRIFT_SECONDS
) -> DataFrame:
    """Cluster records of the same trip that were resent with clock drift.

    Two records match if they share ``NEAR_DUPLICATE_KEY`` and both their pickup and dropoff times
    are at most ``max_drift`` seconds apart. A cluster is a connected component of matches, and is
    returned if it has at least two distinct (pickup, dropoff) pairs.

    To avoid a pairwise self-join, pickup and dropoff times are bucketed into grid cells small
    enough that all records in a cell match. A cell can only connect to its eight neighbours, so
    the cell graph stays sparse however dense the records are.
    """
    cell_size = max_drift + 1
    points = trips.dropna(subset=["pickup_datetime", "dropoff_datetime"]).select(
        *NEAR_DUPLICATE_KEY,
        to_epoch_seconds("pickup_datetime").alias("x"),
        to_epoch_seconds("dropoff_datetime").alias("y"),
    )
    cells = _build_grid_cells(_drop_isolated_records(points, cell_size), cell_size)
    components = connected_components(_build_cell_edges(cells, max_drift))
    earliest_point = F.min("first")
    return (
        cells.join(components, "node", "left")
        .groupBy(*NEAR_DUPLICATE_KEY, F.coalesce("component", "node").alias("cluster"))
        .agg(
            from_epoch_seconds(earliest_point["x"]).alias("first_pickup"),
            from_epoch_seconds(earliest_point["low"]).alias("first_dropoff"),
            from_epoch_seconds(F.max("last_x")).alias("last_pickup"),
            F.sum("records").alias("records"),
            (F.bool_or("is_varied") | (F.count("*") > 1)).alias("has_drifted"),
        )
        .filter("has_drifted")
        .drop("cluster", "has_drifted")
    )


def _drop_isolated_records(points: DataFrame, side: int) -> DataFrame:
    """Drop most records that have no near-duplicate, shuffling only hashes and timestamps.

    Pickup times are bucketed into tiles, and each record is assigned to every tile within ``side``
    seconds of it. A tile whose timestamps are all identical contains no near-duplicates.
    """

    def hash_tile(offset: int) -> Column:
        return F.xxhash64(
            *NEAR_DUPLICATE_KEY,
            F.floor((F.col("x") + offset) / (side * CELLS_PER_TILE)),
        )

    nearby_tiles = F.array_distinct(F.array(hash_tile(-side), hash_tile(side)))
    candidate_tiles = (
        points.select(F.explode(nearby_tiles).alias("tile"), "x", "y")
        .groupBy("tile")
        .agg(F.expr("min(x) < max(x) OR min(y) < max(y) AS is_crowded"))
        .filter("is_crowded")
        .select("tile")
    )
    return prefilter_by_hash(points, hash_tile(0), candidate_tiles)


def _build_grid_cells(points: DataFrame, side: int) -> DataFrame:
    """Materialize one row per cell; ``outline`` holds the min and max dropoff per pickup second."""
    cell_keys = [*NEAR_DUPLICATE_KEY, "cell_x", "cell_y"]
    cells = (
        points.withColumns(
            {f"cell_{axis}": F.floor(F.col(axis) / side) for axis in "xy"}
        )
        .groupBy(*cell_keys, "x")
        .agg(
            F.min("y").alias("low"),
            F.max("y").alias("high"),
            F.count("*").alias("records"),
        )
        .groupBy(*cell_keys)
        .agg(
            F.collect_list(F.struct("x", "low", "high")).alias("outline"),
            F.max("x").alias("last_x"),
            F.sum("records").alias("records"),
            F.expr("count(*) > 1 OR min(low) < max(high) AS is_varied"),
        )
        .withColumns(
            {"first": F.array_min("outline"), "node": F.monotonically_increasing_id()}
        )
    )
    return materialize(cells, "drift-cells")


def _build_cell_edges(cells: DataFrame, max_drift: int) -> DataFrame:
    """Build edges between adjacent cells that contain a matching pair of records.

    On each axis, two cells' ranges are either disjoint or identical. If any pair of their records
    is within ``max_drift``, so is a pair on their outlines, so comparing outlines is sufficient.
    """
    source_cells = cells.selectExpr(
        *NEAR_DUPLICATE_KEY,
        "node AS a",
        "outline AS near",
        """stack(4, cell_x, cell_y + 1, cell_x + 1, cell_y - 1,
                 cell_x + 1, cell_y, cell_x + 1, cell_y + 1) AS (cell_x, cell_y)""",
    )
    neighbours = cells.selectExpr(
        *NEAR_DUPLICATE_KEY, "cell_x", "cell_y", "node AS b", "outline AS far"
    )
    within_tolerance = (
        f"greatest(abs(q.x - p.x), q.low - p.high, p.low - q.high) <= {max_drift}"
    )
    return (
        join_null_safe(
            source_cells, neighbours, ["cell_x", "cell_y", *NEAR_DUPLICATE_KEY]
        )
        .filter(f"exists(near, p -> exists(far, q -> {within_tolerance}))")
        .select("a", "b")
    )
