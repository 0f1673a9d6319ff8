"""Named queries that audit and clean the tables of a data folder."""

from pyspark.sql import DataFrame, SparkSession

from cabledger.feeds import FEEDS
from cabledger.operators.revenue import revenue_by_zone_name
from cabledger.operators.unify import union_by_name
from cabledger.operators.zones import build_trip_fact
from cabledger.outputs import OutputPaths
from cabledger.quality import (
    deliveries,
    duplicates,
    fares,
    profiles,
    reconciliation,
    timeliness,
)
from cabledger.quality.attribution import allocate_lost_revenue, find_name_conflicts
from cabledger.quality.cleaning import clean_and_store, measure_cleaning
from cabledger.quality.quarantine import validate_files, load_with_quarantine
from cabledger.quality.scorecard import score_files
from cabledger.quality.surcharges import audit_surcharges
from cabledger.sinks.folders import overwrite_folder
from cabledger.sources.landing import LandingFolder
from cabledger.sources.lines import read_landed_lines
from cabledger.sources.tables import SourceTables
from cabledger.storage import new_scratch_path


def landed_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each CSV file is loadable, using the lines read from the landing folder."""
    landing = LandingFolder(spark, new_scratch_path(spark, "landing"))
    landing.receive(SourceTables(spark, data_dir).csv_lines())
    return validate_files(read_landed_lines(landing))


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines quarantined by a strict load of all CSV files, with rejection reasons."""
    lines = SourceTables(spark, data_dir).csv_lines()
    return load_with_quarantine(
        lines, new_scratch_path(spark, "strict-load")
    ).quarantine


def csv_type_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the CSV values that do not match their column's declared type."""
    return deliveries.check_declared_types(SourceTables(spark, data_dir).csv_lines())


def csv_schema_proposal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each feed's column types from all values in its CSV files."""
    return deliveries.infer_schema(SourceTables(spark, data_dir).csv_lines())


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra and misplaced columns in each CSV file's header."""
    return deliveries.check_headers(SourceTables(spark, data_dir).csv_lines())


def csv_read_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all CSV files as unified trips, mapping columns by header to handle schema drift."""
    return deliveries.read_by_header(SourceTables(spark, data_dir).csv_lines())


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values per feed, monthly file and column."""
    tables = SourceTables(spark, data_dir)
    return union_by_name(
        [profiles.profile_nulls(feed, tables.feed(feed)) for feed in FEEDS]
    )


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the range, spread, zeros and negative values of each measure, per feed."""
    return profiles.profile_measures(SourceTables(spark, data_dir).trips())


def code_value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each code occurs in each categorical column, and in which files."""
    return profiles.profile_codes(
        SourceTables(spark, data_dir).trips(own_columns=["trip_type"])
    )


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trips and count their copies and distinct versions."""
    return duplicates.find_duplicates(SourceTables(spark, data_dir).trips())


def revenue_overstatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicates and superseded versions overstate each month's revenue."""
    return duplicates.measure_overstatement(SourceTables(spark, data_dir).zoned_trips())


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster records of the same trip whose timestamps drift by seconds from copy to copy."""
    return duplicates.cluster_near_duplicates(SourceTables(spark, data_dir).trips())


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return plausible, deduplicated trips with known zones and a normalized flag."""
    tables = SourceTables(spark, data_dir)
    folder = new_scratch_path(spark, "clean-trips")
    return clean_and_store(tables.trips(), tables.zone_lookup(), folder).clean


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the trips and revenue removed by each cleaning rule, per month."""
    tables = SourceTables(spark, data_dir)
    return measure_cleaning(tables.trips(), tables.zone_lookup())


def zone_join_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure trips and revenue missing from the fact table due to a null or unknown zone id."""
    tables = SourceTables(spark, data_dir)
    return reconciliation.measure_zone_join_losses(tables.trips(), tables.zone_lookup())


def lost_revenue_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pickup zone's monthly revenue plus its share of revenue dropped by zone joins."""
    tables = SourceTables(spark, data_dir)
    return allocate_lost_revenue(tables.trips(), tables.zone_lookup())


def zone_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zones that the report merges or splits by name, and the revenue affected."""
    tables = SourceTables(spark, data_dir)
    return find_name_conflicts(tables.trips(), tables.zone_lookup())


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw trips, stored fact table and stored report by month."""
    tables = SourceTables(spark, data_dir)
    trips = tables.trips()
    lookup = tables.zone_lookup()
    outputs = OutputPaths(new_scratch_path(spark, "outputs"))
    fact = overwrite_folder(build_trip_fact(trips, lookup), outputs.fact_trip)
    report = overwrite_folder(revenue_by_zone_name(fact), outputs.revenue_zones)
    return reconciliation.reconcile_layers(trips, lookup, fact, report)


def late_arrival_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each monthly file's trips and revenue by arrival delay in months."""
    return timeliness.measure_late_arrivals(SourceTables(spark, data_dir).trips())


def late_revenue_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's revenue to date and the late revenue expected from pending files."""
    return timeliness.forecast_late_revenue(SourceTables(spark, data_dir).trips())


def delivery_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each monthly file can be published, and which quality checks it fails."""
    tables = SourceTables(spark, data_dir)
    return score_files(tables.trips(), tables.zone_lookup())


def vendor_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive days on which a vendor reported no trips."""
    return timeliness.find_reporting_gaps(SourceTables(spark, data_dir).trips())


def fare_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often, and by how much, fare totals differ from the sum of their components."""
    return fares.check_totals(
        SourceTables(spark, data_dir).trips(own_columns=["ehail_fee"])
    )


def surcharge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each vendor's taxes and surcharges are above or below those of similar trips."""
    return audit_surcharges(SourceTables(spark, data_dir).zoned_trips())


def reversal_netting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net reversals against the charges they cancel, and report unmatched reversals."""
    return fares.net_reversals(SourceTables(spark, data_dir).trips())


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose fare is far outside the interquartile range for their route."""
    return fares.find_fare_outliers(SourceTables(spark, data_dir).trips())


def fare_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in each file's fare distribution relative to the previous file."""
    return fares.measure_fare_drift(SourceTables(spark, data_dir).trips())
