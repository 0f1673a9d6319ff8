"""Tests for streaming jobs. Each job restarts from its checkpoint after every input batch."""

import os
from collections import Counter
from datetime import datetime
from functools import partial
from pathlib import Path
from random import Random

import pytest

from cabledger.definitions import load_sql_definition
from cabledger.feeds import YELLOW
from cabledger.months import month_window
from cabledger.sources.landing import LandingFolder, get_monthly_file_path
from cabledger.streaming import dedup, demand, layers, queries
from cabledger.streaming.inbox import TripInbox
from cabledger.streaming.job import catch_up
from cabledger.streaming.reversals import ReversalMatches
from tests.support.compare import assert_matches_sql, to_multiset
from tests.support.landing import create_landing_folder, write_file
from tests.support.odd_tables import make_edge_case_trips
from tests.support.rows import make_lookup_df, make_trip, make_trips_df, write_tables
from tests.support.sessions import submit_jobs

JANUARY, FEBRUARY, MARCH, APRIL = reversed(month_window(4, 2021, 4))


class StreamJobHarness:
    """Feeds batches of trips to a streaming job, recreating the job for each batch."""

    def __init__(self, spark, folder, job):
        self.spark = spark
        self.inbox = TripInbox(spark, f"{folder}/inbox")
        self.table = lambda: job(self.inbox.stream(), f"{folder}/job")

    def deliver(self, *trips):
        self.inbox.deliver(make_trips_df(self.spark, trips))
        return self.catch_up()

    def close(self):
        self.inbox.close()
        return self.catch_up()

    def catch_up(self):
        table = self.table()
        self.last_run = table.start(state_partitions=2, availableNow=True)
        self.last_run.awaitTermination()
        return table.read()

    def forget_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash between sink write and commit."""
        commits_dir = Path(self.table().checkpoint, "commits")
        latest_batch_id = max(
            (path.name for path in commits_dir.glob("[0-9]*") if path.name.isdigit()),
            key=int,
        )
        for path in (
            commits_dir / latest_batch_id,
            commits_dir / f".{latest_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)

    def state_rows_removed(self):
        recent_progress = self.last_run.recentProgress
        return sum(
            state.numRowsRemoved
            for progress in recent_progress
            for state in progress.stateOperators
        )


JOBS = {
    "stream_fact_append": lambda lookup: partial(layers.fact_table, lookup=lookup),
    "stream_revenue_report": lambda lookup: partial(
        layers.RevenueReportTable, lookup=lookup
    ),
    "stream_trip_dedup": lambda _: dedup.first_copies,
    "stream_sliding_zone_demand": lambda _: demand.SlidingDemand,
    "stream_zone_busy_spells": lambda _: demand.busy_spells,
    "stream_reversal_match": lambda _: ReversalMatches,
}


@pytest.fixture(scope="module")
def ragged_replays(spark, tmp_path_factory):
    """Replay edge-case trips, shuffled within each month, in random-sized batches with a crash after each."""
    rng = Random(3)
    trips = sorted(
        make_edge_case_trips(rng, 700),
        key=lambda row: (row["file_month"], rng.random()),
    )
    batch_bounds = [0, *sorted(rng.sample(range(len(trips)), 7)), len(trips)]
    data_dir = write_tables(tmp_path_factory.mktemp("ragged"), trips)
    job_dirs = {name: tmp_path_factory.mktemp(name) for name in JOBS}

    def replay(session, name):
        harness = StreamJobHarness(
            session, job_dirs[name], JOBS[name](make_lookup_df(session))
        )
        for start, end in zip(batch_bounds, batch_bounds[1:]):
            harness.deliver(*trips[start:end])
            harness.forget_last_commit()
            harness.catch_up()
        return assert_matches_sql(
            harness.close(), data_dir, load_sql_definition(getattr(queries, name))
        )

    return submit_jobs(spark, replay, [(name,) for name in JOBS])


def test_dedup_emits_each_trip_once_and_skips_fingerprints_of_closed_months(
    spark, folder
):
    harness = StreamJobHarness(spark, folder, dedup.first_copies)
    harness.deliver(
        make_trip(), make_trip(), make_trip("2064-01-01", file_month=JANUARY)
    )
    harness.deliver(make_trip("2021-02-28"))
    harness.deliver(
        make_trip(file_month=FEBRUARY), make_trip(vendorid=1, file_month=FEBRUARY)
    )
    harness.deliver(make_trip("2021-03-01"))
    # January is closed, so corrupt its fingerprint files to verify they are never read again.
    expired_files = list(
        Path(folder).glob(f"job/fingerprints/pickup_month={JANUARY}/*/*.parquet")
    )
    for path in expired_files:
        path.write_text("unreadable")
    deduped_df = harness.deliver(
        make_trip("2021-03-02"), make_trip("2021-02-28", file_month=MARCH)
    )

    assert expired_files and not harness.last_run.lastProgress.stateOperators
    assert to_multiset(deduped_df.select("file_month")) == {
        (JANUARY,): 1,
        (FEBRUARY,): 2,
        (MARCH,): 2,
    }


def test_trips_ineligible_for_dedup_are_stored_separately(spark, folder):
    ineligible_trips = [
        make_trip(None),
        make_trip(file_month=MARCH),
        make_trip("2021-04-01", file_month=MARCH),
    ]
    stored_df = StreamJobHarness(spark, folder, dedup.trips_set_aside).deliver(
        make_trip(), *ineligible_trips
    )
    assert to_multiset(stored_df) == to_multiset(make_trips_df(spark, ineligible_trips))


def test_sliding_window_is_emitted_immediately_and_updated_by_late_trip(spark, folder):
    harness = StreamJobHarness(spark, folder, demand.SlidingDemand)
    initial_df = harness.deliver(make_trip("2021-01-01 00:00:00", total_amount=None))
    assert to_multiset(initial_df.select("pickups", "total_amount")) == {(1, None): 4}

    harness.deliver(make_trip("2021-02-28 23:59:59", pulocationid=2))
    updated_df = harness.deliver(make_trip("2021-01-01 00:15:00", file_month=FEBRUARY))
    assert to_multiset(
        updated_df.filter("pulocationid = 1").select("pickups", "total_amount")
    ) == {
        (1, None): 1,
        (2, 13.3): 3,
        (1, 13.3): 1,
    }


@pytest.mark.parametrize(
    "name", ["stream_revenue_report", "stream_sliding_zone_demand"]
)
def test_aggregates_rewrite_only_changed_months_and_do_not_need_superseded_files(
    spark, tmp_path, name
):
    harness = StreamJobHarness(spark, tmp_path, JOBS[name](make_lookup_df(spark)))
    harness.deliver(make_trip())
    before = to_multiset(harness.deliver(make_trip("2021-02-15")))
    harness.deliver(make_trip("2021-02-15", pulocationid=5))
    (tmp_path / "job/table/batch=1").rename(tmp_path / "expired")
    after = to_multiset(harness.deliver(make_trip("2021-02-15", pulocationid=2)))

    assert [path.name for path in tmp_path.glob("job/table/batch=3/month=*")] == [
        "month=2021-02"
    ]
    assert before <= after and after.total() == 2 * before.total()


def test_late_trip_merges_session_windows_and_end_of_stream_flushes_last_session(
    spark, folder
):
    harness = StreamJobHarness(spark, folder, demand.busy_spells)
    harness.deliver(
        *(make_trip(f"2021-01-01 {time}") for time in ("10:00", "10:30", "10:45:01"))
    )
    harness.deliver(
        make_trip("2021-02-28 23:00"),
        make_trip("2021-01-01 10:15", file_month=FEBRUARY),
    )
    closed_sessions_df = harness.deliver(*[make_trip("2021-04-30 12:00")] * 3)
    assert closed_sessions_df.collect() == [
        (1, datetime(2021, 1, 1, 10), datetime(2021, 1, 1, 10, 30), 3)
    ]
    assert harness.close().count() == 2


def test_reversal_matches_late_arriving_charge_but_not_expired_charge(spark, folder):
    def make_reversal(file_month):
        return make_trip(file_month=file_month, total_amount=-13.3)

    harness = StreamJobHarness(spark, folder, ReversalMatches)
    assert harness.deliver(make_reversal(JANUARY)).first().charge_file_month is None
    harness.deliver(make_trip())
    harness.deliver(make_reversal(MARCH), make_reversal(MARCH), make_reversal(APRIL))
    harness.deliver(make_trip("2021-07-01"))
    matches_df = harness.deliver(make_trip("2021-07-02"))

    assert harness.state_rows_removed() > 0
    assert to_multiset(matches_df.select("file_month", "charge_file_month")) == {
        (JANUARY, JANUARY): 1,
        (MARCH, JANUARY): 2,
        (APRIL, None): 1,
    }


def test_files_are_ingested_once_regardless_of_arrival_order(spark, folder):
    def ingest(*months):
        create_landing_folder(spark, f"{folder}/landing", months)
        landing = LandingFolder(spark, f"{folder}/landing")
        table = layers.RawTable(
            landing, YELLOW, f"{folder}/raw", maxFilesPerTrigger="1"
        )
        catch_up([table])
        return Counter(row.file_month for row in table.read().collect())

    assert ingest(MARCH) == {MARCH: 3}
    assert ingest(JANUARY, FEBRUARY, MARCH) == {JANUARY: 3, FEBRUARY: 3, MARCH: 3}


def test_ingests_uncompressed_files_and_loads_month_in_both_formats_once(
    spark, tmp_path
):
    def ingest(*files):
        for name in files:
            write_file(
                tmp_path / f"raw/yellow/2021/yellow_tripdata_2021-{name}",
                ["header", "1"],
            )
        table = layers.RawTable(
            LandingFolder(spark, str(tmp_path)), YELLOW, str(tmp_path / "out")
        )
        catch_up([table])
        return sorted(row.file_month for row in table.read().collect())

    assert ingest("01.csv", "02.csv", "02.csv.gz") == [JANUARY, FEBRUARY]
    assert ingest("01.csv.gz", "03.csv") == [JANUARY, FEBRUARY, MARCH]


def test_ingests_new_file_with_old_modification_time(spark, folder):
    table = layers.RawTable(
        create_landing_folder(spark, f"{folder}/landing", [MARCH]),
        YELLOW,
        f"{folder}/raw",
    )
    catch_up([table])

    landing = create_landing_folder(spark, f"{folder}/landing", [JANUARY])
    old_mtime = datetime(2021, 2, 1).timestamp()
    os.utime(
        Path(landing.root, get_monthly_file_path(YELLOW, JANUARY)),
        (old_mtime, old_mtime),
    )
    catch_up([table])

    assert to_multiset(table.read().select("file_month")) == {
        (JANUARY,): 3,
        (MARCH,): 3,
    }
