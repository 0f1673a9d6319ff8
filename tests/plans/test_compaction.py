import pyarrow.parquet as pq
import pytest

from cabledger.feeds import YELLOW
from cabledger.plans.compaction import compact_feed
from cabledger.sources.archive import RawArchive
from cabledger.storage import Storage
from tests.support.compare import to_multiset, get_file_mtimes
from tests.support.rows import make_feed_df, month, make_trip

DECEMBER = month("2020-12")
JANUARY = month("2021-01")


@pytest.fixture
def archive(spark, folder):
    """Create an archive with six January files (including duplicates and nulls) and one December file."""
    trips = [make_trip(vendorid=n % 20) for n in range(60)] + [
        make_trip(None),
        make_trip(file_month=DECEMBER),
    ]
    archive = RawArchive(spark, folder)
    feed_df = make_feed_df(spark, YELLOW, trips).repartition(6)
    archive.replace_months(YELLOW, feed_df, [DECEMBER, JANUARY])
    return archive


def test_compacts_only_fragmented_months_and_preserves_rows(archive):
    expected_rows = to_multiset(archive.read(YELLOW))
    december_mtimes = get_file_mtimes(archive.month_folder(YELLOW, DECEMBER))

    assert compact_feed(archive, YELLOW) == [JANUARY]
    [compacted_file] = get_file_mtimes(archive.month_folder(YELLOW, JANUARY))
    assert pq.read_schema(compacted_file).names == list(YELLOW.columns)
    assert to_multiset(archive.read(YELLOW)) == expected_rows
    assert get_file_mtimes(archive.month_folder(YELLOW, DECEMBER)) == december_mtimes
    assert len(get_file_mtimes(f"{archive.root}/_retired")) == 6
    assert compact_feed(archive, YELLOW) == []


def test_month_above_target_file_size_compacts_to_multiple_files(archive):
    compact_feed(archive, YELLOW, file_bytes=archive.size(YELLOW, JANUARY) // 2 + 1)
    assert archive.file_count(YELLOW, JANUARY) == 2


def test_keeps_original_files_on_row_count_mismatch(archive, monkeypatch):
    original_mtimes = get_file_mtimes(archive.feed_folder(YELLOW))
    monkeypatch.setattr(archive, "row_counts", lambda feed, months: {JANUARY: 62})
    with pytest.raises(RuntimeError, match="instead of"):
        compact_feed(archive, YELLOW)
    assert get_file_mtimes(archive.feed_folder(YELLOW)) == original_mtimes


def test_next_run_recovers_from_interruption_between_renames(archive, monkeypatch):
    expected_rows = to_multiset(archive.read(YELLOW))
    original_move = Storage.move

    def fail_on_move_from_staging(storage, source, target):
        if "_compacting" in source:
            raise InterruptedError
        original_move(storage, source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Storage, "move", fail_on_move_from_staging)
        compact_feed(archive, YELLOW)
    compact_feed(archive, YELLOW)

    assert to_multiset(archive.read(YELLOW)) == expected_rows
    assert archive.file_count(YELLOW, JANUARY) == 1
