"""Compact the small files of archived months into fewer, larger files.

Each month is rewritten once, without a shuffle, into ``<root>/_compacting``. Once its row count is
validated against the original, two renames swap it in. The original moves to ``<root>/_retired``,
where cleanup is left to the storage retention policy: compaction itself deletes nothing.
"""

import uuid
from collections.abc import Mapping
from datetime import date
from math import ceil

from cabledger.feeds import Feed
from cabledger.session import map_concurrently
from cabledger.sources.archive import RawArchive
from cabledger.storage import FAST_GZIP, WRITE_COMMIT_MARKER, Storage

MIN_FILE_BYTES = 16 * 1024 * 1024
MAX_FILE_BYTES = 256 * 1024 * 1024


def compact_feed(
    archive: RawArchive, feed: Feed, file_bytes: int | None = None
) -> list[date]:
    """Compact each month that exceeds the target file count for its size, and return those months.

    By default, files are as large as possible while still giving every core one to write.
    """
    staging = RawArchive(
        archive.spark, f"{archive.root}/_compacting", archive.compression
    )
    _recover_interrupted_swaps(archive, staging, feed)
    target_counts = _get_target_file_counts(archive, feed, file_bytes)
    months = [
        month
        for month, target in target_counts.items()
        if target < archive.file_count(feed, month)
    ]
    if not months:
        return []

    def compact_month(month: date) -> None:
        df = archive.spark.read.parquet(archive.month_folder(feed, month)).coalesce(
            target_counts[month]
        )
        df.write.options(**WRITE_COMMIT_MARKER, **FAST_GZIP).parquet(
            staging.month_folder(feed, month),
            mode="overwrite",
            compression=archive.compression,
        )

    map_concurrently(archive.spark, compact_month, months)
    expected_counts, actual_counts = map_concurrently(
        archive.spark,
        lambda source: source.row_counts(feed, months),
        [archive, staging],
    )
    if actual_counts != expected_counts:
        raise RuntimeError(
            f"compaction of {feed.name} wrote {actual_counts} rows instead of {expected_counts}"
        )

    storage = Storage(archive.spark)
    retired = RawArchive(archive.spark, f"{archive.root}/_retired/{uuid.uuid4().hex}")
    for month in months:
        storage.move(
            archive.month_folder(feed, month), retired.month_folder(feed, month)
        )
        storage.move(
            staging.month_folder(feed, month), archive.month_folder(feed, month)
        )
    return months


def _get_target_file_counts(
    archive: RawArchive, feed: Feed, file_bytes: int | None
) -> Mapping[date, int]:
    sizes = {
        month: archive.size(feed, month) for month in archive.complete_months(feed)
    }
    bytes_per_core = (
        sum(sizes.values()) // archive.spark.sparkContext.defaultParallelism
    )
    file_bytes = file_bytes or min(max(bytes_per_core, MIN_FILE_BYTES), MAX_FILE_BYTES)
    return {month: ceil(size / file_bytes) for month, size in sizes.items()}


def _recover_interrupted_swaps(
    archive: RawArchive, staging: RawArchive, feed: Feed
) -> None:
    """Finish swaps interrupted between the two renames by moving the validated copy into place."""
    storage = Storage(archive.spark)
    for month in staging.complete_months(feed):
        if not storage.exists(archive.month_folder(feed, month)):
            storage.move(
                staging.month_folder(feed, month), archive.month_folder(feed, month)
            )
