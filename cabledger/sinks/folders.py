"""Parquet folder writers. Each returns a DataFrame that reads back the written data."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from cabledger.storage import Storage, staging_folder


def overwrite_folder(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    single_file: bool = False,
) -> DataFrame:
    """Overwrite a Parquet folder with ``rows``.

    The new data is written to a staging folder and swapped in with two renames, so a failed write
    leaves the old data readable. The old data is moved to ``_retired`` in the parent folder, where
    cleanup is left to the storage retention policy.

    ``single_file`` is for reports delivered as one file. It repartitions the final result, so the
    upstream stages stay parallel.
    """
    storage = Storage(rows.sparkSession)
    parent, _, name = storage.absolute(folder).rpartition("/")
    writer = (rows.repartition(1) if single_file else rows).write
    with staging_folder(rows.sparkSession, parent) as staging:
        writer.parquet(f"{staging}/{name}", partitionBy=list(partition_by) or None)
        if storage.exists(folder):
            storage.move(folder, f"{parent}/_retired/{name}-{uuid.uuid4().hex}")
        storage.move(f"{staging}/{name}", folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def write_new_folder(rows: DataFrame, folder: str) -> DataFrame:
    """Write a new Parquet folder. If it exists, Spark raises an error and leaves it intact."""
    rows.write.parquet(folder, mode="errorifexists")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
