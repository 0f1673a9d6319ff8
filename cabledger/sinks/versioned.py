"""Versioned copy-on-write tables for merging changes into report- and dimension-sized data.

Spark cannot safely overwrite the folder it is reading, so every change writes the next numbered
Parquet folder and readers use the latest committed one. A version is committed by writing a log of
all changes applied so far, which makes applying a change idempotent. Earlier versions are kept only
as history and may be expired at any time.
"""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cabledger.storage import Storage

CHANGE_LOG_FILE = "_CHANGES"


class VersionedTable:
    """A versioned table at ``root``. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._storage = Storage(spark)

    def changes(self) -> list[str]:
        """Return the ids of the applied changes, oldest first."""
        latest_folder = max(self._versions().values(), default=None)
        return (
            self._storage.read_text(f"{latest_folder}/{CHANGE_LOG_FILE}").split()
            if latest_folder
            else []
        )

    def read(self, change_id: str | None = None) -> DataFrame:
        """Read the latest version, or the version written by ``change_id``."""
        versions = self._versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been stored in {self.root}")
        return self.spark.read.parquet(versions[change_id or list(versions)[-1]])

    def apply(
        self, change_id: str, transform: Callable[[DataFrame | None], DataFrame]
    ) -> bool:
        """Write ``transform(current_df)`` as a new version unless ``change_id`` is already applied.

        ``transform`` receives ``None`` for a new table. Returns whether a version was written.
        """
        if not re.fullmatch(r"[\w.-]+", change_id):
            raise ValueError(
                f"a change is named by letters, digits and '_.-', got {change_id!r}"
            )
        applied_changes = self.changes()
        if change_id in applied_changes:
            return False
        updated_df = transform(self.read() if applied_changes else None)
        version_names = (
            folder.rpartition("/v")[2] for folder in self._versions().values()
        )
        next_version = max(
            (int(name.partition("-")[0]) + 1 for name in version_names), default=0
        )
        folder = f"{self.root}/v{next_version:09d}-{change_id}"
        self._write(updated_df, folder)
        self._storage.write_text(
            f"{folder}/{CHANGE_LOG_FILE}", "\n".join([*applied_changes, change_id])
        )
        return True

    def replace(self, change_id: str, df: DataFrame) -> bool:
        """Replace the table's contents with ``df``."""
        return self.apply(change_id, lambda _: df)

    def _write(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(folder, mode="overwrite")

    def _versions(self) -> dict[str, str]:
        markers = self._storage.glob(f"{self.root}/v*/{CHANGE_LOG_FILE}")
        folders = (marker.rpartition("/")[0] for marker in markers)
        return {
            folder.rpartition("/")[2].partition("-")[2]: folder for folder in folders
        }
