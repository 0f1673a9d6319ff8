"""A feed's raw table with schema evolution: new columns in source files are added automatically.

Each file month is a Parquet partition with the declared columns plus those in its own header, so
adding a column rewrites no existing partition. A header metadata file, written last, commits the month.
"""

import json
from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabledger.feeds import STRING, Feed
from cabledger.functions.literals import create_literal_table
from cabledger.quality.deliveries import TYPE_LABELS
from cabledger.session import map_concurrently
from cabledger.sources.trip_csv import read_header, read_trip_csv
from cabledger.storage import Storage

HEADER_FILE = "_HEADER"
DESCRIPTION_SCHEMA = {
    "place": "int",
    "service_type": "string",
    "column_name": "string",
    "column_type": "string",
    "added_in": "date",
    "files_without": "bigint",
}


class EvolvingTable:
    """One feed's table under ``root``. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, root: str, feed: Feed) -> None:
        self.spark = spark
        self.feed = feed
        self.folder = f"{root}/{feed.name}"
        self._storage = Storage(spark)

    def load(self, files: Mapping[date, str]) -> list[date]:
        """Load the months that are not stored yet and return them, oldest first.

        Fields are mapped by their lowercased header names. For duplicate names the first is used,
        and unnamed fields are ignored. New columns are added as strings.
        """
        metadata = self._notes()
        months = sorted(files.keys() - metadata.keys())
        headers = map_concurrently(
            self.spark, lambda m: read_header(self.spark, files[m]), months
        )
        known_columns = {
            "",
            *self.feed.columns,
            *(name for meta in metadata.values() for name in meta["added"]),
        }
        for month, header in zip(months, headers):
            metadata[month] = {
                "names": header,
                "added": sorted(set(header) - known_columns),
            }
            known_columns.update(header)
        map_concurrently(
            self.spark, lambda m: self._store(m, files[m], metadata[m]), months
        )
        return months

    def read(self) -> DataFrame:
        """Read all months with a merged schema, filling missing columns with nulls.

        The last column is ``file_month``, unless a source file has its own column of that name.
        """
        metadata = self._notes()
        if not metadata:
            return create_literal_table(
                self.spark, {**self.feed.columns, "file_month": "date"}, []
            )
        reader = self.spark.read.option("mergeSchema", "true")
        if all("file_month" not in meta["names"] for meta in metadata.values()):
            reader = reader.option("basePath", self.folder)
        return reader.parquet(*map(self._month_folder, metadata))

    def describe(self) -> DataFrame:
        """Profile each stored column: type, schema history, and row, non-null and distinct counts."""
        metadata, df = self._notes(), self.read()
        added_in = {
            name: month for month, meta in metadata.items() for name in meta["added"]
        }
        column_rows, value_exprs = [], []
        for i, (name, dtype) in enumerate(df.dtypes):
            if metadata and (name in self.feed.columns or name in added_in):
                files_without_column = sum(
                    name not in meta["names"] for meta in metadata.values()
                )
                column_info = (
                    TYPE_LABELS[dtype],
                    added_in.get(name),
                    files_without_column,
                )
                column_rows.append(
                    (len(value_exprs), self.feed.name, name, *column_info)
                )
                # Adding zero normalizes -0.0 to 0.0.
                value_exprs.append(f"string(c{i}{' + 0' if dtype == 'double' else ''})")
        counts = (
            df.toDF(*(f"c{i}" for i in range(len(df.columns))))
            .selectExpr(
                f"posexplode(array({', '.join(value_exprs)})) AS (place, value)"
            )
            .groupBy("place", "value")
            .count()
            .groupBy("place")
            .agg(
                F.sum("count").alias("row_count"),
                F.expr("sum(count) FILTER (WHERE value IS NOT NULL) AS value_count"),
                F.count("value").alias("distinct_values"),
            )
        )
        profile = create_literal_table(
            self.spark, DESCRIPTION_SCHEMA, column_rows
        ).join(counts, "place", "left")
        return profile.fillna(0).drop("place")

    def _store(self, month: date, path: str, meta: dict) -> None:
        header = meta["names"]
        folder = self._month_folder(month)
        dtypes = {name: STRING for name in [*self.feed.columns, *header]} | dict(
            self.feed.columns
        )
        csv_schema = {f"field_{i}": dtypes[name] for i, name in enumerate(header)}
        raw_df = read_trip_csv(
            self.spark, replace(self.feed, columns=csv_schema), [path]
        )
        columns = (
            (
                raw_df[header.index(name)]
                if name in header
                else F.lit(None).cast(dtype)
            ).alias(name)
            for name, dtype in dtypes.items()
            if name
        )
        raw_df.select(*columns).write.parquet(folder, mode="overwrite")
        self._storage.write_text(f"{folder}/{HEADER_FILE}", json.dumps(meta))

    def _notes(self) -> dict[date, dict]:
        paths = self._storage.glob(f"{self.folder}/file_month=*/{HEADER_FILE}")
        months = (date.fromisoformat(path.rpartition("=")[2][:10]) for path in paths)
        return {
            month: json.loads(self._storage.read_text(path))
            for month, path in zip(months, paths)
        }

    def _month_folder(self, month: date) -> str:
        return f"{self.folder}/file_month={month}"
