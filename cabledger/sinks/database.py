"""JDBC sink for report tables in a relational database.

Spark commits each task's rows separately. A failed job leaves a partial write, and a task whose
executor is lost just after its commit is retried and writes duplicates. Rows are therefore written
to a staging table, validated by row count, and copied to the target table in one transaction.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from cabledger.storage import is_local_session

SETTINGS_PREFIX = "spark.cabledger.jdbc."
URL_SETTING = f"{SETTINGS_PREFIX}url"
MAX_CONNECTIONS = 8
ROWS_PER_BATCH = 10_000
STAGING_ATTEMPTS = 3


class Database:
    """A database reachable by every executor. ``properties`` are passed to its JDBC connections."""

    def __init__(
        self, spark: SparkSession, url: str, properties: Mapping[str, str] | None = None
    ) -> None:
        self.spark = spark
        self.url = url
        self._connection_properties = dict(properties or {})
        self.properties = {
            "numPartitions": str(MAX_CONNECTIONS),
            "batchsize": str(ROWS_PER_BATCH),
            "fetchsize": str(ROWS_PER_BATCH),
            "preferTimestampNTZ": "true",
            **self._connection_properties,
        }

    @classmethod
    def configured(cls, spark: SparkSession) -> "Database":
        """The database that ``spark.cabledger.jdbc.url`` names.

        Further settings under ``spark.cabledger.jdbc.``, such as ``user``, become its properties.
        """
        properties = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" not in properties:
            raise RuntimeError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        return cls(spark, properties.pop("url"), properties)

    @classmethod
    def configured_or_embedded(cls, spark: SparkSession) -> "Database":
        """Return the configured database, falling back to a new embedded Derby in local mode.

        Embedded Derby needs no server. It runs in the driver process, so it cannot serve a cluster.
        """
        if is_local_session(spark) and not spark.conf.get(URL_SETTING, None):
            url = f"jdbc:derby:memory:cabledger_{uuid.uuid4().hex};create=true"
            # Derby stores strings as CLOBs, which it cannot compare.
            return cls(spark, url, {"pushDownPredicate": "false"})
        return cls.configured(spark)

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``. An existing table keeps its indexes and grants."""
        self._load(table, df, replace=True)

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` to the table, creating it if needed."""
        self._load(table, df, replace=False)

    def read(self, table: str) -> DataFrame:
        """Read the table as a DataFrame."""
        return self.spark.read.jdbc(self.url, table, properties=self.properties)

    def _load(self, table: str, df: DataFrame, replace: bool) -> None:
        staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
        self._write(table, df.limit(0), "ignore")
        self._write(staging_table, df.limit(0), "errorifexists")
        try:
            self._stage(staging_table, df)
            with self._transaction() as statement:
                quote = (
                    statement.getConnection().getMetaData().getIdentifierQuoteString()
                )
                columns = ", ".join(f"{quote}{name}{quote}" for name in df.columns)
                if replace:
                    statement.execute(f"DELETE FROM {table}")
                statement.execute(
                    f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}"
                )
        finally:
            with self._transaction() as statement:
                statement.execute(f"DROP TABLE {staging_table}")

    def _stage(self, staging_table: str, df: DataFrame) -> None:
        expected_count = df.count()
        for _ in range(STAGING_ATTEMPTS):
            self._write(staging_table, df, "append")
            with self._transaction() as statement:
                result_set = statement.executeQuery(
                    f"SELECT count(*) FROM {staging_table}"
                )
                result_set.next()
                actual_count = result_set.getLong(1)
                if actual_count == expected_count:
                    return
                statement.execute(f"DELETE FROM {staging_table}")
        raise RuntimeError(
            f"{staging_table} received {actual_count} rows instead of {expected_count}"
        )

    def _write(self, table: str, df: DataFrame, mode: str) -> None:
        df.write.jdbc(self.url, table, mode=mode, properties=self.properties)

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        """Yield a JDBC statement, committing on success and rolling back on error."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self._connection_properties.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()
