"""Incremental aggregates, partitioned by month so that only changed months are rewritten.

::

    <table>/batch=<n>/month=<yyyy-mm>/    a month's totals as of micro-batch n
    <table>/index/<n>                     maps each month to the micro-batch that last wrote it

Writing the index commits a micro-batch. Reads and writes never list or open superseded partitions,
and the streaming query itself is stateless.
"""

import json
from abc import abstractmethod
from bisect import bisect_left
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cabledger.storage import Storage, staging_folder
from cabledger.streaming.job import StreamTable


class MonthlyTotals(StreamTable):
    """An aggregate table in which each group falls within a single month of ``time_column``."""

    time_column: str

    def __init__(self, rows: DataFrame, root: str) -> None:
        super().__init__(rows, root)
        self._storage = Storage(self.spark)

    @abstractmethod
    def _totals_of(self, rows: DataFrame) -> DataFrame:
        """Aggregate input rows into partial totals."""

    @abstractmethod
    def _added_up(self, totals: DataFrame) -> DataFrame:
        """Merge partial totals into one row per group."""

    def _current_totals(self) -> DataFrame:
        """Read the totals as of the latest committed micro-batch.

        Batch IDs are contiguous, so the latest one can be found by binary search.
        """
        upper_bound = 1
        while self._is_committed(upper_bound):
            upper_bound *= 2
        next_batch_id = bisect_left(
            range(upper_bound), True, key=lambda n: not self._is_committed(n)
        )
        return self._totals_in(self._index_before(next_batch_id))

    def _writer(self) -> DataStreamWriter:
        return self.rows.writeStream.foreachBatch(self._merge)

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._is_committed(batch_id):
            return
        month_col = F.coalesce(
            F.left(F.col(self.time_column).cast("string"), F.lit(7)), F.lit("none")
        )
        index = self._index_before(batch_id)
        with staging_folder(self.spark, self.folder) as staging_dir:
            batch_totals = self._totals_of(batch_df)
            batch_totals.write.parquet(f"{staging_dir}/totals")
            batch_totals = self.spark.read.schema(batch_totals.schema).parquet(
                f"{staging_dir}/totals"
            )
            changed_months = [
                month
                for (month,) in batch_totals.select(month_col).distinct().collect()
            ]
            prior_totals = self._totals_in(
                {month: index[month] for month in changed_months if month in index}
            )
            merged_totals = self._added_up(
                prior_totals.unionByName(batch_totals)
            ).withColumn("month", month_col)
            merged_totals.write.parquet(
                f"{self.folder}/batch={batch_id}", "overwrite", "month"
            )
        index |= dict.fromkeys(changed_months, batch_id)
        self._storage.write_text(self._index_path(batch_id), json.dumps(index))

    def _totals_in(self, index: Mapping[str, int]) -> DataFrame:
        paths = (
            f"{self.folder}/batch={batch_id}/month={month}"
            for month, batch_id in index.items()
        )
        return self.spark.read.schema(self._totals_of(self.rows).schema).parquet(*paths)

    def _index_before(self, batch_id: int) -> dict[str, int]:
        if not batch_id:
            return {}
        return json.loads(self._storage.read_text(self._index_path(batch_id - 1)))

    def _is_committed(self, batch_id: int) -> bool:
        return self._storage.exists(self._index_path(batch_id))

    def _index_path(self, batch_id: int) -> str:
        return f"{self.folder}/index/{batch_id}"
