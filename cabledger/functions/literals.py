"""Convert small Python collections, such as a window's months, to Spark literals and DataFrames."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabledger.feeds import to_ddl


def look_up(mapping: Mapping, key_column: str) -> Column:
    """Look up each row's key in ``mapping``, returning null for missing keys."""
    if not mapping:
        return F.lit(None)
    map_literal = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.try_element_at(map_literal, key_column)


def create_literal_table(
    spark: SparkSession, columns: Mapping[str, str], rows: Sequence[tuple]
) -> DataFrame:
    """Create a DataFrame that has size statistics and can be read without a Python worker."""
    values = {
        name: [row[position] for row in rows] for position, name in enumerate(columns)
    }
    return spark.createDataFrame(pa.table(values), to_ddl(columns))
