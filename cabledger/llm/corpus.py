"""Read the corpus tables and split rows into training and held-out sets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the following Parquet tables from ``data_dir``.

    - ``documents``: doc_id, text, lang, source, n_chars
    - ``labels``: doc_id, toxic
    - ``benchmark``: item_id, text
    - ``conversations``: conv_id, turn, role, text
    """
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% held out for evaluation. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def filter_training_rows(df: DataFrame) -> DataFrame:
    """Return the rows that are not held out."""
    return df.filter(~held_out())
