"""Read and write the zone lookup as CSV, preserving every value as an unmodified string."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabledger.feeds import LOOKUP_COLUMNS, LOOKUP_HEADER

# RFC 4180: a quote inside a quoted value is doubled, and spaces are part of the value.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file as string columns, using the lowercased header as column names.

    ``N/A`` is kept as a literal string, and empty values become null.
    """
    df = spark.read.options(**CSV_OPTIONS, multiLine="true").csv(path)
    return df.select(
        [
            F.nullif(F.col(f"`{name}`"), F.lit("")).alias(name.lower())
            for name in df.columns
        ]
    )


def write_lookup_csv(lookup: DataFrame, path: str) -> None:
    """Write the zone lookup with its published header, overwriting the previous snapshot."""
    output_df = lookup.select(*LOOKUP_COLUMNS).toDF(*LOOKUP_HEADER)
    output_df.write.options(**CSV_OPTIONS).csv(path, mode="overwrite")
