"""Fixed-size uniform sampling of each monthly file, deterministic across runs and clusters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabledger.operators.joins import materialize_lookup
from cabledger.operators.unify import FILE_KEY


def sample_files(trips: DataFrame, size: int = 1000, seed: int = 0) -> DataFrame:
    """Sample ``size`` trips per file without replacement and add an inverse-probability ``weight``.

    ``trips`` must have a ``position`` column that is unique even across duplicate rows. The rows
    with the smallest hashes of it are selected. A prefilter at the scan keeps about twice the
    sample size, so only those rows are shuffled. The query fails if too few rows pass the
    prefilter, which has a probability below 1e-40.
    """
    row_counts = materialize_lookup(
        trips.groupBy(*FILE_KEY).agg(F.count("*").alias("n")), "file-sizes"
    )
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "position"), 11) / 2.0**53
    )
    file_window = Window.partitionBy(*FILE_KEY)
    sample_size = F.least("n", F.lit(size))
    weight = F.when(
        F.count("*").over(file_window) >= sample_size, F.col("n") / sample_size
    ).otherwise(F.raise_error("too few trips passed the filter; try another seed"))
    sample_rank = F.row_number().over(file_window.orderBy(uniform_hash, "position"))
    return (
        trips.join(row_counts, list(FILE_KEY))
        .filter(uniform_hash * F.col("n") < 2 * size + 200)
        .withColumns({"weight": weight, "place": sample_rank})
        .filter(F.col("place") <= size)
        .select(*trips.drop("position").columns, "weight")
    )
