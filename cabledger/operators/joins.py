"""Join helpers: size-checked broadcasts, a Bloom filter and null-safe join keys."""

from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabledger.storage import Storage, materialize

BROADCAST_LIMIT_SETTING = "spark.cabledger.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 16 * 1024 * 1024
FILTER_WORDS = 2**20


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a file-backed DataFrame if its input files fit the size limit.

    A larger DataFrame, or one without input files, gets no hint. Its join then shuffles both sides,
    and adaptive query execution splits the skewed partitions.
    """
    spark = df.sparkSession
    remaining_bytes = int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    storage = Storage(spark)
    files = df.inputFiles()
    for uri in files:
        remaining_bytes -= storage.size(unquote(uri))
        if remaining_bytes < 0:
            return df
    return F.broadcast(df) if files else df


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Force the next join with ``df`` to be a sort-merge join, regardless of size estimates.

    Spark estimates size from the compressed files, scaled down for pruned columns. Millions of
    narrow rows can be estimated at a few megabytes and then collected in full for a broadcast.
    """
    return df.hint("merge")


def materialize_lookup(summary: DataFrame, label: str) -> DataFrame:
    """Materialize a summary before joining it to trip-level data, and broadcast it if small.

    Spark estimates a summary's size from its input, so it would otherwise start shuffling the trips
    before discovering that the other side is tiny.
    """
    return broadcast_if_small(materialize(summary, label))


def prefilter_by_hash(df: DataFrame, row_hash: Column, hashes: DataFrame) -> DataFrame:
    """Keep rows whose 64-bit hash is in the single-column ``hashes``, plus some false positives.

    This narrows many wide rows down to candidates at scan time, before an exact comparison.
    The hashes are held in a Bloom filter of at most ``FILTER_WORDS`` words, so it can always be
    broadcast. The false positive rate climbs beyond about ten million hashes, but there are no
    false negatives and ``df`` is never shuffled.
    """

    def word_index(value: Column) -> Column:
        return value.bitwiseAND(FILTER_WORDS - 1)

    def bit_mask(value: Column) -> Column:
        offsets = (
            F.shiftright(value, shift).bitwiseAND(63).cast("int")
            for shift in (40, 48, 56)
        )
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("long"), offset)
            for offset in offsets
        )
        return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

    bloom_filter = hashes.groupBy(word_index(hashes[0]).alias("_word")).agg(
        F.bit_or(bit_mask(hashes[0])).alias("_bits")
    )
    all_bits_set = bit_mask(row_hash).bitwiseAND(F.bitwise_not("_bits")) == 0
    return df.join(
        F.broadcast(bloom_filter),
        (word_index(row_hash) == F.col("_word")) & all_bits_set,
        "left_semi",
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
