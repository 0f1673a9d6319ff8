"""Row fingerprints and order-independent checksums."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(columns: Iterable[str], seed: int = 0) -> Column:
    """Return a null-safe 64-bit hash. Plain ``xxhash64`` collides on (1, null) and (null, 1)."""
    hash_args = ", ".join(f"{name} IS NULL, {name}" for name in columns)
    return F.expr(f"xxhash64({seed}, {hash_args})")


def checksum(columns: Iterable[str]) -> Column:
    """Aggregate rows into an order-independent checksum.

    Fingerprints are summed because pairs of duplicate rows would cancel out under XOR.
    """
    return F.sum(fingerprint(columns).cast("decimal(28)"))
