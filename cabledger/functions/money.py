"""Exact arithmetic on money and distance, which have at most two decimal places in the feeds.

A plain sum of doubles depends on summation order, and therefore on partitioning. Whole numbers of
hundredths sum exactly in a double up to 2**53, beyond which the result could not represent cents
anyway. Unlike decimals, doubles stay on Spark's primitive aggregation path, and unlike integers,
they cannot fail the job by overflowing on an extreme outlier.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_hundredths(amount: str | Column) -> Column:
    """Convert an amount to a whole number of cents or hundredths of a mile."""
    if isinstance(amount, str):
        return F.expr(f"rint({amount} * 100D)")
    return F.rint(amount * 100.0)


def from_hundredths(hundredths: str | Column) -> Column:
    """Convert hundredths back to the original unit."""
    if isinstance(hundredths, str):
        return F.expr(f"{hundredths} / 100")
    return hundredths / 100


def exact_sum(amount: str | Column) -> Column:
    """Sum the non-null amounts exactly to the cent, returning null if there are none."""
    return from_hundredths(F.sum(to_hundredths(amount)))


def exact_mean(amount: str | Column) -> Column:
    """Average the non-null amounts using an exact sum, returning null if there are none."""
    return from_hundredths(F.avg(to_hundredths(amount)))


def has_plausible_distance() -> Column:
    """Check that a trip covers over 0 and at most 100 miles, as expected with a working meter."""
    return F.expr("trip_distance > 0 AND trip_distance <= 100")
