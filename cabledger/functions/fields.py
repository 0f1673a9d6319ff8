"""Strict CSV field parsing and validation, shared by the readers and the delivery audits.

Spark's built-in casts are lenient: they trim whitespace and accept ``NaN``, ``1e5`` or a date with
no time. The feeds never produce these, so such fields are malformed and must be rejected.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabledger.feeds import DOUBLE, INT, STRING, TIMESTAMP

# The format of each type in the feeds. The subsequent cast rejects overflow and invalid dates.
TYPE_PATTERNS = {
    INT: r"[+-]?[0-9]++",
    DOUBLE: r"[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)",
    TIMESTAMP: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
    STRING: r"[^,]*+",
}


def parse_field(column: str, dtype: str, skip_check_when: str = "false") -> Column:
    """Parse a string column as ``dtype``, returning null for empty or invalid values.

    The format check is skipped for rows where the SQL condition ``skip_check_when`` is true.
    """
    if dtype == STRING:
        return F.expr(f"nullif({column}, '')")
    is_valid = f"{skip_check_when} OR {_matches_type_pattern(column, dtype)}"
    return F.expr(
        f"CASE WHEN {is_valid} THEN try_cast(nullif({column}, '') AS {dtype}) END"
    )


def is_valid_value(column: str, dtype: str) -> Column:
    """Check that the string in ``column``, which must not be null, parses as ``dtype``."""
    if dtype == DOUBLE:
        # Every decimal number has a nearest double, so the expensive cast can be skipped.
        return F.expr(_matches_type_pattern(column, dtype))
    return parse_field(column, dtype).isNotNull()


def is_well_formed_line(line: str, dtypes: Iterable[str]) -> Column:
    """Check that a line has one field per type, each empty or matching that type's pattern."""
    line_pattern = ",".join(f"(?:{TYPE_PATTERNS[dtype]})?+" for dtype in dtypes)
    return F.col(line).rlike(rf"\A{line_pattern}\z")


def split_fields(line: str | Column) -> Column:
    """Split a line into fields. The feeds never quote values, so every comma is a delimiter."""
    return F.split(line, ",")


def _matches_type_pattern(column: str, dtype: str) -> str:
    return rf"{column} RLIKE r'\A{TYPE_PATTERNS[dtype]}\z'"
