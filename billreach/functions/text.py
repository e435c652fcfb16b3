"""Small text rules: masking and address checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from billreach.functions.normalize import col_, is_blank

# local@domain.tld: no '@' or whitespace in any part, one '@', a later dot,
# and at most one trailing newline, with Unicode-aware whitespace.
EMAIL_PATTERN = r"(?U)\A[^@\s\x{1c}-\x{1f}]+@[^@\s\x{1c}-\x{1f}]+\.[^@\s\x{1c}-\x{1f}]+\n?\z"


def last4(c) -> Column:
    """Last four characters, the whole value when shorter, ``''`` when null."""
    return F.right(F.coalesce(col_(c).cast("string"), F.lit("")), F.lit(4))


def email_valid(c) -> Column:
    """True for a well-formed ``local@domain.tld``; null and empty are false."""
    return F.coalesce(col_(c).rlike(EMAIL_PATTERN), F.lit(False))


def missing_field_errors(fields: list[str]) -> Column:
    """Ordered ``Missing required field: <name>`` errors for null or blank fields."""
    checks = [F.when(is_blank(F.col(f).cast("string")), F.lit(f"Missing required field: {f}")) for f in fields]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())
