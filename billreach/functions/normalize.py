"""Column expressions that normalise the extract's dirty text.

The warehouse compares codes and ids after trimming and case-folding; these
helpers state each of those rules once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: Unicode White_Space plus the four
# information separators U+001C..U+001F.
_STRIP_PATTERN = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"
_BLANK_PATTERN = r"(?U)^[\s\x{1c}-\x{1f}]*$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_strip(c) -> Column:
    """Remove leading and trailing Unicode whitespace, like Python's strip()."""
    return F.regexp_replace(col_(c), _STRIP_PATTERN, "")


def is_blank(c) -> Column:
    """True when the value is null or only whitespace (tabs included)."""
    c = col_(c)
    return c.isNull() | c.rlike(_BLANK_PATTERN)


def promo_key(c) -> Column:
    """The promotion match key: UPPER(TRIM(id))."""
    return F.upper(F.trim(col_(c)))


def usable_promo_id(c) -> Column:
    """A promotion id that is not null, not blank and not the text 'null'."""
    c = col_(c)
    trimmed = F.trim(c)
    return c.isNotNull() & (trimmed != F.lit("")) & (F.lower(trimmed) != F.lit("null"))


def not_soft_deleted(c) -> Column:
    """COALESCE(UPPER(TRIM(del_ind)), 'N') <> 'Y'."""
    return F.coalesce(F.upper(F.trim(col_(c))), F.lit("N")) != F.lit("Y")


def numeric_id(c) -> Column:
    """Text id read as a number after trimming spaces; null when it is not one.

    ``decimal(38,0)`` keeps every digit of long ids and ignores leading zeros.
    """
    return F.nullif(F.trim(col_(c)), F.lit("")).try_cast("decimal(38,0)")


def empty_to_null(c) -> Column:
    """Null for null or the empty string, else the value unchanged."""
    return F.nullif(col_(c), F.lit(""))
