"""Number parsing and NaN handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional dot and fraction.
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes null; every other value is kept."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def parse_decimal_text(c) -> Column:
    """Double from text trimmed of spaces, or null unless it is a plain decimal.

    ``' 1.5 '`` gives 1.5; ``'1,5'``, ``'-'``, ``'NaN'``, empty text and null give null.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL_PATTERN), t.try_cast("double"))


def is_missing_text(c) -> Column:
    """True when text is null or empty after trimming spaces."""
    x = _col(c)
    return x.isNull() | (F.trim(x) == "")


def is_unparseable_text(c) -> Column:
    """True for present, non-empty text that is not a plain decimal number."""
    x = _col(c)
    return (~is_missing_text(x)) & (~F.trim(x).rlike(PLAIN_DECIMAL_PATTERN))
