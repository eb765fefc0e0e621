"""Strict numeric parsing and checks for finite values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtide.functions.columns import ColumnOrName, column

# Characters allowed in a space-padded decimal number. A plain cast would also accept "NaN", "1f",
# "0x1p3" and tabs; rejecting those with a character allowlist costs half as much as a regex.
_NUMBER_CHARACTERS = "0.123456789+-eE "


def is_finite(col: ColumnOrName) -> Column:
    """Return false for null, NaN and infinity, and true otherwise."""
    return F.coalesce(F.abs(column(col).cast("double")) < math.inf, F.lit(False))


def finite_or_null(col: ColumnOrName) -> Column:
    """Replace NaN and infinity with null so that aggregates ignore them."""
    return F.when(is_finite(col), column(col))


def is_number(text: ColumnOrName) -> Column:
    """Check whether a string is a finite decimal number with optional sign, point and exponent."""
    has_invalid_chars = F.ltrim(text, F.lit(_NUMBER_CHARACTERS)) != ""
    return ~has_invalid_chars & is_finite(column(text).try_cast("double"))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a string as a finite double, returning null if it is invalid."""
    return F.when(is_number(text), column(text).try_cast("double"))


def interpolate(start: Column, end: Column, fraction: Column) -> Column:
    """Linearly interpolate between ``start`` and ``end`` at the given fraction."""
    return start + (end - start) * fraction
