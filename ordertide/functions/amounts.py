"""Arithmetic on amounts, which may be NaN, infinite or of very different magnitudes."""

from __future__ import annotations

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, reflect, rint, when

# Absolute tolerance for comparing totals.
TOLERANCE = 0.0001

# At or above this magnitude, a double is far too imprecise to represent cents.
_LARGEST_EXACT_AMOUNT = 1e15


def is_finite(amount: Column) -> Column:
    """Return false for either infinity and for NaN, which Spark orders above infinity."""
    return F.abs(amount) < math.inf


def finite_or_zero(amount: Column) -> Column:
    """Return the amount, or 0 if it is null, NaN or infinite."""
    return when(is_finite(amount), amount).otherwise(0.0)


def to_cents(amount: Column) -> Column:
    """Convert the amount's shortest decimal representation to cents, rounding half away from zero.

    Returns null if the amount is not finite or is too large for cent precision. Most amounts are
    already whole cents and take a fast path that avoids conversion through a decimal string.
    """
    scaled = rint(amount * 100)
    is_whole_cents = (F.abs(scaled) < _LARGEST_EXACT_AMOUNT) & (scaled / 100 == amount)
    rounded = amount.cast("decimal(18,2)") * 100
    return (
        when(is_whole_cents, scaled.cast("long"))
        .when(F.abs(amount) < _LARGEST_EXACT_AMOUNT, rounded.cast("long"))
        .cast("decimal(18,0)")
    )


def sum_where(condition: Column, amount: Column) -> Column:
    """Sum the amounts that satisfy ``condition``, returning 0 if none do."""
    return F.sum(when(condition, amount).otherwise(0.0))


def totals_match(left: Column, right: Column) -> Column:
    """Check whether two totals are within tolerance, both NaN, or the same infinity."""
    return (left == right) | (F.abs(left - right) <= TOLERANCE)


def format_amount(amount: Column) -> Column:
    """Format ``amount`` as its shortest round-trip string, such as ``12.0`` or ``1.25E7``.

    Before Java 19, casting to string can produce extra digits: 2e23 becomes
    1.9999999999999998E23. Decimals of up to 15 digits map to distinct doubles, so only longer or
    subnormal results fall back to the exact Jackson number writer bundled with Spark.
    """
    amount_str = amount.cast("string")
    is_cast_safe = (length(amount_str) <= 16) & (
        (amount == 0) | (F.abs(amount) >= sys.float_info.min)
    )
    writer_class = lit("com.fasterxml.jackson.core.io.NumberOutput")
    exact_str = reflect(writer_class, lit("toString"), amount, lit(True))
    return when(is_cast_safe, amount_str).when(amount.isNotNull(), exact_str)
