"""Finite-value checks, rounding and linear interpolation."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tolerance for floating-point error caused by nondeterministic summation order across partitions.
TOLERANCE = 1e-9


def is_finite(value: Column | str) -> Column:
    """Return true for finite values, false for NaN and infinity, and null for null input."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    value_col = F.col(value) if isinstance(value, str) else value
    return F.when(is_finite(value_col), value_col)


def round_half_away(value: Column | str, places: int = 2) -> Column:
    """Round to ``places`` decimals. Values within ``TOLERANCE`` of a tie round away from zero.

    The mean of 60.01 and 60.02 is slightly below 60.015 in floating point. The tolerance ensures
    it rounds to 60.02 regardless of how the sum was partitioned.
    """
    value_col = F.col(value) if isinstance(value, str) else value
    scale = 10.0**places
    scaled_magnitude = F.floor(F.abs(value_col) * scale + (0.5 + TOLERANCE * scale))
    has_fraction = F.abs(value_col) < 2.0**52 / scale
    return F.when(
        has_fraction, F.signum(value_col).cast("long") * scaled_magnitude / scale
    ).otherwise(value_col)


def lerp(start_value: Column, end_value: Column, fraction: Column) -> Column:
    """Linearly interpolate from ``start_value`` to ``end_value`` by ``fraction``."""
    return start_value + (end_value - start_value) * fraction
