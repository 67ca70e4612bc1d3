"""Column expressions for ratios and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Adds a few ULPs so that ties left just short by floating-point error still round away from zero.
_TIE_ADJUSTMENT_FACTOR = 1 + 2.0**-50


def column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def ratio(numerator: Column | str, divisor: Column | str) -> Column:
    """Divide without rounding, returning null if either operand is null or the divisor is zero."""
    return F.try_divide(
        column(numerator).cast("double"), column(divisor).cast("double")
    )


def ratio_or_zero(numerator: Column | str, divisor: Column | str) -> Column:
    """Divide without rounding, returning 0 if the result is undefined."""
    return F.coalesce(ratio(numerator, divisor), F.lit(0.0))


def count_or_zero(value: Column | str) -> Column:
    """Cast a count to long, replacing null with 0."""
    return F.coalesce(column(value), F.lit(0)).cast("long")


def holds(condition: Column) -> Column:
    """Return the condition as a non-nullable boolean, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def round_half_up(value: Column | str, decimals: int) -> Column:
    """Round a double, with ties going away from zero as they would in exact arithmetic.

    The built-in ``round`` allocates a BigDecimal per row and rounds down values such as
    0.12344999999999999, which is the tie 0.12345 with floating-point error.
    """
    scale = 10.0**decimals
    # Tiny negative values round to -0.0; adding zero normalizes that to 0.0.
    return F.rint(column(value) * scale * _TIE_ADJUSTMENT_FACTOR) / scale + 0.0


def median_of_sorted(values: Column | str) -> Column:
    """Return the median of a sorted array, or null if it is empty."""
    size = F.size(values)
    return (
        F.get(values, F.shiftright(size - 1, 1)) + F.get(values, F.shiftright(size, 1))
    ) / 2
