"""Exact arithmetic on monetary amounts. Sums stay decimal, and rounding is half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

AMOUNT_TYPE = DecimalType(8, 2)
TOTAL_TYPE = DecimalType(18, 2)
CONTROL_TOTAL_TYPE = DecimalType(28, 2)

Number = Decimal | int | float | str


def decimal_lit(value: Number) -> Column:
    """Create a decimal literal. A float literal would promote the whole expression to binary floating point."""
    return F.lit(Decimal(str(value)))


def to_minor_units(value: Column, scale_factor: int) -> Column:
    """Convert a decimal of up to 15 digits to exact integer minor units, which are much cheaper to compute with."""
    return F.rint(value.cast("double") * scale_factor).cast("long")


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def sum_amount(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Return the unrounded quotient as a double, or null if the divisor is zero."""
    return F.try_divide(dividend.cast("double"), divisor)


def mean(amount: Column | str) -> Column:
    """Average the non-null amounts using their exact sum, so the result doesn't depend on row order."""
    return safe_divide(F.sum(amount), F.count(amount))


def rounded_ratio(
    dividend: Column, divisor: Column, result_type: DecimalType
) -> Column:
    """Divide an amount or count by a count, rounding in decimal arithmetic. Returns null if the divisor is zero."""
    return F.try_divide(dividend.cast(DecimalType(20, 2)), divisor).cast(result_type)
