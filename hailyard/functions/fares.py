"""The dynamic fare formula and the demand bands that determine its multiplier."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from hailyard.functions.money import Number, decimal_lit

# Fare components: a flat charge, a per-kilometre rate and a per-minute rate.
FLAT_CHARGE = Decimal("5.00")
PER_KM = Decimal("1.50")
PER_MINUTE = Decimal("0.20")

# Trip start hours for the peak and normal demand bands (all other hours are low), and each band's fare multiplier.
PEAK_HOURS = (7, 8, 9, 17, 18, 19)
NORMAL_HOURS = (10, 11, 12, 13, 14, 15, 16, 20, 21, 22)
DEMAND_FACTORS = {
    "peak": Decimal("1.50"),
    "normal": Decimal("1.00"),
    "low": Decimal("0.80"),
}

FARE_TYPE = DecimalType(10, 2)
FACTOR_TYPE = DecimalType(3, 2)


def dynamic_fare(
    distance_km: Column,
    minutes: Column,
    factor: Column | Number,
    result_type: DecimalType = FARE_TYPE,
) -> Column:
    """Compute the fare: round the subtotal to cents, multiply by the demand factor and round to cents again.

    Distance and factor are rounded to two decimal places. Returns null if an input is null or an amount overflows
    `result_type`.
    """
    factor = factor if isinstance(factor, Column) else decimal_lit(factor)
    subtotal = (
        decimal_lit(FLAT_CHARGE)
        + decimal_lit(PER_KM) * distance_km.try_cast(FARE_TYPE)
        + decimal_lit(PER_MINUTE) * minutes
    )
    return (subtotal.try_cast(result_type) * factor.try_cast(FACTOR_TYPE)).try_cast(
        result_type
    )


def _select_by_demand_band(
    start: Column | str, peak: object, normal: object, low: object
) -> Column:
    hour = F.hour(start)
    return (
        F.when(hour.isin(*PEAK_HOURS), peak)
        .when(hour.isin(*NORMAL_HOURS), normal)
        .otherwise(low)
    )


def demand_band(start: Column | str) -> Column:
    """Classify a trip's start hour as `peak`, `normal` or `low`."""
    return _select_by_demand_band(start, *DEMAND_FACTORS)


def demand_factor(start: Column | str) -> Column:
    """Return the fare multiplier for the demand band in which a trip starts."""
    return _select_by_demand_band(start, **DEMAND_FACTORS).cast(FACTOR_TYPE)
