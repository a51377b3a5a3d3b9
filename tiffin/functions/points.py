"""Exact loyalty-point arithmetic.

A purchase earns ``price / spend_per_point`` points, where the rate is rupees of list
price per point. Points are never floored; they are rounded half up (away from zero)
to four decimal places, and cashback is ``points / points_per_cashback`` rounded the
same way. Floating point would make sums depend on row order, so everything stays in
DECIMAL and the rounding is decided on an exact integer quotient and remainder.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

POINT_SCALE = 4
POINTS_TYPE = "decimal(38,4)"


def decimal_literal(value) -> Column:
    """A DECIMAL literal for a Python number, built from its text so 2.5 stays exactly 2.5."""
    return F.lit(Decimal(str(value)))


def round_half_up_ratio(numerator: Column, denominator: Column, scale: int = POINT_SCALE) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` places, exactly.

    ``numerator * 10^scale`` is divided by the denominator with Spark's integral ``div``
    (exact on decimals, truncating toward zero) and the exact remainder decides whether
    the last digit rounds away from zero. No intermediate rounding can push a quotient
    ending in ...4999 over the half, whatever the rate. NULL when either side is NULL or
    the denominator is 0.
    """
    shifted = (numerator.cast("decimal(38,4)") * F.lit(10**scale)).cast("decimal(38,4)")
    den = denominator.cast("decimal(38,4)")
    safe_den = F.when(den != 0, den)
    truncated = F.call_function("div", shifted, safe_den)
    remainder = shifted % safe_den
    away_from_zero = F.signum(shifted) * F.signum(safe_den)
    bump = F.when(F.abs(remainder) * 2 >= F.abs(safe_den), away_from_zero).otherwise(F.lit(0.0))
    units = (truncated + bump.cast("long")).cast("decimal(38,0)")
    return (units * F.lit(Decimal(1).scaleb(-scale))).cast(f"decimal(38,{scale})")


def point_units(price: Column, spend_per_point: Column) -> Column:
    """Points one unit earns, as an exact BIGINT count of 1/10000 points.

    ``price * 10^8`` divided by the rate in 1/10000 rupees, rounded half away from zero
    by the exact remainder: pure long arithmetic, so it stays in generated code on the
    fact side. Sums of these integers are exact; ``units_to_points`` converts a sum once.
    Overflow (a price above 9 * 10^10 rupees) raises under ANSI mode rather than
    wrapping. NULL without a price, a rate, or with a zero rate.
    """
    numerator = price.cast("long") * F.lit(10 ** (2 * POINT_SCALE))
    rate_units = (spend_per_point * F.lit(10**POINT_SCALE)).cast("long")
    den = F.when(rate_units != 0, rate_units)
    truncated = F.call_function("div", numerator, den)
    remainder = numerator % den
    away_from_zero = (F.signum(numerator) * F.signum(den)).cast("long")
    bump = F.when(F.abs(remainder) * 2 >= F.abs(den), away_from_zero).otherwise(F.lit(0).cast("long"))
    return truncated + bump


def flat_units(points_per_rupee) -> int:
    """1/10000 points that each rupee of list price earns at a flat rate such as 0.5."""
    return int(Decimal(str(points_per_rupee)).scaleb(POINT_SCALE))


def units_to_points(units: Column) -> Column:
    """A BIGINT count of 1/10000 points as DECIMAL(38,4) points."""
    return (units.cast("decimal(38,0)") * F.lit(Decimal(1).scaleb(-POINT_SCALE))).cast(POINTS_TYPE)


def purchase_points(price: Column, spend_per_point: Column) -> Column:
    """Points one purchase earns: price / rate, rounded half up to 4 places.

    NULL when the dish has no rule, the price is NULL or the rate is 0.
    """
    return round_half_up_ratio(price, spend_per_point, POINT_SCALE)


def cashback(points: Column, points_per_cashback=2.5) -> Column:
    """Cashback for a point total: points / points_per_cashback, rounded half up to 4 places."""
    return round_half_up_ratio(points, decimal_literal(points_per_cashback), POINT_SCALE)
