"""Column expressions shared by the analyses (all JVM-side, no Python UDFs)."""

from tiffin.functions.dates import (
    days_between,
    month_start,
    parse_iso_date,
    same_day_months_later,
)
from tiffin.functions.points import cashback, purchase_points, round_half_up_ratio

__all__ = [
    "cashback",
    "days_between",
    "month_start",
    "parse_iso_date",
    "purchase_points",
    "round_half_up_ratio",
    "same_day_months_later",
]
