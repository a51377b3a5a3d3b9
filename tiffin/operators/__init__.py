"""Reusable DataFrame operators: grain collapsing, dimension and membership joins, ranking."""

from tiffin.operators.joins import (
    UNITS,
    first_join_dates,
    match_memberships,
    member_on_day,
    memberships,
    purchase_units,
    with_listed_price,
    with_listings,
    with_rules,
)
from tiffin.operators.ranking import (
    count_rows_before,
    expand_units,
    join_days,
    keep_extreme_day,
    keep_group_max,
    rank_days_newest_first,
    spread_by_day,
    rows_before_by_value,
    top_n,
    top_with_ties,
)

__all__ = [
    "UNITS",
    "count_rows_before",
    "expand_units",
    "first_join_dates",
    "join_days",
    "keep_extreme_day",
    "keep_group_max",
    "match_memberships",
    "member_on_day",
    "memberships",
    "purchase_units",
    "rank_days_newest_first",
    "spread_by_day",
    "rows_before_by_value",
    "top_n",
    "top_with_ties",
    "with_listed_price",
    "with_listings",
    "with_rules",
]
