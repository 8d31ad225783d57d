"""Column expressions: built-in Spark functions only, so they stay in codegen."""

from fieldflow.functions.text import (
    commercial_order_number,
    fix_crew_prefix,
    lenient_long,
    occurrence_order_number,
    strip_space,
)
from fieldflow.functions.times import (
    add_months_keep_time,
    calendar_month,
    day_bucket,
    minutes_between,
    month_bucket,
    parse_feed_time,
    quarter_ordinal,
    round_half_even_or,
    weekday_monday0,
    whole_minutes_between,
)

__all__ = [
    "add_months_keep_time", "calendar_month", "commercial_order_number", "day_bucket",
    "fix_crew_prefix", "lenient_long", "minutes_between", "month_bucket",
    "occurrence_order_number", "parse_feed_time", "quarter_ordinal", "round_half_even_or",
    "strip_space", "weekday_monday0", "whole_minutes_between",
]
