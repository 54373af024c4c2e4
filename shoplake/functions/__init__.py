"""Column functions: calendar and durations, text cleaning, money and labels."""

from shoplake.functions.calendar import (
    clock_seconds,
    combine_date_time,
    days_since,
    delivery_delay,
    elapsed_time,
    month_year_label,
    overdue_flag,
    parse_us_date,
    utc_date,
    utc_hour,
    weekday_name,
    weekday_number,
    weekend_flag,
)
from shoplake.functions.measures import money, money_sum, quartile_label, repeat_customer_flag, tier
from shoplake.functions.text import clean_column_name, clean_text, fold_accents, normalized_names, strip_special_characters

__all__ = [
    "clean_column_name",
    "clean_text",
    "clock_seconds",
    "combine_date_time",
    "days_since",
    "delivery_delay",
    "elapsed_time",
    "fold_accents",
    "money",
    "money_sum",
    "month_year_label",
    "normalized_names",
    "overdue_flag",
    "parse_us_date",
    "quartile_label",
    "repeat_customer_flag",
    "strip_special_characters",
    "tier",
    "utc_date",
    "utc_hour",
    "weekday_name",
    "weekday_number",
    "weekend_flag",
]
