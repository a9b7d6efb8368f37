"""Column expressions shared by the plans: time, text and money arithmetic."""

from marketlens.functions.money import (
    exact_mean,
    money,
    money_sum,
    percent_r2,
    ratio_r2,
    rounded_mean_money,
)
from marketlens.functions.text import title_case
from marketlens.functions.timestamps import (
    DAY_NAMES,
    MONTH_NAMES,
    day_name,
    floor_days,
    fractional_days,
    fractional_hours,
    micros_between,
    month_name,
    month_text,
    parse_timestamp,
)

__all__ = [
    "DAY_NAMES", "MONTH_NAMES", "day_name", "exact_mean", "floor_days", "fractional_days",
    "fractional_hours", "micros_between", "money", "money_sum", "month_name", "month_text",
    "parse_timestamp", "percent_r2", "ratio_r2", "rounded_mean_money", "title_case",
]
