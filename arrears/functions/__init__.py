"""Column expressions shared by every layer; all built-in, all JVM-side."""

from arrears.functions.clock import (IST_OFFSET_MINUTES, SESSION_OFFSET_MINUTES, month_start, offset_minutes,
                                     to_ist, whole_months_between)
from arrears.functions.measures import any_flag, code_is, count_when, flag, mean, rel_change, safe_div, sum_when
from arrears.functions.parse import (blank_null, parse_date, parse_decimal, parse_integer, parse_money,
                                     parse_timestamp)

__all__ = [
    "IST_OFFSET_MINUTES", "SESSION_OFFSET_MINUTES", "month_start", "offset_minutes", "to_ist",
    "whole_months_between", "any_flag", "code_is", "count_when", "flag", "mean", "rel_change", "safe_div",
    "sum_when", "blank_null", "parse_date", "parse_decimal", "parse_integer", "parse_money", "parse_timestamp",
]
