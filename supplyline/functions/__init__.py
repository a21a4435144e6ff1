"""Column expressions shared by the jobs."""

from supplyline.functions.text import (
    WHITESPACE, blank, format_fixed4, given, is_decimal_digits, is_numeric, nz, parse_number,
    raw_given, strip,
)

__all__ = ["WHITESPACE", "blank", "format_fixed4", "given", "is_decimal_digits", "is_numeric",
           "nz", "parse_number", "raw_given", "strip"]
