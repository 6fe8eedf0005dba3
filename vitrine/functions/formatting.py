"""Brazilian display text for money, whole numbers and percentages.

All three are Column expressions built on ``format_number``, which rounds
half to even on the exact stored value, so the texts match what a person
formatting the same numbers in Python would see. A NULL value gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def brl(value: Column) -> Column:
    """Money: 1234567.891 -> 'R$ 1.234.567,89'; a negative value keeps its sign."""
    us = F.format_number(value, 2)  # '1,234,567.89'
    return F.concat(F.lit("R$ "), F.translate(us, ",.", ".,"))


def intbr(value: Column) -> Column:
    """Whole number truncated toward zero: 1234.9 -> '1.234'."""
    return F.translate(F.format_number(value.cast("long"), 0), ",", ".")


def pct(value: Column) -> Column:
    """Percentage with one decimal and a decimal point: 0.25 -> '+0.2%',
    0 -> '0.0%', -3.26 -> '-3.3%'. '+' only above zero."""
    sign = F.when(value > F.lit(0), F.lit("+")).otherwise(F.lit(""))
    one_decimal = F.call_function("format_number", value.cast("double"), F.lit("0.0"))
    return F.concat(sign, one_decimal, F.lit("%"))
