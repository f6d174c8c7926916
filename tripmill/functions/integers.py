"""Integer division without conversion to floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide by a positive divisor, rounding down."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide by a positive divisor, rounding up."""
    return floor_div(dividend + (divisor - 1), divisor)
