"""Exact sums and means of amount and distance columns, referenced by name.

These values are stored as doubles but have two decimal places. Floating-point sums depend on row
order, so values are scaled to whole hundredths ("cents") before summing. The scaled values remain
doubles: they are exact as long as the result can represent individual cents, are much cheaper than
decimals, and can hold very large meter readings.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_CENTS_SQL = "rint({} * 100)"
# Larger values are meter errors. Sum them separately to preserve the precision of normal values.
_OUTLIER_THRESHOLD = 1e9
_MAX_EXACT_CENTS = 2**53


def to_cents(amount: str) -> Column:
    """Convert an amount to a whole number of cents."""
    return F.expr(_CENTS_SQL.format(amount))


def row_total_cents(*amounts: str) -> Column:
    """Sum the given columns row-wise in cents, treating nulls as 0."""
    return F.expr(
        " + ".join(f"coalesce({_CENTS_SQL.format(amount)}, 0)" for amount in amounts)
    )


def from_cents(cents: Column | str) -> Column:
    """Convert cents back to the original unit, as the nearest double."""
    return F.expr(f"{cents} / 100") if isinstance(cents, str) else cents / 100


def sum_cents(amount: str) -> Column:
    """Sum a column in cents, ignoring nulls. Return null if there are no values."""
    return F.expr(_sum_cents_sql(amount))


def exact_sum(amount: str) -> Column:
    """Sum a column exactly to the cent, ignoring nulls. Return null if there are no values."""
    return from_cents(_sum_cents_sql(amount))


def exact_sum_or_zero(amount: str) -> Column:
    """Sum a column like `exact_sum`, but return 0 if there are no values."""
    return from_cents(f"coalesce({_sum_cents_sql(amount)}, 0)")


def exact_mean(amount: str) -> Column:
    """Average a column to two decimals, rounding half away from zero; null if it has no values."""
    return rounded_mean(_sum_cents_sql(amount), f"count({amount})")


def rounded_mean(cents: str, count: str) -> Column:
    """Compute `exact_mean` from SQL expressions for a sum in cents and a count."""
    # DIV truncates toward zero, so add half a cent away from zero first.
    rounding_offset = f"if({cents} < 0, -{count}, {count})"
    exact_sql = f"(2 * bigint({cents}) + {rounding_offset}) DIV (2 * {count})"
    approx_sql = f"rint(try_divide({cents}, {count}))"
    return from_cents(
        f"if(abs({cents}) <= {_MAX_EXACT_CENTS}, {exact_sql}, {approx_sql})"
    )


def _sum_cents_sql(amount: str) -> str:
    cents = _CENTS_SQL.format(amount)
    is_outlier = f"abs({amount}) > {_OUTLIER_THRESHOLD:e}"
    return f"(sum(if({is_outlier}, 0, {cents})) + sum(if({is_outlier}, {cents}, 0)))"
