"""Exact decimal arithmetic for monetary amounts and counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

TOTAL_TYPE = "decimal(28,2)"


def item_total() -> Column:
    """Return price plus freight for an order item, or null if either is null."""
    return expr(f"CAST(price + freight_value AS {TOTAL_TYPE})")


def total(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def coalesce_zero(value: Column | str) -> Column:
    """Replace a null count or amount with 0."""
    return coalesce(value, lit(0))


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning 0 if there are no non-null values."""
    return coalesce_zero(total(amount))


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions as doubles, returning null if the denominator is 0."""
    return expr(f"try_divide(double({numerator}), double({denominator}))")


def rounded_mean(amount: str, count: str, places: int = 2, digits: int = 28) -> Column:
    """Return `amount / count` (both SQL expressions) as decimal(digits, places), or null if the count is 0.

    Rounds half away from zero. Spark rounds the decimal division itself, to a scale as low as 6 if the amount
    has maximum precision, which can cause double-rounding errors. Casting the amount to a lower precision
    leaves a scale of 16, enough for an exact result with any count below 10^14.
    """
    quotient = f"try_divide(CAST({amount} AS DECIMAL(24, 2)), bigint({count}))"
    return expr(f"CAST({quotient} AS DECIMAL({digits}, {places}))")


def percentage(numerator: str, denominator: str, places: int) -> Column:
    """Return the ratio of two SQL expressions as a percentage rounded half up, or null if the denominator is 0."""
    return rounded_mean(f"100 * ({numerator})", denominator, places, digits=3 + places)
