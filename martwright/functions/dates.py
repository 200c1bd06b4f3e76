"""Date and time expressions. Timestamps are TIMESTAMP_NTZ, so results do not depend on the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import datediff, expr, substring, to_date, year

PURCHASED_AT = "order_purchase_timestamp"
DELIVERED_AT = "order_delivered_customer_date"
PROMISED_AT = "order_estimated_delivery_date"


def moment(time: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. `lit` would shift the value by the Python process's time zone."""
    return expr(f"TIMESTAMP_NTZ '{time.isoformat()}'")


def format_month(time: Column | str) -> Column:
    """Format a date or timestamp as YYYY-MM."""
    return substring(to_date(time).cast("string"), 1, 7)


def order_date() -> Column:
    """Return the order's purchase date."""
    return to_date(PURCHASED_AT).alias("order_date")


def order_month() -> Column:
    """Return the order's purchase month."""
    return format_month(PURCHASED_AT).alias("order_month")


def order_year() -> Column:
    """Return the order's purchase year."""
    return year(PURCHASED_AT).alias("order_year")


def delivery_days() -> Column:
    """Return the number of calendar days between an order's purchase and delivery."""
    return datediff(DELIVERED_AT, PURCHASED_AT).alias("actual_delivery_days")
