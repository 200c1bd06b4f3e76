"""Business classification rules. In each, unhandled nulls fall through to the last category."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from martwright.functions.dates import DELIVERED_AT, PROMISED_AT

# Minimum mean review scores for positive and neutral sentiment, and maximum installments in a short plan.
POSITIVE_FROM, NEUTRAL_FROM = 4, 3
MAX_SHORT_PLAN_INSTALLMENTS = 6


def delivery_status() -> Column:
    """Classify an order's delivery status. Full timestamps are compared, so an order can be late by 0 days."""
    delivered_at = col(DELIVERED_AT)
    return (
        when(delivered_at.isNull(), "not_delivered")
        .when(delivered_at <= col(PROMISED_AT), "on_time")
        .otherwise("late")
    )


def is_late() -> Column:
    """Check whether an order was delivered after its estimated date or without an estimate. Never null."""
    return delivery_status() == "late"


def sentiment(mean_score: Column) -> Column:
    """Map a mean review score to a sentiment label. Orders with no score are labelled negative."""
    return (
        when(mean_score >= POSITIVE_FROM, "positive")
        .when(mean_score >= NEUTRAL_FROM, "neutral")
        .otherwise("negative")
    )


def payment_segment(max_installments: Column) -> Column:
    """Segment an order by installment count. Orders with no payment are labelled `long_emi`."""
    return (
        when(max_installments == 1, "full_payment")
        .when(max_installments <= MAX_SHORT_PLAN_INSTALLMENTS, "short_emi")
        .otherwise("long_emi")
    )
