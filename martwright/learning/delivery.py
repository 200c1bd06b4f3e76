"""Predict delivery duration and late-delivery risk at purchase time.

An order's delivery time is set by its slowest parcel, and a parcel's time depends mostly on distance plus seller,
destination and seasonal effects. These effects are target-encoded as smoothed mean delays, which scales to any
number of sellers with one aggregation and one join. A small linear model then combines the features.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    month,
    when,
)

from martwright.analytics.distances import add_coordinates
from martwright.functions.amounts import coalesce_zero
from martwright.functions.dates import (
    DELIVERED_AT,
    PROMISED_AT,
    PURCHASED_AT,
    delivery_days,
    moment,
    order_date,
)
from martwright.functions.geo import distance_km
from martwright.functions.labels import is_late
from martwright.learning.linear import fit_logistic_regression, fit_linear_regression
from martwright.operators.joins import skew_join
from martwright.runtime.scratch import materialize, materialize_and_measure

# Target encoding smoothing: a group's mean delay is shrunk toward 0 unless it has many more parcels than this.
PRIOR_PARCELS = 5

# Order-level features aggregated from parcels. Travel times and delays are in days relative to the mean delivery time.
PARCEL_FEATURE_EXPRS = {
    "slowest_parcel": "max(travel_days + seller_id_delay)",
    "typical_parcel": "avg(travel_days + seller_id_delay)",
    "longest_way": "max(travel_days)",
    "destination_delay": "avg(customer_state_delay)",
    "season_delay": "avg(purchase_month_delay)",
    "parcels": "ln(count(*))",
    "weight": "log1p(greatest(sum(grams), 0))",
    "handling_allowance": "max(handling_days)",
}
FEATURE_COLUMNS = (*PARCEL_FEATURE_EXPRS, "promised_days")


@dataclass(frozen=True)
class ClipBounds:
    """Feature clipping bounds in days, so outliers such as a lost parcel or a mistyped year cannot skew the fit."""

    delay: tuple[float, float] = (-10, 10)
    handling_days: tuple[float, float] = (0, 30)
    promised_days: tuple[float, float] = (-30, 180)


def build_order_features(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    centroids: DataFrame,
    cutoff: datetime,
    bounds: ClipBounds = ClipBounds(),
) -> DataFrame:
    """Materialize one feature row per delivered order that is `training` data or was placed on or after `cutoff`.

    Training orders were purchased and delivered before the cutoff. Only their outcomes are used in the features.
    """
    is_training = (col(PURCHASED_AT) < moment(cutoff)) & (
        col(DELIVERED_AT) < moment(cutoff)
    )
    eligible_orders = orders.dropna(
        subset=[PURCHASED_AT, DELIVERED_AT, PROMISED_AT]
    ).withColumn("training", is_training)
    eligible_orders = eligible_orders.filter(
        col("training") | (col(PURCHASED_AT) >= moment(cutoff))
    )
    deliveries = skew_join(
        eligible_orders,
        add_coordinates(customers, centroids, "customer"),
        "customer_id",
    ).select(
        "order_id",
        "training",
        delivery_days(),
        is_late().alias("is_late"),
        order_date(),
        _clip(datediff(PROMISED_AT, PURCHASED_AT), *bounds.promised_days).alias(
            "promised_days"
        ),
        "customer_state",
        "customer_lat",
        "customer_lng",
    )
    deliveries = materialize(deliveries)
    parcels = skew_join(
        _build_parcels(items, products, sellers, centroids),
        deliveries,
        "order_id",
        "inner",
    ).select(
        "order_id",
        "training",
        "actual_delivery_days",
        "seller_id",
        "customer_state",
        "grams",
        month("order_date").alias("purchase_month"),
        _clip(datediff("ship_by", "order_date"), *bounds.handling_days).alias(
            "handling_days"
        ),
        distance_km("seller_lat", "seller_lng", "customer_lat", "customer_lng").alias(
            "km"
        ),
    )
    aggregates = (
        F.expr(f"{expr} AS {name}") for name, expr in PARCEL_FEATURE_EXPRS.items()
    )
    features = deliveries.join(
        _add_historical_delays(parcels, bounds).groupBy("order_id").agg(*aggregates),
        "order_id",
        "left",
    )
    return materialize(
        features.select(
            "order_id", "training", "actual_delivery_days", "is_late", *FEATURE_COLUMNS
        ).fillna(0)
    )


def predict_delivery_days(features: DataFrame, extrapolate: bool = False) -> DataFrame:
    """Return `predicted_days` for each non-training order. Predictions are null if there is no training data.

    The target is log-transformed, so the model fits typical deliveries rather than the long tail.
    Unless `extrapolate` is set, predictions are clipped to the range seen in training.
    """
    training, min_label, max_label = _build_training_set(
        features, log1p(greatest("actual_delivery_days", lit(0)))
    )
    log_days = lit(min_label).cast("double")
    if min_label != max_label:
        prediction = fit_linear_regression(training, FEATURE_COLUMNS)
        log_days = (
            prediction if extrapolate else _clip(prediction, min_label, max_label)
        )
    predicted_days = expm1(log_days).alias("predicted_days")
    return features.filter("NOT training").select(
        "order_id", "actual_delivery_days", predicted_days
    )


def predict_lateness(features: DataFrame) -> DataFrame:
    """Return `late_risk` for each non-training order. Predictions are null if there is no training data."""
    training, min_label, max_label = _build_training_set(
        features, col("is_late").cast("double")
    )
    risk = (
        lit(min_label).cast("double")
        if min_label == max_label
        else fit_logistic_regression(training, FEATURE_COLUMNS)
    )
    return features.filter("NOT training").select(
        "order_id", "is_late", risk.alias("late_risk")
    )


def _clip(value: Column, lower: float, upper: float) -> Column:
    """Clip the value to [lower, upper]. Nulls map to the lower bound."""
    return least(greatest(value, lit(lower)), lit(upper))


def _build_parcels(
    items: DataFrame, products: DataFrame, sellers: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Aggregate items into one parcel per order and seller, with its weight, shipping deadline and origin."""
    parcels = (
        skew_join(items, products, "product_id")
        .groupBy("order_id", "seller_id")
        .agg(
            F.expr("sum(double(product_weight_g)) AS grams"),
            F.max("shipping_limit_date").alias("ship_by"),
        )
    )
    return skew_join(
        parcels, add_coordinates(sellers, centroids, "seller"), "seller_id"
    )


def _add_historical_delays(parcels: DataFrame, bounds: ClipBounds) -> DataFrame:
    """Add each parcel's distance-based travel days and the smoothed mean delay for its seller, state and month."""
    training_days = "IF(training, actual_delivery_days, NULL)"
    parcels, stats = materialize_and_measure(
        parcels,
        usual_days=F.expr(f"coalesce(avg({training_days}), 0)"),
        usual_km=F.expr("coalesce(avg(IF(training, km, NULL)), 0)"),
        days_per_km=F.expr(f"coalesce(regr_slope({training_days}, round(km)), 0)"),
    )
    delay = col("actual_delivery_days") - stats["usual_days"] - col("travel_days")
    parcels = parcels.withColumn(
        "travel_days",
        coalesce_zero((col("km") - stats["usual_km"]) * stats["days_per_km"]),
    )
    parcels = parcels.withColumn(
        "delay", when(col("training"), _clip(delay, *bounds.delay)).otherwise(0)
    )

    result = parcels
    for group_col in ("seller_id", "customer_state", "purchase_month"):
        delay_stats = (
            parcels.filter("training")
            .groupBy(group_col)
            .agg(F.sum("delay").alias("delays"), count("*").alias("seen"))
        )
        # Leave-one-out encoding: exclude each training parcel from its own group mean to avoid target leakage.
        encoded_delay = F.expr(
            f"coalesce((delays - delay) / (seen - int(training) + {PRIOR_PARCELS}), 0)"
        )
        result = (
            skew_join(result, delay_stats, group_col)
            .withColumn(f"{group_col}_delay", encoded_delay)
            .drop("delays", "seen")
        )
    return result


def _build_training_set(
    features: DataFrame, label: Column
) -> tuple[DataFrame, float | None, float | None]:
    """Return the labelled training rows and their minimum and maximum label."""
    training = features.filter("training").withColumn("label", label)
    return training, *training.agg(F.min("label"), F.max("label")).first()
