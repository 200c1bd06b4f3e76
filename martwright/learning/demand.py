"""Forecast weekly unit sales per category with a linear trend.

Trends in low-volume categories are mostly noise, so growth rates are shrunk toward the global rate.
The fit needs only two sums per category. Weeks without sales contribute 0 to both, so need no gap filling.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from martwright.functions.dates import PURCHASED_AT
from martwright.operators.joins import skew_join
from martwright.runtime.scratch import materialize_and_measure

# Shrinkage strength: the global growth rate has the same weight as this many units of a category's own sales.
PRIOR_UNITS = 5000


def forecast_units(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    start: date,
    lookback: int = 52,
    horizon: int = 4,
) -> DataFrame:
    """Return forecast and actual units for `horizon` weeks from `start`, fitted on the preceding `lookback` weeks."""
    order_weeks = orders.selectExpr(
        "order_id", f"floor(datediff({PURCHASED_AT}, DATE '{start}') / 7) AS week"
    )
    sales = skew_join(
        items,
        order_weeks.filter(f"week >= -{lookback} AND week < {horizon}"),
        "order_id",
        "inner",
    )
    mean_week = -(lookback + 1) / 2
    category_sales = (
        skew_join(
            sales,
            products.dropna(subset="product_category_name"),
            "product_id",
            "inner",
        )
        .groupBy("product_category_name")
        .agg(
            expr("count_if(week < 0) AS units"),
            expr(f"sum(IF(week < 0, week - {mean_week}D, 0)) AS moment"),
            array(*(expr(f"count_if(week = {week})") for week in range(horizon))).alias(
                "actuals"
            ),
        )
        .filter("units > 0")
    )
    category_sales, global_stats = materialize_and_measure(
        category_sales, tilt=expr("coalesce(sum(moment) / sum(units), 0)")
    )
    week_variance = (lookback**2 - 1) / 12
    growth_rate = f"(moment + {PRIOR_UNITS * global_stats['tilt']}D) / (units + {PRIOR_UNITS}) / {week_variance}D"
    return category_sales.selectExpr(
        "*", "posexplode(actuals) AS (week, actual_units)"
    ).selectExpr(
        "product_category_name",
        f"DATE '{start}' + 7 * week AS week_start",
        "actual_units",
        f"greatest(units / {lookback} * (1 + {growth_rate} * (week - {mean_week}D)), 0) AS forecast_units",
    )
