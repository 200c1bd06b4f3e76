"""Estimate freight tariffs by closed-form least squares, computing the moments for all states in one pass."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, covar_pop, expr

from martwright.operators.joins import skew_join

MIN_ITEMS = 30
MAX_CORRELATION = 0.999
# Distance differences below this tolerance (in units of 100 km) are treated as rounding error.
DISTANCE_TOLERANCE = 1e-9


def fit_tariffs(routes: DataFrame, products: DataFrame) -> DataFrame:
    """Fit freight = `base_fee` + `per_kg` * weight + `per_100km` * distance per seller state, and report `rmse`.

    The coefficients and `rmse` are null if weight or distance is constant, or if the two are nearly collinear.
    """
    samples = skew_join(routes, products, "product_id", "inner").selectExpr(
        "seller_state",
        "double(freight_value) AS fee",
        "product_weight_g / 1000 AS kg",
        "distance_km / 100 AS way",
    )
    regression_cols = ("fee", "kg", "way")
    moments = (
        samples.dropna(subset=regression_cols)
        .groupBy("seller_state")
        .agg(
            count("*").alias("item_rows"),
            expr(
                f"max(kg) > min(kg) AND max(way) - min(way) > {DISTANCE_TOLERANCE} AS varied"
            ),
            *(avg(name).alias(f"mean_{name}") for name in regression_cols),
            *(
                covar_pop(a, b).alias(f"{a}_{b}")
                for a in regression_cols
                for b in regression_cols
                if a <= b
            ),
        )
        .filter(f"item_rows >= {MIN_ITEMS}")
    )
    is_identifiable = (
        f"varied AND abs(kg_way) <= {MAX_CORRELATION} * sqrt(kg_kg * way_way)"
    )
    return moments.selectExpr(
        "*",
        f"IF({is_identifiable}, kg_kg * way_way - kg_way * kg_way, NULL) AS determinant",
        "(fee_kg * way_way - fee_way * kg_way) / determinant AS per_kg",
        "(fee_way * kg_kg - fee_kg * kg_way) / determinant AS per_100km",
    ).selectExpr(
        "seller_state",
        "item_rows",
        "mean_fee - per_kg * mean_kg - per_100km * mean_way AS base_fee",
        "per_kg",
        "per_100km",
        "sqrt(abs(fee_fee - per_kg * fee_kg - per_100km * fee_way)) AS rmse",
    )
