"""Rank orders by anomaly score for manual review.

Each feature is scored by its surprisal: the negative log of the fraction of orders in the same bin or a higher
one. Surprisals can be summed across features regardless of units, and need no labels or thresholds (based on
Li et al., "ECOD", 2022). Bins are log-scaled, so each feature's distribution fits in a small histogram.
"""

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, lit, struct

from martwright.operators.joins import skew_join
from martwright.operators.ordered import with_descending_rank
from martwright.runtime.scratch import materialize
from martwright.schema import PERSON_ID

LEVELS_PER_DOUBLING = 4

# Higher feature values indicate a more suspicious order. Ratios are percentages.
FEATURE_EXPRS = {
    "basket_value": "billed",
    "basket_size": "units",
    "negative_amounts": "coalesce(negative_items, 0) + coalesce(negative_payments, 0)",
    "payment_gap": "100 * try_divide(abs(coalesce(paid, 0) - coalesce(billed, 0)), greatest(abs(paid), abs(billed)))",
    "split_payments": "payments",
    "voucher_value": "vouchers",
    "installments": "installments",
    "freight_share": "100 * try_divide(freight, billed)",
    "distant_sellers": "seller_states - int(nvl2(home_units, 1, 0))",
    "buyer_accounts": "accounts",
}


def build_anomaly_features(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
) -> DataFrame:
    """Compute the anomaly features for each current order, filling missing values with 0."""
    totals_by_state = (
        skew_join(items, sellers.select("seller_id", "seller_state"), "seller_id")
        .groupBy("order_id", "seller_state")
        .agg(
            F.expr("count(*) AS units"),
            F.expr("sum(price + freight_value) AS billed"),
            F.expr("sum(freight_value) AS freight"),
            F.expr("count_if(price < 0 OR freight_value < 0) AS negative_items"),
        )
    )
    totals_by_state = materialize(totals_by_state)
    item_totals = totals_by_state.groupBy("order_id").agg(
        count("seller_state").alias("seller_states"),
        *(
            F.sum(name).alias(name)
            for name in ("units", "billed", "freight", "negative_items")
        ),
    )
    payment_totals = payments.groupBy("order_id").agg(
        F.expr("count(*) AS payments"),
        F.expr("sum(payment_value) AS paid"),
        F.expr(
            "sum(payment_value) FILTER (WHERE payment_type ILIKE '%voucher%') AS vouchers"
        ),
        F.expr("max(payment_installments) AS installments"),
        F.expr("count_if(payment_value < 0) AS negative_payments"),
    )
    buyers = skew_join(
        customers,
        customers.groupBy(PERSON_ID).agg(count("*").alias("accounts")),
        PERSON_ID,
    )
    enriched_orders = skew_join(
        orders.join(item_totals, "order_id", "left").join(
            payment_totals, "order_id", "left"
        ),
        buyers,
        "customer_id",
    )
    in_state_units = totals_by_state.selectExpr(
        "order_id", "seller_state AS customer_state", "units AS home_units"
    )
    return enriched_orders.join(
        in_state_units, ["order_id", "customer_state"], "left"
    ).selectExpr(
        "order_id",
        *(
            f"double(greatest({expr}, 0)) AS {name}"
            for name, expr in FEATURE_EXPRS.items()
        ),
    )


def rank_by_anomaly_score(features: DataFrame) -> DataFrame:
    """Return each order's `suspicion_score`, rank (most suspicious first), `main_reason` and features."""
    features = materialize(features)
    surprisals = _build_surprisal_exprs(features)
    reasons = (
        struct(value.alias("surprise"), lit(name).alias("name"))
        for name, value in surprisals.items()
    )
    scored = features.withColumns(
        {
            "suspicion_score": F.round(sum(surprisals.values()), 4),
            "main_reason": greatest(*reasons)["name"],
        }
    )
    return with_descending_rank(scored, "suspicion_score", "suspicion_rank").select(
        "order_id", "suspicion_score", "suspicion_rank", "main_reason", *FEATURE_EXPRS
    )


def _build_surprisal_exprs(features: DataFrame) -> dict[str, Column]:
    """Build a surprisal expression per feature. The collected histograms have at most a few hundred bins."""
    bin_exprs = {
        name: F.expr(f"int(ceil({LEVELS_PER_DOUBLING} * log2(1 + {name})))")
        for name in FEATURE_EXPRS
    }
    histograms = (
        features.withColumns(bin_exprs)
        .unpivot([], list(FEATURE_EXPRS), "signal", "level")
        .groupBy("signal", "level")
    )
    bin_counts: dict[str, dict[int, int]] = defaultdict(dict)
    for feature, bin_index, order_count in histograms.count().collect():
        bin_counts[feature][bin_index] = order_count
    return {
        name: lit(_compute_tail_surprisals(bin_counts[name]))[bin_expr]
        for name, bin_expr in bin_exprs.items()
    }


def _compute_tail_surprisals(bin_counts: dict[int, int]) -> list[float]:
    """Return the negative log upper-tail probability of each bin, starting at bin 0."""
    tail_count = total_count = sum(bin_counts.values())
    surprisals = [0.0]
    for bin_index in range(max(bin_counts, default=0)):
        tail_count -= bin_counts.get(bin_index, 0)
        surprisals.append(math.log(total_count / tail_count))
    return surprisals
