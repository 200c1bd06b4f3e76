"""Predict fraud risk from past audit outcomes to prioritize orders for manual review."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, lit, log1p

from martwright.functions.dates import PURCHASED_AT, moment
from martwright.functions.parsing import as_id
from martwright.learning.anomalies import FEATURE_EXPRS
from martwright.learning.linear import fit_logistic_regression
from martwright.runtime.scratch import materialize_and_measure


def get_latest_audit_labels(audits: DataFrame) -> DataFrame:
    """Return `is_fraud` from each order's latest audit; null unless the outcome is exactly 'fraud' or 'cleared'."""
    label_expr = "max_by(CASE outcome WHEN 'fraud' THEN true WHEN 'cleared' THEN false END, audit_no) AS is_fraud"
    return audits.groupBy(expr(f"{as_id('order_id')} AS order_id")).agg(
        expr(label_expr)
    )


def predict_fraud(
    orders: DataFrame, features: DataFrame, audits: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return `fraud_risk` for each current order placed on or after `cutoff`, with its latest audit label if any.

    The model is trained on earlier orders, using only audits recorded before the cutoff. If all training labels
    are the same, that label is used as the risk. If there are no training labels, the risk is null.
    """
    labels_at_cutoff = get_latest_audit_labels(
        audits.filter(col("recorded_at") < moment(cutoff))
    )
    is_before_cutoff = col(PURCHASED_AT) < moment(cutoff)
    dataset = (
        orders.select("order_id", is_before_cutoff.alias("is_past"))
        .join(features, "order_id")
        .join(labels_at_cutoff, "order_id", "left")
        .withColumns({name: log1p(name) for name in FEATURE_EXPRS})
        .selectExpr(
            "* EXCEPT (is_fraud)", "IF(is_past, double(is_fraud), NULL) AS label"
        )
    )
    dataset, stats = materialize_and_measure(dataset, share=avg("label"))
    risk = lit(stats["share"]).cast("double")
    if stats["share"] not in (None, 0, 1):
        risk = fit_logistic_regression(dataset.dropna(subset="label"), FEATURE_EXPRS)
    scored = dataset.filter("NOT is_past").select("order_id", risk.alias("fraud_risk"))
    return scored.join(get_latest_audit_labels(audits), "order_id", "left").select(
        "order_id", "is_fraud", "fraud_risk"
    )
