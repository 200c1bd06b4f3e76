"""Reports on persons. A person (`customer_unique_id`) may buy through many accounts (`customer_id`)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, months_between, trunc, when

from martwright.functions.amounts import (
    TOTAL_TYPE,
    coalesce_zero,
    safe_divide,
    rounded_mean,
    total,
    sum_or_zero,
)
from martwright.functions.dates import PURCHASED_AT, format_month, order_date
from martwright.functions.parsing import is_not_blank
from martwright.models.marts import aggregate_revenue_by_order
from martwright.operators.components import find_connected_components
from martwright.operators.joins import skew_join
from martwright.operators.ordered import compute_distribution
from martwright.runtime.scratch import materialize, materialize_and_measure
from martwright.schema import PERSON_ID


def compute_lifetime_values(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Aggregate accounts, orders and spend per person. Inputs must contain current rows only."""
    account_totals = (
        orders.select("order_id", "customer_id", order_date())
        .join(aggregate_revenue_by_order(items), "order_id", "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("orders"),
            total("revenue").alias("revenue"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    return (
        customers.dropna(subset=PERSON_ID)
        .join(account_totals, "customer_id", "left")
        .groupBy(PERSON_ID)
        .agg(
            count("*").alias("accounts"),
            coalesce_zero(F.sum("orders")).alias("total_orders"),
            sum_or_zero("revenue").alias("lifetime_value"),
            rounded_mean("coalesce(sum(revenue), 0)", "sum(orders)").alias(
                "avg_order_value"
            ),
            F.min("first_order_date").alias("first_order_date"),
            F.max("last_order_date").alias("last_order_date"),
        )
    )


def compute_cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute monthly retention, grouping persons into cohorts by the month of their first purchase."""
    account_months = (
        orders.select("customer_id", trunc(PURCHASED_AT, "month").alias("month"))
        .dropna()
        .distinct()
    )
    persons = customers.select("customer_id", PERSON_ID).dropna()
    person_months = (
        skew_join(account_months, persons, "customer_id", "inner")
        .select(PERSON_ID, "month")
        .distinct()
    )
    # In both windows, a partition has at most one row per calendar month.
    return (
        person_months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy(PERSON_ID))
        )
        .groupBy(
            format_month("cohort").alias("cohort_month"),
            months_between("month", "cohort").cast("int").alias("months_later"),
        )
        .agg(count("*").alias("active_persons"))
        .withColumn(
            "cohort_size",
            F.max("active_persons").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", safe_divide("active_persons", "cohort_size"))
    )


def compute_rfm_scores(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value from 1 to 5 by the share of buyers ranked lower."""
    buyers = (
        compute_lifetime_values(customers, orders.dropna(subset=PURCHASED_AT), items)
        .filter("total_orders > 0")
        .selectExpr(
            PERSON_ID,
            "unix_date(last_order_date) AS last_day",
            "total_orders AS frequency",
            "lifetime_value AS monetary",
        )
    )
    buyers, metrics = materialize_and_measure(buyers, today=F.max("last_day"))
    scores = _build_quintile_scores(buyers, ["last_day", "frequency", "monetary"])
    return buyers.select(
        PERSON_ID,
        (lit(metrics["today"]) - col("last_day")).alias("recency_days"),
        "frequency",
        "monetary",
        scores["last_day"].alias("r_score"),
        scores["frequency"].alias("f_score"),
        scores["monetary"].alias("m_score"),
    )


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Assign each account to a group of accounts that are transitively linked by shared person IDs.

    Only accounts that have had multiple person IDs can link persons, so the connected components search
    uses edges from just those few accounts.
    """
    account_persons = customers.dropna(subset="customer_id").selectExpr(
        "customer_id", f"IF({is_not_blank(PERSON_ID)}, {PERSON_ID}, NULL) AS holder"
    )
    account_persons = materialize(account_persons.distinct())
    accounts = account_persons.groupBy("customer_id").agg(
        F.min("holder").alias("node"), count("holder").alias("holders")
    )
    edges = skew_join(
        account_persons, accounts.filter("holders > 1"), "customer_id", "inner"
    ).select("node", "holder")
    account_components = skew_join(
        accounts, find_connected_components(edges), "node"
    ).selectExpr("customer_id", "coalesce(component, node) AS component")
    account_components = materialize(account_components)
    groups = account_components.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), count("*").alias("size")
    )
    return skew_join(account_components, groups, "component").selectExpr(
        "customer_id",
        "coalesce(group_id, customer_id) AS group_id",
        "coalesce(size, 1) AS group_accounts",
    )


def _build_quintile_scores(df: DataFrame, measures: Sequence[str]) -> dict[str, Column]:
    """Build a score expression for each measure: 1 plus the number of full quintiles below the row's value.

    Scores are monotonic in the value, so only each score's lower bound is needed. Collecting these, at
    most five rows per measure, avoids a join back to the input.
    """
    values = df.select(*(col(name).cast(TOTAL_TYPE) for name in measures))
    thresholds = (
        compute_distribution(
            values.unpivot([], list(measures), "measure", "value"), "value", ["measure"]
        )
        .groupBy(
            "measure", expr("int(1 + (5 * below) DIV (below + equal + above)) AS score")
        )
        .agg(F.min("value").alias("lowest"))
        .collect()
    )
    scores = dict.fromkeys(measures, lit(1))
    for measure, score, lower_bound in sorted(thresholds):
        scores[measure] = when(col(measure) >= lower_bound, score).otherwise(
            scores[measure]
        )
    return scores
