"""Dashboard metrics for revenue, products and payments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    expr,
    grouping_id,
    lag,
    lit,
    struct,
    trunc,
    year,
)

from martwright.functions.amounts import (
    TOTAL_TYPE,
    item_total,
    safe_divide,
    rounded_mean,
    total,
    sum_or_zero,
)
from martwright.functions.dates import format_month, order_month
from martwright.operators.joins import skew_join
from martwright.operators.ordered import RangePartitionedWindow
from martwright.runtime.scratch import materialize

# A product is in class A or B if higher-ranked products account for less than this percentage of revenue.
CLASS_A_BELOW, CLASS_B_BELOW = 80, 95


def compute_monthly_kpis(order_mart: DataFrame) -> DataFrame:
    """Compute monthly orders, customers and revenue, with month-over-month and year-over-year revenue growth."""
    monthly_totals = (
        order_mart.dropna(subset="order_date")
        .groupBy(trunc("order_date", "month").alias("first_day"))
        .agg(
            count_distinct("order_id").alias("total_orders"),
            count_distinct("customer_id").alias("total_customers"),
            total("total_revenue").alias("revenue"),
            count("*").alias("order_rows"),
        )
    )
    monthly_totals = with_prior_periods = materialize(monthly_totals)
    for name, lag_months in {"last_month": 1, "last_year": 12}.items():
        prior_period = monthly_totals.selectExpr(
            f"add_months(first_day, {lag_months}) AS first_day", f"revenue AS {name}"
        )
        with_prior_periods = with_prior_periods.join(prior_period, "first_day", "left")
    return with_prior_periods.select(
        format_month("first_day").alias("order_month"),
        "total_orders",
        "total_customers",
        "revenue",
        rounded_mean("revenue", "order_rows").alias("avg_order_revenue"),
        safe_divide("revenue - last_month", "last_month").alias("month_growth"),
        safe_divide("revenue - last_year", "last_year").alias("year_growth"),
    )


def compute_daily_revenue_trend(order_mart: DataFrame) -> DataFrame:
    """Compute daily, trailing 7-day and year-to-date revenue for every date from the first order to the last."""
    daily_sales = (
        order_mart.dropna(subset="order_date")
        .groupBy(col("order_date").alias("sales_day"))
        .agg(count("*").alias("order_rows"), total("total_revenue").alias("revenue"))
    )
    daily_sales = materialize(daily_sales)
    date_spine = daily_sales.selectExpr(
        "explode(sequence(min(sales_day), max(sales_day))) AS order_date"
    )
    trailing_sales = daily_sales.selectExpr(
        "*", "explode(sequence(sales_day, sales_day + 6)) AS order_date"
    )
    ytd_window = Window.partitionBy(year("order_date")).orderBy("order_date")
    return (
        date_spine.join(trailing_sales, "order_date", "left")
        .groupBy("order_date")
        .agg(
            expr("sum(IF(sales_day = order_date, order_rows, 0)) AS order_rows"),
            total(expr("IF(sales_day = order_date, revenue, 0)")).alias("revenue"),
            sum_or_zero("revenue").alias("revenue_7d"),
        )
        .withColumn("revenue_ytd", F.sum("revenue").over(ytd_window).cast(TOTAL_TYPE))
    )


def cube(fact: DataFrame) -> DataFrame:
    """Compute totals for every combination of year, category and delivery status.

    `rollup_level` is a bitmask of the rolled-up dimensions (4, 2 and 1 respectively), which distinguishes
    a subtotal from a group with a null key.

    Distinct orders are counted by flagging each order's first row in a group. This keeps all aggregates
    additive, so the cube holds only per-group totals in memory rather than sets of order IDs.
    """
    dimensions = ["order_year", "product_category_name", "delivery_status"]
    # Pre-aggregate by order so that no single order has more rows than the final result.
    order_totals = fact.groupBy(*dimensions, "order_id").agg(
        count("*").alias("item_rows"), total("item_total").alias("revenue")
    )
    # Repartition to run the sorts in a separate stage. Tasks that build the fact rows still hold all their join inputs.
    order_totals = order_totals.withColumn(
        "order_hash", F.hash("order_id")
    ).repartition("order_hash")
    # Every subset of the three dimensions is a prefix of some rotation, so three sorts cover all eight grouping sets.
    flagged_orders = order_totals.withColumn(
        "first_in", expr("IF(order_id IS NULL, NULL, 0)")
    )
    remaining_levels = set(range(8))
    for offset in range(3):
        rotation = dimensions[offset:] + dimensions[:offset]
        order_window = Window.partitionBy("order_hash", "order_id").orderBy(*rotation)
        first_row_mask = col("first_in")
        for prefix_length in range(4):
            level = sum(
                4 >> dimensions.index(name) for name in rotation[prefix_length:]
            )
            if level in remaining_levels:
                remaining_levels.remove(level)
                group_key = struct(lit(True), *rotation[:prefix_length])
                first_row_mask += (
                    ~lag(group_key).over(order_window).eqNullSafe(group_key)
                ).cast("int") * (1 << level)
        # Carry only the bitmask into the next sort, not the structs used for comparison.
        flagged_orders = flagged_orders.withColumn("first_in", first_row_mask)
    order_counts = (
        expr(f"count_if(getbit(first_in, {level}) = 1)") for level in range(8)
    )
    return (
        flagged_orders.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rollup_level"),
            F.sum("item_rows").alias("item_rows"),
            array(*order_counts).alias("orders"),
            total("revenue").alias("revenue"),
        )
        .selectExpr(
            "rollup_level",
            *dimensions,
            "item_rows",
            "orders[rollup_level] AS total_orders",
            "revenue",
        )
    )


def get_top_products(product_months: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` products by revenue per category and month, including ties, with their revenue share."""
    group_keys = ["product_category_name", "order_month"]
    product_sales = product_months.select(
        *group_keys, "product_id", "total_revenue"
    ).filter("product_id IS NOT NULL AND order_month IS NOT NULL AND total_revenue > 0")
    # The rank limit is applied map-side, so only each task's top candidates are shuffled.
    rank = F.rank().over(Window.partitionBy(*group_keys).orderBy(desc("total_revenue")))
    top_products = product_sales.withColumn("category_rank", rank).filter(
        col("category_rank") <= top_n
    )
    totals = product_sales.groupBy(*group_keys).agg(
        F.sum("total_revenue").alias("group_revenue")
    )
    return (
        skew_join(top_products, totals, group_keys, nulls_match=True)
        .withColumn("revenue_share", safe_divide("total_revenue", "group_revenue"))
        .drop("group_revenue")
    )


def assign_abc_classes(items: DataFrame) -> DataFrame:
    """Assign ABC classes to products with positive revenue, by the cumulative share of higher-ranked products."""
    product_revenue = (
        items.dropna(subset="product_id")
        .groupBy("product_id")
        .agg(total(item_total()).alias("revenue"))
        .filter("revenue > 0")
        .withColumn("best_first", -col("revenue"))
    )
    window = RangePartitionedWindow(order_by=["best_first", "product_id"])
    return window.with_running_sum(
        window.split(product_revenue), "revenue", "so_far", "in_all"
    ).selectExpr(
        "product_id",
        "revenue",
        f"CAST(so_far AS {TOTAL_TYPE}) AS cumulative_revenue",
        f"""CASE WHEN 100 * (so_far - revenue) < {CLASS_A_BELOW} * in_all THEN 'A'
                 WHEN 100 * (so_far - revenue) < {CLASS_B_BELOW} * in_all THEN 'B'
                 ELSE 'C' END AS abc_class""",
    )


def compute_payment_mix(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute volume, share and average installments per payment type and purchase month, from current rows."""
    order_months = orders.select("order_id", order_month()).dropna()
    order_payments = payments.groupBy("order_id", "payment_type").agg(
        count("*").alias("payments"),
        total("payment_value").alias("paid"),
        F.sum(col("payment_installments").cast("double")).alias("installments"),
        count("payment_installments").alias("plans"),
    )
    payment_mix = (
        skew_join(order_payments, order_months, "order_id", "inner")
        .groupBy("order_month", "payment_type")
        .agg(
            F.sum("payments").alias("payments"),
            count("*").alias("total_orders"),
            sum_or_zero("paid").alias("total_paid"),
            safe_divide("sum(installments)", "sum(plans)").alias("avg_installments"),
        )
    )
    month_total = F.sum("total_paid").over(Window.partitionBy("order_month"))
    return payment_mix.withColumn("month_total", month_total).select(
        "order_month",
        "payment_type",
        "payments",
        "total_orders",
        "total_paid",
        safe_divide("total_paid", "month_total").alias("paid_share"),
        "avg_installments",
    )
