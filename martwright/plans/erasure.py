"""Data retention: erase the personal data of inactive accounts while preserving their sales records."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from martwright.functions.dates import PURCHASED_AT, moment
from martwright.operators.joins import skew_join, split_by_bloom_filter
from martwright.plans.warehouse import Build, build_warehouse
from martwright.runtime.scratch import cached
from martwright.schema import CUSTOMERS, ORDERS, REVIEWS
from martwright.sources.tables import Store

log = logging.getLogger(__name__)


def erase_expired_accounts(
    staging: Store, warehouse: Store, inactive_since: datetime
) -> Build:
    """Erase the accounts whose latest purchase is before `inactive_since`, and rebuild the warehouse without them.

    Deletes their customer rows and nulls the customer id on their orders and the comment on those orders' reviews.
    Accounts without a dated order are retained. The table files are replaced, so they hold no earlier copy of the
    data. Exports are not modified, so reloading one restores its accounts.

    Expiry is derived from the orders table, which is rewritten last so that a rerun completes an interrupted run.
    """
    orders, customers, reviews = (
        staging.table(entity.staging_table) for entity in (ORDERS, CUSTOMERS, REVIEWS)
    )
    with cached(
        find_expired_accounts(orders.read(), inactive_since)
    ) as expired_accounts:
        if expired_count := expired_accounts.count():
            candidates, _ = split_by_bloom_filter(orders.read(), expired_accounts)
            order_ids = (
                skew_join(candidates, expired_accounts, "customer_id", "semi")
                .select("order_id")
                .distinct()
            )
            customers.rewrite(lambda df: _exclude_keys(df, expired_accounts))
            reviews.rewrite(
                lambda df: _nullify_for_keys(df, "review_comment_message", order_ids)
            )
            orders.rewrite(
                lambda df: _nullify_for_keys(df, "customer_id", expired_accounts)
            )
    log.info("Erased %d accounts from staging", expired_count)
    return build_warehouse(staging, warehouse)


def find_expired_accounts(orders: DataFrame, inactive_since: datetime) -> DataFrame:
    """Return the `customer_id` of each account whose latest purchase is before `inactive_since`."""
    latest_df = (
        orders.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(F.max(PURCHASED_AT).alias("latest"))
    )
    return latest_df.filter(col("latest") < moment(inactive_since)).select(
        "customer_id"
    )


def count_personal_data(df: DataFrame) -> DataFrame:
    """Return one row of counts: `row_count`, distinct `accounts` and `comments`; null if the column is missing."""
    accounts_expr = (
        "count(DISTINCT customer_id)" if "customer_id" in df.columns else "bigint(NULL)"
    )
    comments_expr = (
        "count(review_comment_message)"
        if "review_comment_message" in df.columns
        else "bigint(NULL)"
    )
    return df.selectExpr(
        "count(*) AS row_count",
        f"{accounts_expr} AS accounts",
        f"{comments_expr} AS comments",
    )


def _exclude_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in `keys` (an anti join)."""
    candidates, unmatched_df = split_by_bloom_filter(df, keys)
    return unmatched_df.unionByName(skew_join(candidates, keys, keys.columns, "anti"))


def _nullify_for_keys(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Set `column` to null in the rows that match `keys`, which must be distinct."""
    candidates, unmatched_df = split_by_bloom_filter(df, keys)
    flagged_df = skew_join(
        candidates, keys.withColumn("_erased", lit(True)), keys.columns
    )
    nullified_df = flagged_df.withColumn(
        column, when(col("_erased").isNull(), col(column))
    ).drop("_erased")
    return unmatched_df.unionByName(nullified_df)
