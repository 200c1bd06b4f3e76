"""Recommending products from what all buyers have bought.

A buyer's next purchase is modelled as a draw from a shelf: either one of the categories they have bought
from, in proportion to how much, or the whole shop. Within a shelf, products are drawn by their number of
buyers. The best unowned products of a shelf are then among its first `owned + length`, so the exact top
list comes from a number of candidates that is linear in the history, not from buyers times products.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    row_number,
    sequence,
    sqrt,
)

from martwright.functions.dates import PURCHASED_AT, moment
from martwright.operators.joins import skew_join
from martwright.operators.ordered import RangePartitionedWindow
from martwright.runtime.scratch import materialize_and_measure
from martwright.schema import PERSON_ID

# The whole shop counts for as much as this many of a buyer's own purchases.
GLOBAL_POPULARITY_WEIGHT = 4
# The number of places in the first section of a shelf.
FIRST_RANK_BUCKET_SIZE = 10
# Every buyer starts at the front of the shop's shelf, so that many of its sections are offered in that many copies.
BUSY_SECTIONS, COPIES = 3, 256
# Puts a row on the shelf of the whole shop, which is null, and on that of its category if it has one.
_RANKING_GROUPS_EXPR = (
    "explode(array_distinct(array(NULL, product_category_name))) AS shelf"
)


def get_purchase_history(
    items: DataFrame, orders: DataFrame, customers: DataFrame, cutoff: datetime
) -> DataFrame:
    """The distinct pairs of person and product in the orders bought before `cutoff`."""
    past = orders.filter(col(PURCHASED_AT) < moment(cutoff)).select(
        "order_id", "customer_id"
    )
    buyers = skew_join(
        past, customers.select("customer_id", PERSON_ID), "customer_id", "inner"
    )
    return (
        skew_join(items, buyers, "order_id", "inner")
        .select(PERSON_ID, "product_id")
        .dropna()
        .distinct()
    )


def recommend(history: DataFrame, products: DataFrame, length: int = 5) -> DataFrame:
    """For each person, the `length` likeliest products of the history that they do not have, best first."""
    history = skew_join(
        history, products.select("product_id", "product_category_name"), "product_id"
    )
    history, seen = materialize_and_measure(history, purchases=count("*"))
    interests = (
        history.selectExpr(PERSON_ID, _RANKING_GROUPS_EXPR)
        .groupBy(PERSON_ID, "shelf")
        .agg(count("*").alias("owned"))
        .withColumn(
            "section",
            explode(sequence(lit(0), _get_rank_bucket(col("owned") + length))),
        )
    )
    stock = _rank_by_popularity(history).withColumn(
        "section", _get_rank_bucket(col("place"))
    )
    # The join multiplies its rows, so they are dealt out anew before any task has to hold them for grouping.
    candidates = _generate_candidates(interests, stock).filter(
        col("place") <= col("owned") + length
    )
    candidates = candidates.repartition(PERSON_ID, "product_id")
    from_shop = f"{GLOBAL_POPULARITY_WEIGHT} * max(buyers) / {seen['purchases']}"
    from_category = "max(IF(shelf IS NULL, 0, owned * buyers / shelf_buyers))"
    scored = (
        candidates.groupBy(PERSON_ID, "product_id")
        .agg(expr(f"{from_shop} + {from_category} AS score"))
        .join(history, [PERSON_ID, "product_id"], "anti")
    )
    # A row number with a limit is applied in each task before the shuffle.
    list_rank = row_number().over(
        Window.partitionBy(PERSON_ID).orderBy(desc("score"), "product_id")
    )
    return scored.select(PERSON_ID, list_rank.alias("list_rank"), "product_id").filter(
        col("list_rank") <= length
    )


def _generate_candidates(interests: DataFrame, stock: DataFrame) -> DataFrame:
    """Each interest with the products in its section of a shelf."""
    copies = f"IF(shelf IS NULL AND section < {BUSY_SECTIONS}, {COPIES}, 1)"
    interests = interests.withColumn("copy", expr(f"pmod(hash({PERSON_ID}), {copies})"))
    stock = stock.withColumn("copy", expr(f"explode(sequence(0, {copies} - 1))"))
    return skew_join(
        interests, stock, ["shelf", "section", "copy"], "inner", nulls_match=True
    )


def _get_rank_bucket(place: Column) -> Column:
    """Shelves are joined in growing sections: most buyers need only the first, and a reseller not very many."""
    return floor(sqrt((place - 1) / FIRST_RANK_BUCKET_SIZE))


def _rank_by_popularity(history: DataFrame) -> DataFrame:
    """Each product's `place` on each of its shelves, most bought first, with its and the shelf's buyers."""
    window = RangePartitionedWindow(
        order_by=["most_first", "product_id"], partition_by=["shelf"]
    )
    stock = (
        history.groupBy("product_id", "product_category_name")
        .agg(count("*").alias("buyers"))
        .selectExpr(
            _RANKING_GROUPS_EXPR, "product_id", "buyers", "-buyers AS most_first"
        )
    )
    stock = window.split(stock)
    totals = stock.groupBy("shelf").agg(F.sum("buyers").alias("shelf_buyers"))
    return skew_join(
        window.with_row_number(stock, "place"), totals, "shelf", nulls_match=True
    )
