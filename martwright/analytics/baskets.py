"""Market basket analysis. A basket is the set of products, or categories, in one order.

A basket of n products yields n * n pairs, and one bulk order can contain most of the catalogue. These
reports avoid enumerating the pairs in each product's largest baskets while still returning exact counts.
"""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    row_number,
)

from martwright.operators.joins import skew_join
from martwright.operators.pagerank import compute_co_occurrence_pagerank
from martwright.runtime.literals import create_local_dataframe
from martwright.runtime.scratch import materialize, materialize_and_measure

# Baskets above this size are "large": pair generation either skips them or splits them into tiles of this size.
TILE_SIZE = 64


def find_frequent_pairs(items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return the product pairs that co-occur in at least `min_orders` baskets, with their lift.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). The smallest basket containing a frequent
    pair cannot be among the `min_orders - 1` largest baskets of either product. Those baskets are therefore
    excluded from candidate generation, and checked afterwards for the candidate pairs only.
    """
    basket_items = _get_basket_items(items)
    supports = (
        basket_items.groupBy("product_id")
        .agg(count("*").alias("orders"))
        .filter(f"orders >= {min_orders}")
    )
    frequent_items = skew_join(
        basket_items.filter("size > 1"), supports, "product_id", "semi"
    )
    excluded_items = materialize(_get_largest_baskets(frequent_items, min_orders - 1))
    prefix_items = skew_join(
        frequent_items, excluded_items, ["order_id", "product_id"], "anti"
    )

    pair_keys = ["product_id", "partner"]
    candidates = (
        _generate_product_pairs(prefix_items, prefix_items)
        .filter("product_id < partner")
        .groupBy(*pair_keys)
        .count()
    )
    symmetric_pairs = candidates.selectExpr(
        "stack(2, product_id, partner, partner, product_id) AS (product_id, partner)"
    )
    excluded_counts = (
        _filter_by_partner_in_basket(
            skew_join(symmetric_pairs, excluded_items, "product_id", "inner"),
            basket_items,
            "semi",
        )
        .selectExpr(
            "least(product_id, partner) AS product_id",
            "greatest(product_id, partner) AS partner",
            "order_id",
        )
        .groupBy(*pair_keys)
        .agg(count_distinct("order_id").alias("aside"))
    )
    pairs = (
        candidates.join(excluded_counts, pair_keys, "left")
        .selectExpr(
            "product_id AS product_a",
            "partner AS product_b",
            "count + coalesce(aside, 0) AS orders_both",
        )
        .filter(f"orders_both >= {min_orders}")
    )
    for side in "ab":
        pairs = skew_join(
            pairs, supports.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}"
        )
    basket_count = basket_items.select(count_distinct("order_id")).scalar()
    return pairs.withColumn(
        "lift", expr("orders_both / orders_a / orders_b") * basket_count
    )


def compute_copurchase_pagerank(items: DataFrame) -> DataFrame:
    """Return the number of distinct `neighbours` and the PageRank `score` of each co-purchased product."""
    basket_items = _get_basket_items(items).filter("size > 1")
    scores = compute_co_occurrence_pagerank(
        basket_items.selectExpr("product_id AS node", "order_id AS clique", "size")
    )
    return _count_neighbours(basket_items).join(
        scores.toDF("product_id", "score"), "product_id"
    )


def count_neighbours(items: DataFrame) -> DataFrame:
    """Count the distinct `neighbours` of each co-purchased product."""
    return _count_neighbours(_get_basket_items(items).filter("size > 1"))


def find_frequent_category_sets(
    items: DataFrame,
    products: DataFrame,
    min_baskets: int = 5,
    inverse_support: int = 500,
) -> DataFrame:
    """Return the category sets found in at least `min_baskets` baskets and with support >= `1 / inverse_support`."""
    categories = products.selectExpr(
        "product_id", "product_category_name AS category"
    ).dropna()
    order_categories = materialize(
        skew_join(items, categories, "product_id", "inner")
        .select("order_id", "category")
        .distinct()
    )
    min_count = max(
        min_baskets,
        math.ceil(
            order_categories.select("order_id").distinct().count() / inverse_support
        ),
    )

    # Dropping infrequent categories first caps the basket size at the number of frequent categories.
    frequent_categories = (
        order_categories.groupBy("category").count().filter(f"count >= {min_count}")
    )
    baskets = skew_join(
        order_categories, frequent_categories, "category", "semi"
    ).groupBy("order_id")
    baskets = baskets.agg(collect_list("category").alias("items")).select("items")
    baskets, metrics = materialize_and_measure(baskets, baskets=count("*"))
    if not metrics["baskets"]:
        return create_local_dataframe(
            items.sparkSession, [], "categories string, set_size int, baskets bigint"
        )
    # FPGrowth's threshold is ceil(minSupport * basket count). Subtracting 0.5 makes it exactly `min_count`.
    model = FPGrowth(minSupport=(min_count - 0.5) / metrics["baskets"]).fit(baskets)
    return model.freqItemsets.selectExpr(
        "array_join(sort_array(items), '|') AS categories",
        "size(items) AS set_size",
        "freq AS baskets",
    )


def _get_basket_items(items: DataFrame) -> DataFrame:
    """Return the distinct (order, product) pairs, with the basket `size` of each order."""
    basket_items = items.select("order_id", "product_id").dropna().distinct()
    return materialize(
        skew_join(
            basket_items,
            basket_items.groupBy("order_id").agg(count("*").alias("size")),
            "order_id",
        )
    )


def _get_largest_baskets(basket_items: DataFrame, top_n: int) -> DataFrame:
    """Return each product's `top_n` largest baskets above `TILE_SIZE`. The limit runs map-side, before the shuffle."""
    row_num = row_number().over(
        Window.partitionBy("product_id").orderBy(desc("size"), "order_id")
    )
    return (
        basket_items.filter(f"size > {TILE_SIZE}")
        .withColumn("place", row_num)
        .filter(f"place <= {top_n}")
        .drop("place")
    )


def _generate_product_pairs(
    basket_items: DataFrame, partner_items: DataFrame
) -> DataFrame:
    """Pair each item with the other `partner_items` in its basket. Tiling spreads large baskets across tasks."""
    tiled_items = basket_items.withColumn(
        "tile", expr(f"pmod(hash(product_id), int(ceil(size / {TILE_SIZE})))")
    )
    large_basket_tiles = (
        tiled_items.filter(f"size > {TILE_SIZE}").select("order_id", "tile").distinct()
    )
    partners = partner_items.withColumnRenamed("product_id", "partner")
    small_basket_partners = partners.filter(f"size <= {TILE_SIZE}").withColumn(
        "tile", lit(0)
    )
    replicated_partners = skew_join(
        partners.filter(f"size > {TILE_SIZE}"), large_basket_tiles, "order_id", "inner"
    )
    pairs = tiled_items.join(
        small_basket_partners.unionByName(replicated_partners), ["order_id", "tile"]
    )
    return pairs.filter("product_id <> partner").select("product_id", "partner")


def _filter_by_partner_in_basket(
    df: DataFrame, basket_items: DataFrame, how: str
) -> DataFrame:
    """Keep rows whose `partner` is present in ("semi") or absent from ("anti") the large basket `order_id`."""
    large_baskets = basket_items.filter(f"size > {TILE_SIZE}").selectExpr(
        "order_id", "product_id AS partner"
    )
    return skew_join(df, large_baskets, ["order_id", "partner"], how)


def _count_neighbours(basket_items: DataFrame) -> DataFrame:
    """Count each product's neighbours: the other products in its anchor basket, plus any partners outside it.

    The anchor is the product's largest basket above `TILE_SIZE`. Products in exactly the same large baskets
    share their neighbours there, so these are counted once per representative product (`proxy`).
    """
    large_baskets, small_baskets = basket_items.filter(
        f"size > {TILE_SIZE}"
    ), basket_items.filter(f"size <= {TILE_SIZE}")
    proxy_lookup = materialize(_find_representative_products(large_baskets))
    proxies = proxy_lookup.filter("product_id = proxy").drop("proxy")
    large_baskets = materialize(skew_join(large_baskets, proxies, "product_id", "semi"))
    anchors = materialize(_get_largest_baskets(large_baskets, 1))

    def exclude_anchor_pairs(pairs: DataFrame) -> DataFrame:
        return _filter_by_partner_in_basket(
            skew_join(pairs, anchors, "product_id"), large_baskets, "anti"
        ).select(*pairs.columns)

    pair_keys = ["product_id", "partner"]
    non_anchor_pairs = _generate_product_pairs(
        skew_join(large_baskets, anchors, ["order_id", "product_id"], "anti"),
        large_baskets,
    ).distinct()
    non_anchor_pairs = materialize(exclude_anchor_pairs(non_anchor_pairs))
    counts_by_proxy = (
        anchors.selectExpr("product_id AS proxy", "size - 1 AS neighbours")
        .union(
            skew_join(
                non_anchor_pairs, proxies.toDF("partner", "alike"), "partner"
            ).drop("partner")
        )
        .groupBy("proxy")
        .agg(F.sum("neighbours").alias("neighbours"))
    )

    small_basket_pairs = skew_join(
        _generate_product_pairs(small_baskets, small_baskets).distinct(),
        proxy_lookup.drop("alike"),
        "product_id",
    )
    small_basket_pairs = skew_join(
        small_basket_pairs,
        proxy_lookup.drop("alike").toDF("partner", "partners_proxy"),
        "partner",
    )
    small_basket_pairs = (
        small_basket_pairs.groupBy("product_id", "proxy", "partners_proxy")
        .count()
        .toDF("owner", *pair_keys, "count")
    )
    small_basket_only_pairs = skew_join(
        exclude_anchor_pairs(small_basket_pairs), non_anchor_pairs, pair_keys, "anti"
    )
    return (
        skew_join(proxy_lookup, counts_by_proxy, "proxy")
        .select("product_id", "neighbours")
        .union(small_basket_only_pairs.select("owner", "count"))
        .groupBy("product_id")
        .agg(F.sum("neighbours").alias("neighbours"))
    )


def _find_representative_products(basket_items: DataFrame) -> DataFrame:
    """Map each product to the smallest product ID with the same baskets (`proxy`) and that group's size (`alike`)."""
    fingerprint_expr = "struct(bit_xor(xxhash64(1, order_id)), sum(CAST(xxhash64(2, order_id) AS DECIMAL(20)))) AS baskets"
    products = basket_items.groupBy("product_id").agg(expr(fingerprint_expr))
    groups = products.groupBy("baskets").agg(
        F.min("product_id").alias("proxy"), count("*").alias("alike")
    )
    return skew_join(products, groups, "baskets").drop("baskets")
