"""Key uniqueness and referential integrity checks."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from martwright.functions import parsing
from martwright.operators.cleaning import read_values
from martwright.operators.combine import union_with_label, union_all
from martwright.operators.joins import skew_join
from martwright.runtime.scratch import materialize
from martwright.schema import (
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    Entity,
)


class ForeignKey(NamedTuple):
    """A reference from a child column to a parent column, used as a join key in the warehouse."""

    child: Entity
    child_key: str
    parent: Entity
    parent_key: str


FOREIGN_KEYS = (
    ForeignKey(ITEMS, "order_id", ORDERS, "order_id"),
    ForeignKey(PAYMENTS, "order_id", ORDERS, "order_id"),
    ForeignKey(REVIEWS, "order_id", ORDERS, "order_id"),
    ForeignKey(ORDERS, "customer_id", CUSTOMERS, "customer_id"),
    ForeignKey(ITEMS, "product_id", PRODUCTS, "product_id"),
    ForeignKey(ITEMS, "seller_id", SELLERS, "seller_id"),
    ForeignKey(
        CUSTOMERS,
        "customer_zip_code_prefix",
        GEOLOCATION,
        "geolocation_zip_code_prefix",
    ),
    ForeignKey(
        SELLERS, "seller_zip_code_prefix", GEOLOCATION, "geolocation_zip_code_prefix"
    ),
)


def build_orphan_report(staged: Mapping[Entity, DataFrame]) -> DataFrame:
    """For each foreign key, count the child rows with a null key and those with no matching parent."""

    def count_orphans(fk: ForeignKey) -> DataFrame:
        child_counts = (
            staged[fk.child]
            .groupBy(col(fk.child_key).alias("key"))
            .agg(count("*").alias("uses"))
        )
        parent_keys = staged[fk.parent].selectExpr(f"{fk.parent_key} AS key").distinct()
        is_orphan = "key IS NOT NULL AND known IS NULL"
        return child_counts.join(
            parent_keys.withColumn("known", lit(True)), "key", "left"
        ).selectExpr(
            f"'{fk.child.staging_table}' AS child_table",
            f"'{fk.parent.staging_table}' AS parent_table",
            "coalesce(sum(uses), 0) AS child_rows",
            "coalesce(sum(uses) FILTER (WHERE key IS NULL), 0) AS null_keys",
            f"coalesce(sum(uses) FILTER (WHERE {is_orphan}), 0) AS orphan_rows",
            f"count_if({is_orphan}) AS orphan_keys",
        )

    return union_all(map(count_orphans, FOREIGN_KEYS))


def grain_violations(staged: DataFrame, entity: Entity) -> DataFrame:
    """Return one row counting the entity's duplicate keys and how many of them have conflicting values."""
    attributes = struct(*entity.attributes)
    has_complete_key = " AND ".join(f"{name} IS NOT NULL" for name in entity.key)
    key_stats = staged.groupBy(*entity.key).agg(
        count("*").alias("row_count"),
        (F.min(attributes) != F.max(attributes)).alias("conflicting"),
    )
    return key_stats.withColumn("complete", expr(has_complete_key)).selectExpr(
        "coalesce(sum(row_count), 0) AS staged_rows",
        "coalesce(sum(row_count) FILTER (WHERE NOT complete), 0) AS incomplete_rows",
        "count_if(complete) AS distinct_keys",
        "count_if(complete AND row_count > 1) AS repeated_keys",
        "count_if(complete AND conflicting) AS conflicting_keys",
        "coalesce(max(row_count) FILTER (WHERE complete), 0) AS max_rows_per_key",
    )


def with_rejection_reasons(
    raw_items: DataFrame, orders: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Add a `reasons` column listing each raw item row's rejection reasons, or an empty string if it is valid.

    Orphan ids are computed first from the id columns alone. There are usually few enough to broadcast, which
    avoids shuffling the wide rows once per parent table.
    """
    parents = {"order": orders, "product": products, "seller": sellers}
    parsed_items = read_values(raw_items)

    def find_orphan_ids(name: str) -> DataFrame:
        child_ids, parent_ids = (
            df.selectExpr(f"{name}_id AS id").distinct()
            for df in (parsed_items, parents[name])
        )
        return (
            child_ids.join(parent_ids.withColumn("known", lit(True)), "id", "left")
            .filter("known IS NULL")
            .select("id")
        )

    orphan_ids = materialize(
        union_with_label({name: find_orphan_ids(name) for name in parents}, "parent")
    )
    items = raw_items.selectExpr(
        "*", *(f"{parsing.as_id(f'{name}_id')} AS _{name}" for name in parents)
    )
    rejection_rules = {
        "no_key": f"_order IS NULL OR {parsing.as_whole('order_item_id')} IS NULL",
        "bad_price": f"({parsing.as_money('price')} >= 0) IS NOT TRUE",
        "bad_freight": f"({parsing.as_money('freight_value')} >= 0) IS NOT TRUE",
    }
    for name in parents:
        items = skew_join(
            items,
            orphan_ids.filter(f"parent = '{name}'").toDF(f"_lacks_{name}", f"_{name}"),
            f"_{name}",
        )
        rejection_rules[f"unknown_{name}"] = (
            f"_{name} IS NULL OR _lacks_{name} IS NOT NULL"
        )
    reason_exprs = ", ".join(
        f"IF({condition}, '{reason}', NULL)"
        for reason, condition in rejection_rules.items()
    )
    return items.selectExpr(
        *map(parsing.quoted, raw_items.columns),
        f"concat_ws(',', {reason_exprs}) AS reasons",
    )
