"""Schemas for the eight entities in a marketplace export, and the rules for inferring their field types."""

from dataclasses import dataclass
from enum import Enum

# Metadata columns that the collector adds to every raw row: its position in the export and its arrival time.
LINE_NO = "line_no"
LANDED_AT = "landed_at"

# Hash of the raw row, stored in staging so that streaming jobs can detect duplicates.
ROW_DIGEST = "row_digest"

# customer_id identifies an account; this field identifies the person, who may have multiple accounts.
PERSON_ID = "customer_unique_id"


class Kind(Enum):
    """The logical type of a field, which determines how its raw string is parsed."""

    TEXT = "text"
    ID = "id"
    TIME = "time"
    MONEY = "money"
    WHOLE = "whole"
    REAL = "real"


NUMERIC_KINDS = (Kind.MONEY, Kind.WHOLE, Kind.REAL)
TYPED_KINDS = (Kind.TIME, *NUMERIC_KINDS)

# Export naming conventions used for type inference: join keys, timestamp keywords, money
# keywords, and the one text field whose name contains a money keyword.
ID_FIELDS = ("customer_id", "order_id", "product_id", "seller_id")
TIME_KEYWORDS = ("date", "timestamp")
MONEY_KEYWORDS = ("price", "value", "amount", "payment")
TEXT_OVERRIDE_FIELDS = ("payment_type",)

# Numeric fields that name-based inference would miss or misclassify as money.
DECLARED_KINDS = {
    "order_item_id": Kind.WHOLE,
    "payment_sequential": Kind.WHOLE,
    "payment_installments": Kind.WHOLE,
    "review_score": Kind.WHOLE,
    "product_weight_g": Kind.WHOLE,
    "customer_zip_code_prefix": Kind.WHOLE,
    "seller_zip_code_prefix": Kind.WHOLE,
    "geolocation_zip_code_prefix": Kind.WHOLE,
    "geolocation_lat": Kind.REAL,
    "geolocation_lng": Kind.REAL,
}


def infer_field_kind(
    field: str, text_fields: tuple[str, ...] = TEXT_OVERRIDE_FIELDS
) -> Kind:
    """Return a field's declared kind, or infer it from the name so that new columns need no configuration."""
    if field in text_fields:
        return Kind.TEXT
    if field in DECLARED_KINDS:
        return DECLARED_KINDS[field]
    if field in ID_FIELDS:
        return Kind.ID
    if any(keyword in field for keyword in TIME_KEYWORDS):
        return Kind.TIME
    if any(keyword in field for keyword in MONEY_KEYWORDS):
        return Kind.MONEY
    return Kind.TEXT


@dataclass(frozen=True)
class Entity:
    """A table in the export. `key` is the intended grain, but raw data may contain duplicate keys.

    If `keeps_digests` is set, full loads store row hashes so that a streaming job can take over from them.
    """

    name: str
    key: tuple[str, ...]
    attributes: tuple[str, ...]
    keeps_digests: bool = False

    @property
    def fields(self) -> tuple[str, ...]:
        return self.key + self.attributes

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def staging_table(self) -> str:
        return f"stg_{self.name}"


ORDERS = Entity(
    "orders",
    key=("order_id",),
    attributes=(
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
)
ITEMS = Entity(
    "order_items",
    key=("order_id", "order_item_id"),
    attributes=(
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
)
PAYMENTS = Entity(
    "order_payments",
    key=("order_id", "payment_sequential"),
    attributes=("payment_type", "payment_installments", "payment_value"),
)
REVIEWS = Entity(
    "order_reviews",
    key=("review_id",),
    attributes=(
        "order_id",
        "review_score",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
)
CUSTOMERS = Entity(
    "customers",
    key=("customer_id",),
    attributes=(
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    keeps_digests=True,
)
PRODUCTS = Entity(
    "products",
    key=("product_id",),
    attributes=("product_category_name", "product_weight_g"),
)
SELLERS = Entity(
    "sellers",
    key=("seller_id",),
    attributes=("seller_zip_code_prefix", "seller_city", "seller_state"),
)
GEOLOCATION = Entity(
    "geolocation",
    key=(),
    attributes=("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"),
)

ENTITIES = (ORDERS, ITEMS, PAYMENTS, REVIEWS, CUSTOMERS, PRODUCTS, SELLERS, GEOLOCATION)
