"""Schemas and declared constraints of the five shop tables.

The tables form a small star: users and products are parents, orders refer to
users, order lines refer to orders and products, and payments refer to orders.
Spark enforces none of these constraints on Parquet, so they are kept here as
data and checked by the operators in :mod:`tillroll.operators.quality`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

USERS = "shop_users"
PRODUCTS = "shop_products"
ORDERS = "shop_orders"
ORDER_ITEMS = "shop_order_items"
PAYMENTS = "shop_payments"

# Parents come before children, the order in which a load must run.
TABLES = (USERS, PRODUCTS, ORDERS, ORDER_ITEMS, PAYMENTS)

SCHEMAS: dict[str, T.StructType] = {
    USERS: T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("first_name", T.StringType()),
            T.StructField("last_name", T.StringType()),
            T.StructField("email", T.StringType()),
            T.StructField("phone", T.StringType()),
            T.StructField("signup_date", T.DateType()),
            T.StructField("loyalty_status", T.StringType()),
            T.StructField("country", T.StringType()),
        ]
    ),
    PRODUCTS: T.StructType(
        [
            T.StructField("product_id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("category", T.StringType()),
            T.StructField("price", MONEY),
            T.StructField("stock_qty", T.LongType()),
            T.StructField("created_at", T.DateType()),
        ]
    ),
    ORDERS: T.StructType(
        [
            T.StructField("order_id", T.LongType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("order_date", T.TimestampNTZType()),
            T.StructField("status", T.StringType()),
            T.StructField("payment_method", T.StringType()),
            T.StructField("shipping_address", T.StringType()),
            T.StructField("total_amount", MONEY),
        ]
    ),
    ORDER_ITEMS: T.StructType(
        [
            T.StructField("order_item_id", T.LongType()),
            T.StructField("order_id", T.LongType()),
            T.StructField("product_id", T.LongType()),
            T.StructField("quantity", T.LongType()),
            T.StructField("unit_price", MONEY),
            T.StructField("line_total", MONEY),
        ]
    ),
    PAYMENTS: T.StructType(
        [
            T.StructField("payment_id", T.LongType()),
            T.StructField("order_id", T.LongType()),
            T.StructField("payment_method", T.StringType()),
            T.StructField("amount", MONEY),
            T.StructField("payment_status", T.StringType()),
            T.StructField("payment_date", T.TimestampNTZType()),
            T.StructField("transaction_id", T.StringType()),
        ]
    ),
}

PRIMARY_KEYS: dict[str, str] = {
    USERS: "user_id",
    PRODUCTS: "product_id",
    ORDERS: "order_id",
    ORDER_ITEMS: "order_item_id",
    PAYMENTS: "payment_id",
}

# Columns declared NOT NULL, primary keys excluded (the key check covers them).
REQUIRED: dict[str, tuple[str, ...]] = {
    USERS: ("first_name", "last_name", "email"),
    PRODUCTS: ("name", "category", "price", "stock_qty"),
    ORDERS: ("user_id", "order_date", "status", "payment_method", "total_amount"),
    ORDER_ITEMS: ("order_id", "product_id", "quantity", "unit_price", "line_total"),
    PAYMENTS: (
        "order_id",
        "payment_method",
        "amount",
        "payment_status",
        "payment_date",
        "transaction_id",
    ),
}

UNIQUE: dict[str, tuple[str, ...]] = {
    USERS: ("email",),
    PAYMENTS: ("transaction_id",),
}


@dataclass(frozen=True)
class ForeignKey:
    """A child column that must name an existing parent key."""

    name: str
    child: str
    column: str
    parent: str

    @property
    def parent_key(self) -> str:
        return PRIMARY_KEYS[self.parent]

    @property
    def child_key(self) -> str:
        return PRIMARY_KEYS[self.child]


FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("orders.user_id", ORDERS, "user_id", USERS),
    ForeignKey("order_items.order_id", ORDER_ITEMS, "order_id", ORDERS),
    ForeignKey("order_items.product_id", ORDER_ITEMS, "product_id", PRODUCTS),
    ForeignKey("payments.order_id", PAYMENTS, "order_id", ORDERS),
)

# Value domains the generator draws from, with their weights.
LOYALTY_TIERS = ("bronze", "silver", "gold", "platinum")
LOYALTY_WEIGHTS = (0.4, 0.3, 0.2, 0.1)
CATEGORIES = ("electronics", "fashion", "home", "beauty", "sports", "books")
ORDER_STATUSES = ("pending", "shipped", "delivered", "cancelled")
ORDER_STATUS_WEIGHTS = (0.2, 0.4, 0.35, 0.05)
PAYMENT_METHODS = ("card", "upi", "cod", "net_banking")
PAYMENT_STATUSES = ("initiated", "completed", "failed", "refunded")
PAYMENT_STATUS_WEIGHTS = (0.1, 0.75, 0.1, 0.05)


def column_names(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields]


def optional_columns(table: str) -> list[str]:
    required = set(REQUIRED[table]) | {PRIMARY_KEYS[table]}
    return [c for c in column_names(table) if c not in required]
