"""A small hand-written shop, built as DataFrames, with known answers.

All names, emails and addresses are made up for the tests. It covers a tie
between users, a cancelled order that counts, two users with one name, a
user without orders, an unsold product, a year boundary, an empty month and
a half-cent average.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from tillroll import schemas


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


USERS = [
    (1, "Ada", "Stone", "ada@example.com", "0015550100", day("2024-02-29"), "gold", "Cote d'Ivoire"),
    (2, "Ben", "Reyes", "ben@example.com", "+1-555-0101x12", day("2024-06-01"), "bronze", "Trinidad & Tobago"),
    (3, "Ada", "Stone", "ada2@example.com", "5550102", day("2024-07-15"), "silver", "Peru"),
    (4, "Dee", "Okoro", "dee@example.com", "(555)0103", day("2025-04-01"), "platinum", "Kenya"),
    (5, "Eli", "Novak", "eli@example.com", None, None, None, None),
]
PRODUCTS = [
    (1, "Desk Lamp", "home", D("100.00"), 10, day("2023-01-01")),
    (2, "Trail Cap", "sports", D("20.00"), 500, day("2023-06-01")),
    (3, "Pocket Atlas", "books", D("10.01"), 25, day("2024-01-01")),
    (4, "Hand Cream", "beauty", D("10.00"), 40, day("2024-02-29")),
    (5, "Wool Coat", "fashion", D("800.00"), 12, None),
]
ORDERS = [
    (1, 1, ts("2024-12-31 23:59:59"), "delivered", "card", '1 Elm St, Apt "B"', D("220.00")),
    (2, 1, ts("2025-01-01 00:00:00"), "shipped", "upi", "1 Elm St, Apt 2", D("10.01")),
    (3, 2, ts("2025-01-31 23:55:00"), "cancelled", "card", "2 Oak Rd, Unit 5", D("200.00")),
    (4, 2, ts("2025-03-09 02:30:00"), "pending", "cod", "2 Oak Rd, Unit 5", D("30.01")),
    (5, 3, ts("2025-03-15 12:00:00.123456"), "delivered", "upi", "3 Ash Ln", D("20.00")),
    (6, 4, ts("2025-03-20 08:00:00"), "pending", "net_banking", None, D("0.00")),
]
ORDER_ITEMS = [
    (1, 1, 1, 2, D("100.00"), D("200.00")),
    (2, 1, 2, 1, D("20.00"), D("20.00")),
    (3, 2, 3, 1, D("10.01"), D("10.01")),
    (4, 3, 1, 2, D("100.00"), D("200.00")),
    (5, 4, 2, 1, D("20.00"), D("20.00")),
    (6, 4, 3, 1, D("10.01"), D("10.01")),
    (7, 5, 4, 2, D("10.00"), D("20.00")),
]
PAYMENTS = [
    (1, 1, "card", D("220.00"), "completed", ts("2025-01-01 00:09:59"), "PAY0000001"),
    (2, 2, "upi", D("10.01"), "failed", ts("2025-01-01 04:00:00"), "PAY0000002"),
    (3, 3, "card", D("200.00"), "refunded", ts("2025-02-01 00:25:00"), "PAY0000003"),
    (4, 4, "cod", D("30.01"), "initiated", ts("2025-03-09 03:30:00"), "PAY0000004"),
    (5, 5, "upi", D("20.00"), "completed", ts("2025-03-15 12:45:00.123456"), "PAY0000005"),
    (6, 6, "net_banking", D("0.00"), "initiated", ts("2025-03-20 08:10:00"), "PAY0000006"),
]

ROWS = {
    schemas.USERS: USERS,
    schemas.PRODUCTS: PRODUCTS,
    schemas.ORDERS: ORDERS,
    schemas.ORDER_ITEMS: ORDER_ITEMS,
    schemas.PAYMENTS: PAYMENTS,
}


def tables(spark, rows=None):
    rows = rows or ROWS
    return {name: spark.createDataFrame(rows[name], schemas.SCHEMAS[name]) for name in schemas.TABLES}
