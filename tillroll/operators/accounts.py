"""Merging the accounts of one person into a single customer profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.columns import SUM_MONEY
from tillroll.operators.common import unique_rows
from tillroll.operators.identity import connected_labels, contact_links


def person_ids(users: DataFrame) -> DataFrame:
    """(user_id, person_id) for every account: the smallest user_id it is connected with by email or phone, or its own."""
    labels = connected_labels(contact_links(users))
    accounts = users.select("user_id").where("user_id IS NOT NULL").distinct()
    return accounts.join(labels, "user_id", "left").select("user_id", F.coalesce("label", "user_id").alias("person_id"))


def _first(value: Column, name: str) -> Column:
    """The value of the smallest user_id that has one; of several, the first by code point."""
    return F.min(F.when(value.isNotNull(), F.struct("user_id", value.alias("value"))))["value"].alias(name)


def merge_accounts(users: DataFrame, orders: DataFrame, persons: DataFrame) -> DataFrame:
    """One profile per person with the orders and revenue of all their accounts.

    ``persons`` comes from ``person_ids``. Orders are added up by user first,
    so a person's many orders reach the join as one row per account.
    """
    tiers = F.array(*map(F.lit, schemas.LOYALTY_TIERS))
    profiles = (
        users.join(persons, "user_id")
        .groupBy("person_id")
        .agg(
            F.count_distinct("user_id").alias("accounts"),
            _first(F.col("first_name"), "first_name"),
            _first(F.col("last_name"), "last_name"),
            _first(F.lower(F.trim("email")), "email"),
            _first(F.col("phone"), "phone"),
            _first(F.trim("country"), "country"),
            F.min("signup_date").alias("signup_date"),
            F.max(F.array_position(tiers, F.lower(F.trim("loyalty_status")))).alias("tier"),
        )
    )
    placed = unique_rows(orders, "order_id", "user_id", "total_amount").where("user_id IS NOT NULL")
    by_user = placed.groupBy("user_id").agg(F.count("*").alias("orders"), F.sum("total_amount").alias("revenue"))
    by_person = by_user.join(persons, "user_id").groupBy("person_id").agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    return profiles.join(by_person, "person_id", "left").select(
        "person_id",
        "accounts",
        "first_name",
        "last_name",
        "email",
        "phone",
        "country",
        "signup_date",
        F.try_element_at(tiers, F.nullif("tier", F.lit(0)).cast("int")).alias("loyalty_status"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.col("revenue").cast(SUM_MONEY).alias("revenue"),
    )


def reassign_orders(orders: DataFrame, persons: DataFrame) -> DataFrame:
    """``orders`` with each user_id replaced by its person_id; null and unknown users stay as they are."""
    moved = orders.join(persons, "user_id", "left").withColumn("user_id", F.coalesce("person_id", "user_id"))
    return moved.select(*orders.columns)
