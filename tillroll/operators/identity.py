"""Grouping user accounts that share contact details.

Two accounts are linked when any of their rows share a normalized email
(trimmed, lower-cased) or a phone (exact text); groups are the connected
components of these links, chains included.

The graph is bipartite: accounts on one side, contact values on the other.
Each round gives every contact value the smallest label of its accounts and
every account the smallest label of its contact values, both as grouped
minimums. An account that finds a smaller label passes it on to the account
its old label names, and every label is then replaced by its own account's
label, so a chain shortens to a fraction each round. Labels only shrink, and a
round that changes nothing ends the search. A contact value shared by a large share of all accounts is
combined map-side like any other key. Labels are checkpointed each round so
the plan does not grow with the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import normalized_unicode
from tillroll.session import checkpoint_root


def contact_links(users: DataFrame) -> DataFrame:
    """(user_id, contact) for every non-null normalized email and phone."""
    emails = users.select("user_id", F.concat(F.lit("e:"), normalized_unicode("email")).alias("contact"))
    phones = users.select("user_id", F.concat(F.lit("p:"), F.col("phone")).alias("contact"))
    return (
        emails.unionByName(phones)
        .where(F.col("user_id").isNotNull() & F.col("contact").isNotNull())
        .distinct()
    )


def connected_labels(links: DataFrame) -> DataFrame:
    """(user_id, label): the smallest user_id reachable through shared contacts."""
    checkpoint_root(links.sparkSession)
    links = links.checkpoint(eager=True)
    labels = links.select("user_id").distinct().withColumn("label", F.col("user_id")).checkpoint(eager=True)
    while True:
        contact_label = links.join(labels, "user_id").groupBy("contact").agg(F.min("label").alias("_c"))
        proposed = links.join(contact_label, "contact").groupBy("user_id").agg(F.min("_c").alias("_p"))
        moved = labels.join(proposed, "user_id").where(F.col("_p") < F.col("label")).checkpoint(eager=True)
        if moved.isEmpty():
            return labels
        smaller = moved.select("user_id", "_p").unionByName(moved.select(F.col("label").alias("user_id"), "_p"))
        lowest = smaller.groupBy("user_id").agg(F.min("_p").alias("_p"))
        updated = labels.join(lowest, "user_id", "left").select("user_id", F.least("label", "_p").alias("label"))
        named = updated.select(F.col("user_id").alias("label"), F.col("label").alias("_next"))
        labels = (
            updated.join(named, "label").select("user_id", F.least("label", "_next").alias("label")).checkpoint(eager=True)
        )


def user_identity_groups(users: DataFrame) -> DataFrame:
    """(user_id, group_id, group_size) for every account linked to another one."""
    labels = connected_labels(contact_links(users))
    sizes = labels.groupBy("label").agg(F.count("*").alias("group_size")).where(F.col("group_size") > 1)
    return labels.join(sizes, "label").select(
        "user_id", F.col("label").alias("group_id"), F.col("group_size").cast("bigint")
    )
