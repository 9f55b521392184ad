"""Duplicate catalog names and clients registered more than once.

Both group rows by a normalised text key.  Client identity groups are the
connected components of "shares an email" and "same name and birth date"
links; each client is linked to the smallest id that shares a key with it, so
no pairs of clients are formed, however many share one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstar.functions.expressions import normalise_text
from salesstar.operators.components import connected_components


def duplicate_product_names(product: DataFrame) -> DataFrame:
    """Products whose normalised name is shared with another product id."""
    named = product.select(F.col("id").alias("product_id"), normalise_text(F.col("name")).alias("normalised_name"))
    groups = (
        named.groupBy("normalised_name")
        .agg(F.countDistinct("product_id").alias("group_size"), F.min("product_id").alias("first_id"))
        .filter(F.col("group_size") >= 2)
    )
    return named.join(groups, "normalised_name").select("product_id", "normalised_name", "group_size", "first_id")


def client_link_keys(client: DataFrame) -> DataFrame:
    """(client_id, key) edges of the bipartite client-key graph."""
    email = normalise_text(F.col("email"))
    name = normalise_text(F.col("name"))
    by_email = client.filter(F.col("email").isNotNull()).select(
        F.col("id").alias("client_id"), F.concat(F.lit("e:"), email).alias("key")
    )
    by_person = client.filter(F.col("name").isNotNull() & F.col("birth_date").isNotNull()).select(
        F.col("id").alias("client_id"), F.concat_ws("|", F.lit("p"), name, F.col("birth_date").cast("string")).alias("key")
    )
    return by_email.unionByName(by_person).distinct()


def client_identity_groups(client: DataFrame) -> DataFrame:
    """Clients in an identity group of two or more: client_id, group_id (smallest id), group_size."""
    keys = client_link_keys(client)
    # linking every client to the smallest id of each key it has connects the same clients as all pairs would
    smallest = keys.groupBy("key").agg(F.min("client_id").alias("first_id"), F.max("client_id").alias("last_id"))
    links = keys.join(smallest.filter("first_id < last_id"), "key").select("client_id", "first_id")
    labels = connected_components(links).select(F.col("id").alias("client_id"), F.col("component").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size")).filter(F.col("group_size") >= 2)
    return labels.join(sizes, "label").select(
        "client_id", F.col("label").alias("group_id"), F.col("group_size").cast("bigint").alias("group_size")
    )
