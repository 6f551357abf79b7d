"""Which customer accounts belong to one buyer.

A shopper who checks out as a guest and registers later has several accounts.
Accounts that share an email address, directly or through other accounts, are
one buyer, so their orders can be counted together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bozor.functions.expressions import col_of
from bozor.operators.components import smallest_reachable
from bozor.sources.tables import read_raw

#: White space of any kind, no-break and other Unicode spaces included.
EDGE_SPACES = r"(?U)^\s+|\s+$"


def email_address(email: Column | str) -> Column:
    """The address in lower case without white space around it; null if nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(col_of(email), EDGE_SPACES, "")), F.lit(""))


def buyers_of(customers: DataFrame) -> DataFrame:
    """Per customer_id: buyer_id (the smallest account of the buyer) and the buyer's number of accounts.

    All accounts of an address are linked to its smallest one, so an address
    shared by many accounts gives one link each, never all pairs.
    """
    held = customers.select("customer_id", email_address("email").alias("address")).distinct()
    addressed = held.filter(F.col("address").isNotNull())
    first = addressed.groupBy("address").agg(
        F.min("customer_id").alias("first"), F.count(F.lit(1)).alias("holders")
    )
    links = addressed.join(first.filter("holders > 1"), "address").select(
        F.col("customer_id").alias("a"), F.col("first").alias("b")
    )
    roots = smallest_reachable(links).withColumnRenamed("node", "customer_id")
    accounts = customers.select("customer_id").distinct()
    named = accounts.join(roots, "customer_id", "left").select(
        "customer_id", F.coalesce("root", "customer_id").alias("buyer_id")
    )
    sizes = named.groupBy("buyer_id").agg(F.count(F.lit(1)).alias("accounts"))
    return named.join(sizes, "buyer_id").select("customer_id", "buyer_id", "accounts")


def unify_customer_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Every account of the customer extract with its buyer and how many accounts the buyer has."""
    return buyers_of(read_raw(spark, root, "raw_customers"))
