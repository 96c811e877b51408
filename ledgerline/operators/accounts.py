"""Retail chains: customer accounts of one trading name, whatever their market and spelling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.tables import StarTables


def link_customer_accounts(t: StarTables) -> DataFrame:
    """Per customer account the chain it belongs to, with the chain's number of accounts and markets.

    Names are compared in lower case with single spaces. A chain is named by
    the shortest name that an account's own begins with, word for word, so
    'Orbit Mart Holdings Limited' joins 'ORBIT  Mart' where that account exists.
    Each name looks up its own beginnings, so no two names are compared.
    """
    plain = F.lower(F.trim(F.regexp_replace("customer", r"\s+", " ")))
    accounts = t.dim_customer.select("customer_code", "market", plain.alias("name"))
    names = accounts.select("name").distinct()
    words = F.split("name", " ")
    beginnings = F.transform(F.sequence(F.lit(1), F.size(words)), lambda n: F.array_join(F.slice(words, F.lit(1), n), " "))
    chains = (
        names.select("name", F.explode(beginnings).alias("chain_name"))
        .join(names.select(F.col("name").alias("chain_name")), "chain_name", "left_semi")
        .groupBy("name")
        .agg(F.min_by("chain_name", F.length("chain_name")).alias("chain_name"))
    )
    linked = accounts.join(chains, "name").select("customer_code", "market", "chain_name")
    sizes = linked.groupBy("chain_name").agg(
        F.count_distinct("customer_code").alias("accounts"), F.count_distinct("market").alias("markets")
    )
    return linked.join(sizes, "chain_name").select("customer_code", "chain_name", "accounts", "markets")
