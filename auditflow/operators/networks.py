"""Networks behind many failed logins.

An attack can come from thousands of hosts of one network, none of which
stands out.  Networks are judged from single addresses up to wide ones, and
a network counts only failures that no reported network inside it explains.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.functions.addresses import IPV4_DIGITS, IPV6_DIGITS, address_digits, network_text
from auditflow.operators.requests import failed_logins

DEFAULT_SHARE = 0.01
# Prefix lengths in bits, from single addresses up.
IPV4_LENGTHS = (32, 24, 16, 8)
IPV6_LENGTHS = (128, 64, 48, 32)


def failing_networks(requests: DataFrame, share: float = DEFAULT_SHARE) -> DataFrame:
    """Networks with at least ``share`` of all failed logins from readable addresses.

    Columns: network, failures (all in the network), own_failures (without
    those of reported networks inside it) and clients (its distinct failing
    addresses).  Clients that are no address are left out.

    Failures are counted per client string first, so each string is parsed
    once and every later step works on one row per address or network.
    """
    by_client = failed_logins(requests).groupBy("client_ip").agg(F.count(F.lit(1)).alias("n"))
    level = (by_client.select(address_digits(F.col("client_ip")).alias("prefix"), "n")
             .where(F.col("prefix").isNotNull())
             .groupBy("prefix").agg(F.sum("n").alias("failures"))
             .select("prefix", (F.length("prefix") == IPV6_DIGITS).alias("is_ipv6"), "failures",
                     F.col("failures").alias("own"), F.lit(1).cast("long").alias("clients")))
    least = F.lit(share) * level.select(F.sum("failures")).scalar()
    reported = []
    for ipv4, ipv6 in zip(IPV4_LENGTHS, IPV6_LENGTHS):
        digits = F.when(F.col("is_ipv6"), ipv6 // 4).otherwise(ipv4 // 4)
        if ipv4 < 4 * IPV4_DIGITS:
            level = (level.withColumn("prefix", F.substring("prefix", F.lit(1), digits))
                     .groupBy("prefix", "is_ipv6")
                     .agg(F.sum("failures").alias("failures"), F.sum("own").alias("own"),
                          F.sum("clients").alias("clients")))
        found = (F.col("own") >= least) & (F.col("own") > 0)
        reported.append(level.where(found))
        level = level.withColumn("own", F.when(found, 0).otherwise(F.col("own")))
    return reduce(DataFrame.union, reported).select(
        network_text(F.col("prefix"), F.col("is_ipv6")).alias("network"), "failures",
        F.col("own").alias("own_failures"), "clients")
