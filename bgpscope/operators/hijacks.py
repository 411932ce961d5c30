"""Monitored prefixes that were announced by networks other than their owners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bgpscope.operators.cleaning import canonical_prefixes


def prefix_owners(announced: DataFrame) -> DataFrame:
    """``prefix, owners``: every monitored network that ever listed a prefix, in canonical form."""
    listed = announced.select(F.col("origin_asn").alias("id"), "prefix").distinct()
    return (canonical_prefixes(listed).groupBy(F.col("network").alias("prefix"))
            .agg(F.collect_set("id").alias("owners")))


def hijack_suspects(routes: DataFrame, announced: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per owned prefix and other network that originated it.

    ``contested`` counts the collections in which an owner originated the
    prefix too.  Routes are counted per collection and origin before they meet
    the owners, and the origins of one prefix in one collection are compared
    in one row, so repeated routes cost nothing.
    """
    collection = ["prefix", "source", "collected_at"]
    seen = routes.groupBy(*collection, "origin_asn").agg(F.count(F.lit(1)).alias("routes"))
    owned = F.array_contains("owners", F.col("origin_asn"))
    others = F.collect_list(F.when(~F.col("owned"), F.struct("origin_asn", "routes")))
    suspects = (seen.join(prefix_owners(announced), "prefix").withColumn("owned", owned)
                .groupBy(*collection).agg(F.bool_or("owned").alias("contested"), others.alias("others"))
                .select(*collection, "contested", F.inline("others")))
    found = suspects.groupBy("prefix", "origin_asn").agg(
        F.sum("routes").alias("routes"), F.count(F.lit(1)).alias("collections"), F.count_if("contested").alias("contested"),
        F.min("collected_at").alias("first_seen"), F.max("collected_at").alias("last_seen"))
    types = registry.select(F.col("asn").alias("origin_asn"), F.col("type").alias("origin_type"))
    return found.join(types, "origin_asn", "left").select(
        "prefix", "origin_asn", "origin_type", "routes", "collections", "contested", "first_seen", "last_seen")
