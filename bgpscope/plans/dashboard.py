"""All dashboard totals from one pass over the stored routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bgpscope.operators.reports import asn_label
from bgpscope.plans import store
from bgpscope.plans.ingest import Store

DIMENSIONS = ["source", "hour", "origin_asn", "mitigator_asn"]


def route_totals(routes: DataFrame) -> DataFrame:
    """``dimension`` and one of :data:`DIMENSIONS`, with ``total`` and ``mitigated`` routes per value.

    Routes are read once.  They are counted per combination of all dimensions,
    and only these counts are grouped again for each dimension.
    """
    counts = (routes.groupBy("source", F.date_trunc("hour", "collected_at").alias("hour"), "origin_asn", "mitigator_asn")
              .agg(F.count(F.lit(1)).alias("total"), F.count_if("is_mitigated").alias("mitigated")))
    columns = [F.col(name) for name in DIMENSIONS]
    # A dimension is grouped by where its grouping flag is 0.
    grouped = F.coalesce(*[F.when(F.grouping(name) == 0, F.lit(name)) for name in DIMENSIONS])
    return counts.groupingSets([[column] for column in columns], *columns).agg(
        grouped.alias("dimension"), F.sum("total").alias("total"), F.sum("mitigated").alias("mitigated"))


def dashboard_report(totals: DataFrame, registry: DataFrame) -> DataFrame:
    """``report, label, total, mitigated`` from the totals and the current registry.

    Reports: ``all``, ``source``, ``hour``, ``owner`` and ``state`` (of every
    registered owner, also without routes) and ``mitigator`` (mitigated routes
    by provider name).
    """
    def of(dimension: str) -> DataFrame:
        return totals.filter(F.col("dimension") == dimension)

    def report(name: str, rows: DataFrame, label) -> DataFrame:
        sums = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("total", "mitigated")]
        rows = rows.agg(*sums).withColumn("label", F.lit("all")) if label is None else rows.groupBy(label.alias("label")).agg(*sums)
        return rows.select(F.lit(name).alias("report"), "label", "total", "mitigated")

    entries = registry.select("asn", "name", "type", "state")
    owners = entries.filter(F.col("type") == "owner").join(of("origin_asn"), F.col("asn") == F.col("origin_asn"), "left")
    providers = of("mitigator_asn").filter(F.col("mitigator_asn").isNotNull()).join(
        entries, F.col("asn") == F.col("mitigator_asn"), "left")
    reports = [
        report("all", of("source"), None),
        report("source", of("source"), F.col("source")),
        report("hour", of("hour"), F.date_format("hour", "yyyy-MM-dd HH:mm")),
        report("owner", owners, F.col("asn").cast("string")),
        report("state", owners, F.coalesce("state", F.lit("N/D"))),
        report("mitigator", providers, asn_label(F.col("name"), F.col("mitigator_asn"))),
    ]
    whole = reports[0]
    for part in reports[1:]:
        whole = whole.unionByName(part)
    return whole


def refresh_dashboard(spark: SparkSession, target: Store, registry: DataFrame) -> DataFrame:
    """Count the stored routes, then write the report table and return it.

    Tags stay as stored; names, owners and states are those of ``registry``.
    """
    routes = store.read_routes(spark, target.path("routes"), ["source", "collected_at", "prefix", "origin_asn",
                                                              "is_mitigated", "mitigator_asn"])
    totals = store.save_version(spark, route_totals(routes), target.path("route_totals"))
    return store.save_version(spark, dashboard_report(totals, registry), target.path("dashboard"))
