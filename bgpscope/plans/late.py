"""Fold feed rows that arrived after their run had finished into the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bgpscope.operators import cleaning, detection
from bgpscope.operators.reports import run_status
from bgpscope.plans import store
from bgpscope.plans.ingest import Store, rebuild_events
from bgpscope.schemas import ROUTE_COLUMNS, SNAPSHOT_KEY


def routes_of_runs(feed: DataFrame, log: DataFrame, registry: DataFrame) -> DataFrame:
    """Clean routes of successful runs, each with ``is_late``: whether it came after its run had finished.

    Runs that share source and collection count as one, with the latest finish.
    They have one short row each, so they go to the routes.
    """
    done = log.filter(run_status(F.col("finished_at"), F.col("error_msg")) == "done")
    runs = done.groupBy("source", "collected_at").agg(F.max("finished_at").alias("finished_at"))
    routes = cleaning.clean_routes(feed, registry, extra_columns=("received_at",))
    return (routes.join(F.broadcast(runs), ["source", "collected_at"])
            .select(*ROUTE_COLUMNS, (F.col("received_at") > F.col("finished_at")).alias("is_late")))


def corrections(routes: DataFrame) -> DataFrame:
    """Every snapshot that late routes change, with its measures before and after."""
    on_time = ~F.col("is_late")
    found = routes.groupBy("source", F.col("collected_at").alias("collection_ts"), "prefix", "origin_asn").agg(
        F.count_if(on_time).alias("stored_paths"), F.count_if("is_late").alias("late_paths"),
        F.bool_and(F.when(on_time, F.col("is_mitigated"))).alias("was_fully_mitigated"),
        F.bool_and("is_mitigated").alias("is_fully_mitigated"), F.min("mitigator_asn").alias("mitigator_asn"))
    return found.filter("late_paths > 0").select(*SNAPSHOT_KEY, "stored_paths", "late_paths", "was_fully_mitigated",
                                                 "is_fully_mitigated", "mitigator_asn")


def fold_late_routes(spark: SparkSession, feed: DataFrame, log: DataFrame, registry: DataFrame, target: Store,
                     as_of) -> DataFrame:
    """Bring a store up to date with late rows; return the snapshots that they correct.

    A collection with late rows is written anew from the feed, which holds its
    punctual rows too, so running the job again changes nothing.  Snapshots are
    computed only for the keys that late rows touch, and events are rebuilt
    only for sources with such rows.
    """
    routes = routes_of_runs(feed, log, registry)
    report = store.save_version(spark, corrections(routes), target.path("corrections"))
    names = store.collection_names(report, "collection_ts")
    if names.isEmpty():
        return report
    touched = report.select("source", F.col("collection_ts").alias("collected_at")).distinct()
    store.append_routes(routes.join(F.broadcast(touched), ["source", "collected_at"], "left_semi"), target.path("routes"))

    stored = store.read_routes(spark, target.path("routes"), collections=names)
    keys = report.select("source", F.col("collection_ts").alias("collected_at"), "prefix", "origin_asn")
    fresh = detection.mitigation_snapshots(stored.join(keys, keys.columns, "left_semi"))
    store.upsert_snapshots(spark, target.path("snapshots"), fresh, as_of, target.staging)
    for (source,) in report.select("source").distinct().collect():
        rebuild_events(spark, target, source)
    return report
