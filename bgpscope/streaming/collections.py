"""Keep snapshots and events current as collection runs finish.

The trigger is the run *manifest* (one row per collection run, written by
the collector when the run ends), never the route files: a half-delivered
collection could otherwise look fully mitigated and open a false event.
For each micro-batch of manifests:

1. runs that are not finished are skipped (a later manifest of the same run
   is processed when it arrives), and runs already processed are ignored, so
   replayed manifests change nothing;
2. finished runs with an error keep their routes but give no snapshot;
3. for the remaining runs the routes of exactly those collections are read
   from the feed, cleaned and tagged with the registry read afresh, turned
   into snapshots and upserted; the events of every touched source are then
   rebuilt from that source's whole snapshot history;
4. the processed run ids are recorded last, so a batch interrupted before
   that point is simply redone.

Progress lives in the streaming checkpoint; a restart resumes from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bgpscope.operators import cleaning, detection, reports
from bgpscope.plans import store
from bgpscope.plans.ingest import Store, rebuild_events
from bgpscope.schemas import ASN_REGISTRY, COLLECTION_LOG, ROUTE_FEED


def _processed_ids(spark: SparkSession, target: Store) -> DataFrame:
    path = target.path("processed_runs")
    if store._exists(spark, path):
        return spark.read.parquet(path).select("id")
    return spark.createDataFrame([], "id long")


def process_manifests(spark: SparkSession, manifests: DataFrame, feed: DataFrame,
                      registry: DataFrame, target: Store, as_of) -> int:
    """Process one batch of run manifests; returns the number of new done runs."""
    finished = (manifests.filter(F.col("finished_at").isNotNull())
                .dropDuplicates(["id"])
                .join(_processed_ids(spark, target), "id", "left_anti")).cache()
    try:
        status = reports.run_status(F.col("finished_at"), F.col("error_msg"))
        done = finished.filter(status == "done").select("source", "collected_at").distinct()
        at = F.unix_micros("collected_at")
        n_done, first, last = done.agg(F.count(F.lit(1)), F.min(at), F.max(at)).first()
        if n_done:
            # The span of the batch filters the feed's scan; the runs, a short row each, go to the routes.
            span = F.col("collected_at").between(*[F.timestamp_micros(F.lit(us)) for us in (first, last)])
            rows = feed.filter(span).join(F.broadcast(done), ["source", "collected_at"], "left_semi")
            routes = cleaning.clean_routes(rows, registry)
            fresh = detection.mitigation_snapshots(routes)
            store.upsert_snapshots(spark, target.path("snapshots"), fresh, as_of,
                                   target.staging)
            for (source,) in done.select("source").distinct().collect():
                rebuild_events(spark, target, source)
        finished.select("id").write.mode("append").parquet(target.path("processed_runs"))
        return n_done
    finally:
        finished.unpersist()


def start_collections(spark: SparkSession, landing: str, feed_path: str, registry_path: str,
                      target: Store, checkpoint: str, as_of="2026-10-31 00:00:00",
                      available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream run manifests from ``landing`` and keep ``target`` up to date.

    A micro-batch takes all manifests that have arrived, unless
    ``max_files_per_trigger`` limits it: events are rebuilt once per batch, so
    a backlog of many runs costs little more than one run.

    The feed and the registry are read again in every micro-batch, so a
    registry change applies to the next collection processed.
    """
    reader = spark.readStream.schema(COLLECTION_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        feed = spark.read.schema(ROUTE_FEED).parquet(feed_path)
        registry = spark.read.schema(ASN_REGISTRY).parquet(registry_path)
        process_manifests(spark, batch, feed, registry, target, as_of)

    writer = (reader.parquet(landing).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(each))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
