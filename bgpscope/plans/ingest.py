"""Collection jobs: from saved inputs to stored routes, runs, snapshots and events.

Every job writes into a *store* folder (by default a fresh folder under the
session's ``spark.checkpoint.dir``) holding these tables:

``routes``       clean routes, stored by source and collection
``quarantine``   rejected feed rows with their reason (feed job only)
``counts``       accepted and rejected rows per collection (feed job only)
``runs``         the run table of the source's collections
``snapshots``    per-collection mitigation snapshots (done runs only)
``events``       attack events, partitioned by source
``run_report``   what the newest run changed, one version per report

All writes replace whole collections or sources, so re-running a job or replaying a
collection leaves every table as a single run would.  A job that stops
midway is resumed by running it again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bgpscope.operators import cleaning, detection, reports
from bgpscope.plans import store
from bgpscope.schemas import ROUTE_COLUMNS, SNAPSHOTS
from bgpscope.session import checkpoint_root
from bgpscope.sources import responses
from bgpscope.sources.tables import Tables


@dataclass(frozen=True)
class Store:
    """Folder layout of one store."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    @property
    def staging(self) -> str:
        return self.path("_staging")


def new_store(spark: SparkSession, name: str) -> Store:
    return Store(store.new_location(checkpoint_root(spark), name))


# Feed -----------------------------------------------------------------------------

def ingest_feed(spark: SparkSession, feed: DataFrame, registry: DataFrame,
                target: Store) -> dict[str, int]:
    """Validate, clean, tag and store the feed by collection.

    Accepted rows go to ``routes`` and rejected rows, with their first reject
    reason, to ``quarantine``.  Both are stored by source and collection
    and replace every collection present in the input, also where none of its
    rows is left on one side.  Returns the accepted and quarantined totals,
    which together equal the input rows.
    """
    present = feed.select("source", "collected_at")
    rejected = (cleaning.analyse_routes(feed).filter(F.col("reject_reason").isNotNull())
                .select(*feed.columns, "reject_reason"))
    accepted = store.append_routes(cleaning.clean_routes(feed, registry), target.path("routes"), replaced=present)
    quarantined = store.replace_collections(rejected, target.path("quarantine"), "collected_at", present, as_they_come=True)
    ok = store.read_routes(spark, target.path("routes"), ["source", "collected_at"])
    bad = store.read_collections(spark, target.path("quarantine"), rejected.select("source", "collected_at").schema, "collected_at")
    counts = (ok.select("source", "collected_at", F.lit(1).alias("accepted"), F.lit(0).alias("rejected"))
              .unionByName(bad.select("source", "collected_at", F.lit(0).alias("accepted"), F.lit(1).alias("rejected")))
              .groupBy("source", "collected_at").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")))
    counts.write.mode("overwrite").parquet(target.path("counts"))
    return {"accepted": accepted, "quarantined": quarantined}


def ingest_feed_routes(spark: SparkSession, base: str, target: Store | None = None) -> DataFrame:
    """Load the whole route feed into a store and return the stored routes."""
    t = Tables(spark, base)
    target = target or new_store(spark, "feed-store")
    ingest_feed(spark, t.route_feed, t.asn_registry, target)
    return store.read_routes(spark, target.path("routes"))


# Collection jobs --------------------------------------------------------------------

def _raw_with_ids(raw: DataFrame) -> DataFrame:
    """Give synthesised raw routes a stable id: a hash of their origin and position."""
    rid = F.xxhash64("source", "collected_at", "prefix", "origin_asn", "as_path", "_pos")
    return raw.withColumn("id", rid).drop("_pos", "_matched")


def _store_runs(spark: SparkSession, target: Store, source: str, routes: DataFrame,
                log: DataFrame, as_of) -> DataFrame:
    """Store the routes of the logged runs, their run rows and their snapshots.

    Snapshots are taken only of runs that finished without error, so a
    half-delivered collection cannot open or close an event, and from the
    stored routes without fallbacks, so the inputs are parsed once.  Stored
    tables are read only where these runs are.  Returns the collections whose
    snapshots are new.
    """
    log = log.filter(F.col("source") == source)
    store.append_routes(routes, target.path("routes"), routes.columns, replaced=log, as_they_come=False)
    names = store.collection_names(log, "collected_at")
    stored = store.read_routes(spark, target.path("routes"), routes.columns, names)
    runs = reports.collection_runs(log, stored).join(log.select("id", "collected_at"), "id")
    store.write_runs(runs, target.path("runs"))
    done = store.read_runs(spark, target.path("runs"), names).filter(F.col("status") == "done")
    names = store.collection_names(done, "collected_at")
    seen = store.read_routes(spark, target.path("routes"), routes.columns, names)
    seen = seen.filter(~F.col("is_fallback")) if "is_fallback" in seen.columns else seen
    store.upsert_snapshots(spark, target.path("snapshots"), detection.mitigation_snapshots(seen), as_of, target.staging)
    return names


def rebuild_events(spark: SparkSession, target: Store, source: str) -> None:
    """Replace a source's events by those of its whole snapshot history."""
    history = store.read_collections(spark, target.path("snapshots"), SNAPSHOTS, "collection_ts", source=source)
    store.replace_events(spark, target.path("events"), source, detection.attack_events(history), target.staging)


def _owners_exist(registry: DataFrame) -> bool:
    return registry.filter(F.col("type") == "owner").limit(1).count() > 0


def _announced_routes(t: Tables, only: Column) -> DataFrame:
    """Clean ``ripe`` routes of the collections that ``only`` selects by ``collected_at``."""
    announced = responses.announced_prefixes(t.prefix_lists.filter(only), t.asn_registry)
    matched = responses._match_status(announced, t.prefix_status.filter(only), "inner")
    return cleaning.clean_routes(_raw_with_ids(responses._status_routes(matched, "ripe")), t.asn_registry)


def ingest_announcements(spark: SparkSession, base: str, target: Store | None = None,
                         as_of: str = "2026-10-31 00:00:00", only: Column | None = None) -> DataFrame:
    """The ``ripe`` collection job.

    Announced prefixes are matched to their routing-status responses, turned
    into raw routes, cleaned and tagged with the registry as read now, and
    stored per collection (failed runs included).  Runs are summarised; done
    runs feed the snapshot upsert, and the source's events are rebuilt from
    its whole snapshot history.  With no owners nothing is written.  ``only``,
    a condition on ``collected_at``, restricts the job to some collections.
    """
    t = Tables(spark, base)
    target = target or new_store(spark, "ripe-store")
    only = F.lit(True) if only is None else only
    if not _owners_exist(t.asn_registry):
        return spark.createDataFrame([], store.route_schema([c for c in ROUTE_COLUMNS if c != "id"]))
    _store_runs(spark, target, "ripe", _announced_routes(t, only), t.collection_log.filter(only), as_of)
    rebuild_events(spark, target, "ripe")
    return store.read_routes(spark, target.path("routes"), ROUTE_COLUMNS).select(
        "prefix", "origin_asn", "as_path", "as_path_list", "communities", "source",
        "collected_at", "is_mitigated", "mitigator_asn", "raw_data")


def newest_announcement_run(t: Tables) -> int | None:
    """Collection time (epoch microseconds) of the newest successful ``ripe`` run with prefix lists."""
    status = reports.run_status(F.col("finished_at"), F.col("error_msg"))
    runs = (t.collection_log.filter((F.col("source") == "ripe") & (status == "done"))
            .join(t.prefix_lists.select("collected_at").distinct(), "collected_at", "left_semi"))
    return runs.agg(F.unix_micros(F.max("collected_at"))).first()[0]


RUN_REPORT = ["collection_ts", "prefix", "origin_asn", "total_paths", "mitigated_paths", "is_fully_mitigated",
              "mitigator_asn", "change", "started_at"]


def collect_newest_run(spark: SparkSession, base: str, target: Store, as_of: str = "2026-10-31 00:00:00") -> DataFrame:
    """Add the newest ``ripe`` run to a store and report which prefixes came under attack or recovered.

    Inputs and stored tables are read for this run only; of the events, the
    source's own.  An event without an end tells that its prefix was under
    attack, so the snapshot history is read only if the store already holds a
    later run and the events have to be rebuilt.  Running the job again changes
    neither the store nor the report.
    """
    t = Tables(spark, base)
    newest = newest_announcement_run(t)
    at = F.timestamp_micros(F.lit(newest))
    if newest is None or not _owners_exist(t.asn_registry):
        names = store.collection_names(t.collection_log.limit(0), "collected_at")
    else:
        only = F.col("collected_at") == at
        names = _store_runs(spark, target, "ripe", _announced_routes(t, only), t.collection_log.filter(only), as_of)

    def changes() -> tuple[DataFrame, DataFrame]:
        before = detection.events_before(store.read_events(spark, target.path("events"), "ripe"), at)
        return before, detection.event_changes(before, store.read_snapshots(spark, target.path("snapshots"), names))

    added = not names.isEmpty()
    if added and store.has_later_snapshots(spark, target.path("snapshots"), "ripe", newest):
        rebuild_events(spark, target, "ripe")
    elif added:
        updated = detection.events_after(*changes())
        store.replace_events(spark, target.path("events"), "ripe", updated, target.staging)
    return store.save_version(spark, changes()[1].select(*RUN_REPORT), target.path("run_report"))


def ingest_routing_table(spark: SparkSession, base: str, target: Store | None = None,
                         as_of: str = "2026-10-31 00:00:00") -> DataFrame:
    """The ``bgpview`` collection job from routing-table dumps.

    Each dump is scanned once for all owners.  Prefixes without a usable
    status answer get an origin-only fallback route, stored with
    ``is_fallback`` but kept out of the snapshots, so a failed lookup can
    never close an attack event.
    """
    t = Tables(spark, base)
    registry = t.asn_registry
    target = target or new_store(spark, "bgpview-store")
    if not _owners_exist(registry):
        return spark.createDataFrame([], store.route_schema(ROUTE_COLUMNS + ["is_fallback"]))
    dump_prefixes = responses.routing_table_prefixes(t.table_dump, registry)
    raw = responses.routes_with_fallback(dump_prefixes, t.prefix_status)
    raw = raw.withColumn("id", F.xxhash64("source", "collected_at", "prefix", "origin_asn",
                                          "as_path", "is_fallback", "raw_data"))
    routes = cleaning.clean_routes(raw, registry, extra_columns=("is_fallback",))
    _store_runs(spark, target, "bgpview", routes, t.collection_log, as_of)
    rebuild_events(spark, target, "bgpview")
    return store.read_routes(spark, target.path("routes"), ROUTE_COLUMNS + ["is_fallback"]).select(
        "prefix", "origin_asn", "as_path", "as_path_list", "communities", "source",
        "collected_at", "is_mitigated", "mitigator_asn", "is_fallback", "raw_data")
