"""One entry point per named query: ``fn(spark, tables_dir) -> DataFrame``.

Each function reads the input tables it needs from ``tables_dir`` (one
``<name>.parquet`` dataset per table), composes the library's operators and
returns the result lazily.  Jobs that store tables write under the session's
``spark.checkpoint.dir`` (see :func:`bgpscope.session.checkpoint_root`) and
return what they read back.

Reporting clocks are parameters; the defaults describe the month the sample
collections cover (reporting time 2026-10-31 00:00 UTC).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bgpscope.operators import campaigns, cleaning, detection, discovery, hijacks, registry as reg, reports, visibility
from bgpscope.plans import dashboard, ingest, registry as registry_jobs, store
from bgpscope.session import checkpoint_root
from bgpscope.sources import responses
from bgpscope.sources.tables import Tables

AS_OF = "2026-10-31 00:00:00"
REMOVED_ASNS = [64605, 64606]


def _t(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


def routes(spark: SparkSession, base: str) -> DataFrame:
    """Clean routes of the whole feed (the input of most reports)."""
    t = _t(spark, base)
    return cleaning.clean_routes(t.route_feed, t.asn_registry)


def untagged_routes(spark: SparkSession, base: str) -> DataFrame:
    """Clean routes for reports that don't ask who protects them."""
    return cleaning.accepted_routes(_t(spark, base).route_feed)


def snapshots(spark: SparkSession, base: str) -> DataFrame:
    return detection.mitigation_snapshots(routes(spark, base))


def events(spark: SparkSession, base: str) -> DataFrame:
    return detection.attack_events(snapshots(spark, base))


def runs(spark: SparkSession, base: str) -> DataFrame:
    return reports.collection_runs(_t(spark, base).collection_log, untagged_routes(spark, base))


def runs_in(spark: SparkSession, base: str, log: DataFrame) -> DataFrame:
    """Summaries of a few runs; only feed rows of their collections are cleaned and counted."""
    times = [F.timestamp_micros(F.lit(us)) for (us,) in log.select(F.unix_micros("collected_at")).distinct().collect()]
    feed = _t(spark, base).route_feed
    feed = feed.filter(F.col("collected_at").isin(times)) if times else feed.limit(0)
    return reports.collection_runs(log, cleaning.accepted_routes(feed))


# Cleaning -------------------------------------------------------------------------

def read_raw_routes(spark, base):
    return cleaning.read_raw_routes(_t(spark, base).route_feed)


def validate_routes(spark, base):
    return cleaning.validate_routes(_t(spark, base).route_feed)


def canonical_prefixes(spark, base):
    return cleaning.canonical_prefixes(_t(spark, base).route_feed)


def normalize_as_paths(spark, base):
    return cleaning.normalize_as_paths(_t(spark, base).route_feed)


def resolve_origin(spark, base):
    return cleaning.resolve_origin(_t(spark, base).route_feed)


def normalize_communities(spark, base):
    return cleaning.normalize_communities(_t(spark, base).route_feed)


def tag_mitigation(spark, base):
    t = _t(spark, base)
    return cleaning.tag_feed(t.route_feed, t.asn_registry)


def clean_routes(spark, base):
    return routes(spark, base)


def cleaning_stats(spark, base):
    return cleaning.cleaning_stats(_t(spark, base).route_feed)


def rejects_by_collection(spark, base):
    return cleaning.rejects_by_collection(_t(spark, base).route_feed)


def drop_reserved(spark, base):
    return cleaning.drop_reserved(_t(spark, base).route_feed)


# Detection ------------------------------------------------------------------------

def mitigation_snapshots(spark, base):
    return snapshots(spark, base)


def attack_events(spark, base):
    return events(spark, base)


def prefix_attack_exposure(spark, base):
    return reports.prefix_attack_exposure(snapshots(spark, base))


def event_kpis(spark, base, as_of=AS_OF):
    return reports.event_kpis(events(spark, base), as_of)


def hourly_event_starts(spark, base):
    return reports.hourly_event_starts(events(spark, base))


def recent_events(spark, base):
    return reports.recent_events(events(spark, base), 500)


def snapshot_audit(spark, base):
    return reports.snapshot_audit(snapshots(spark, base), None, 1000)


def attack_event_report(spark, base):
    return reports.attack_event_report(events(spark, base), _t(spark, base).asn_registry)


def owner_attack_summary(spark, base):
    return reports.owner_attack_summary(events(spark, base), _t(spark, base).asn_registry)


def event_duration_stats(spark, base):
    return reports.event_duration_stats(events(spark, base))


def provider_daily_coverage(spark, base):
    return reports.provider_daily_coverage(routes(spark, base), _t(spark, base).asn_registry)


def stored_events(spark, base):
    """Attack events, written once so that several steps can read them."""
    table = store.new_location(checkpoint_root(spark), "events")
    store.write_events(events(spark, base), table)
    return store.read_events(spark, table)


def attack_campaigns(spark, base):
    return campaigns.attack_campaigns(stored_events(spark, base))


def attack_dossiers(spark, base):
    return campaigns.attack_dossiers(routes(spark, base))


def stored_snapshots(spark, base):
    """Snapshots, written once so that several steps can read them."""
    table = store.new_location(checkpoint_root(spark), "snapshots")
    snapshots(spark, base).write.parquet(table)
    return spark.read.parquet(table)


def attack_confirmations(spark, base):
    stored = stored_snapshots(spark, base)
    return campaigns.attack_confirmations(stored, detection.attack_events(stored))


def path_takeovers(spark, base):
    return visibility.path_takeovers(routes(spark, base), _t(spark, base).asn_registry)


def prefix_outages(spark, base):
    t = _t(spark, base)
    return visibility.prefix_outages(stored_snapshots(spark, base), t.collection_log, t.asn_registry)


def hijack_suspects(spark, base):
    t = _t(spark, base)
    return hijacks.hijack_suspects(routes(spark, base), announced_prefixes(spark, base), t.asn_registry)


def mitigator_event_share(spark, base):
    return reports.mitigator_event_share(events(spark, base), _t(spark, base).asn_registry)


# Route reports --------------------------------------------------------------------

def overview_kpis(spark, base):
    return reports.overview_kpis(routes(spark, base), _t(spark, base).asn_registry)


def approx_overview_kpis(spark, base):
    return reports.approx_overview_kpis(routes(spark, base))


def mitigation_by_source(spark, base):
    return reports.mitigation_by_source(routes(spark, base))


def routes_by_source(spark, base):
    return reports.routes_by_source(untagged_routes(spark, base))


def hourly_volume(spark, base):
    return reports.hourly_volume(untagged_routes(spark, base))


def top_communities(spark, base):
    return reports.top_communities(untagged_routes(spark, base), 12)


def path_length_stats(spark, base):
    return reports.path_length_stats(routes(spark, base))


def distinct_sources(spark, base):
    return reports.distinct_sources(untagged_routes(spark, base))


def top_mitigators(spark, base):
    return reports.top_mitigators(routes(spark, base), _t(spark, base).asn_registry, 8)


def registered_mitigator_counts(spark, base):
    return reports.registered_mitigator_counts(routes(spark, base), _t(spark, base).asn_registry)


def owner_mitigation(spark, base):
    return reports.owner_mitigation(routes(spark, base), _t(spark, base).asn_registry)


def state_distribution(spark, base):
    return reports.state_distribution(routes(spark, base), _t(spark, base).asn_registry)


def route_listing(spark, base):
    return reports.route_listing(routes(spark, base), _t(spark, base).asn_registry,
                                 source="ripe", mitigated=True, limit=200)


def mitigated_routes(spark, base):
    return reports.mitigated_routes(routes(spark, base))


# Runs -----------------------------------------------------------------------------

def collection_runs(spark, base):
    return runs(spark, base)


def latest_run(spark, base):
    return reports.latest_run(runs(spark, base))


def run_history(spark, base):
    return reports.run_history(runs_in(spark, base, reports.latest_runs(_t(spark, base).collection_log, 20)), 20)


def recent_runs(spark, base, as_of=AS_OF):
    return reports.recent_runs(runs_in(spark, base, reports.started_since(_t(spark, base).collection_log, as_of)), as_of)


def late_arrivals(spark, base):
    t = _t(spark, base)
    return reports.late_arrivals(t.collection_log, t.route_feed)


# Registry -------------------------------------------------------------------------

def registry_completeness(spark, base):
    return reports.registry_completeness(_t(spark, base).asn_registry, "owner")


def registry_listing(spark, base):
    return reports.registry_listing(_t(spark, base).asn_registry)


def asns_by_role(spark, base):
    return cleaning.asns_by_role(_t(spark, base).asn_registry, "mitigator")


def upsert_registry(spark, base):
    return registry_jobs.apply_edits(spark, base)


def registry_history(spark, base):
    """Every version of every registry entry; the current registry is stored beside them."""
    return registry_jobs.keep_history(spark, base)[0]


def remove_asns(spark, base):
    return reg.remove_asns(_t(spark, base).asn_registry, REMOVED_ASNS)


def resolve_asn_profiles(spark, base):
    t = _t(spark, base)
    return reg.resolve_asn_profiles(t.asn_lookups, t.asn_registry)


# Sources --------------------------------------------------------------------------

def announced_prefixes(spark, base):
    t = _t(spark, base)
    return responses.announced_prefixes(t.prefix_lists, t.asn_registry)


def routing_table_prefixes(spark, base):
    t = _t(spark, base)
    return responses.routing_table_prefixes(t.table_dump, t.asn_registry)


def dump_line_outcomes(spark, base):
    t = _t(spark, base)
    return responses.dump_line_outcomes(t.table_dump, t.asn_registry)


def routes_from_status(spark, base):
    t = _t(spark, base)
    return responses.routes_from_status(announced_prefixes(spark, base), t.prefix_status)


def routes_with_fallback(spark, base):
    t = _t(spark, base)
    return responses.routes_with_fallback(routing_table_prefixes(spark, base), t.prefix_status)


def collection_coverage(spark, base):
    t = _t(spark, base)
    return responses.collection_coverage(announced_prefixes(spark, base), t.prefix_status)


def upstream_edges(spark, base):
    return responses.upstream_edges(_t(spark, base).neighbour_lists)


def parse_addresses(spark, base):
    return responses.parse_addresses(_t(spark, base).asn_lookups)


def asn_profiles(spark, base):
    return responses.asn_profiles(_t(spark, base).asn_lookups)


def response_health(spark, base):
    t = _t(spark, base)
    return responses.response_health({
        "prefix_lists": t.prefix_lists, "prefix_status": t.prefix_status,
        "neighbour_lists": t.neighbour_lists, "asn_lookups": t.asn_lookups})


# Discovery ------------------------------------------------------------------------

def _edges(spark, base):
    return responses.upstream_edges(_t(spark, base).neighbour_lists)


def flag_candidates(spark, base):
    return discovery.flag_candidates(_edges(spark, base), _t(spark, base).asn_lookups)


def name_candidates(spark, base):
    return discovery.name_candidates(_edges(spark, base), _t(spark, base).asn_lookups)


def discover_mitigators(spark, base):
    t = _t(spark, base)
    return discovery.discover_mitigators(_edges(spark, base), t.asn_lookups, t.asn_registry)


def mitigators_per_owner(spark, base):
    return discovery.mitigators_per_owner(_edges(spark, base), _t(spark, base).asn_lookups)


def enrich_candidates(spark, base):
    return discovery.enrich_candidates(_edges(spark, base), _t(spark, base).asn_lookups)


def rank_candidates(spark, base):
    t = _t(spark, base)
    return discovery.rank_candidates(_edges(spark, base), t.asn_lookups, t.asn_registry)


def register_mitigators(spark, base, as_of=AS_OF):
    return registry_jobs.register_discovered(spark, base, as_of).registry


def onboard_owners(spark, base, as_of=AS_OF):
    """Apply registry edits, then register providers upstream of newly saved owners."""
    return registry_jobs.onboard_owners(spark, base, as_of).registry


def refresh_dashboard(spark, base):
    """Store the clean routes, then compute every dashboard total from the stored ones."""
    target = ingest.new_store(spark, "dashboard-store")
    store.append_routes(routes(spark, base), target.path("routes"))
    return dashboard.refresh_dashboard(spark, target, registry_jobs.apply_edits(spark, base))


def discover_and_register(spark, base, as_of=AS_OF):
    """The providers that the weekly search added to the registry."""
    return registry_jobs.register_discovered(spark, base, as_of).added.select("asn", "name", "country", "type")


# Storage jobs ---------------------------------------------------------------------

def export_route_csv(spark, base):
    """Write the route listing as CSV and return the file read back as text."""
    listing = store.as_text(route_listing(spark, base))
    path = store.export_csv(listing, store.new_location(checkpoint_root(spark), "route-csv"))
    return store.read_csv_text(spark, path, listing.columns)


def export_audit_csv(spark, base):
    """Write the snapshot audit listing as CSV and return the file read back as text."""
    audit = store.as_text(snapshot_audit(spark, base))
    path = store.export_csv(audit, store.new_location(checkpoint_root(spark), "audit-csv"))
    return store.read_csv_text(spark, path, audit.columns)


# Collection jobs ------------------------------------------------------------------

def ingest_feed_routes(spark, base):
    return ingest.ingest_feed_routes(spark, base)


def ingest_announcements(spark, base):
    return ingest.ingest_announcements(spark, base)


def ingest_routing_table(spark, base):
    return ingest.ingest_routing_table(spark, base)
