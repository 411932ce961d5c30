"""Independent DuckDB SQL for the queries whose result SQL can state.

Keys are query names (as in :mod:`bgpscope.jobs`); each statement reads the
input tables registered as DuckDB views under their own names, with the
session time zone set to UTC.
"""

from __future__ import annotations

from bgpscope.operators import campaigns_sql, hijacks_sql, history_sql, visibility_sql
from bgpscope.operators import cleaning_sql as c
from bgpscope.operators import detection_sql as d
from bgpscope.operators import discovery_sql as q
from bgpscope.operators import reports_sql as r
from bgpscope.plans import dashboard_sql
from bgpscope.sources import responses_sql as s

ORACLE_SQL: dict[str, str] = {
    "read_raw_routes": c.READ_RAW_ROUTES_SQL,
    "validate_routes": c.VALIDATE_ROUTES_SQL,
    "canonical_prefixes": c.CANONICAL_PREFIXES_SQL,
    "drop_reserved": c.DROP_RESERVED_SQL,
    "normalize_as_paths": c.NORMALIZE_AS_PATHS_SQL,
    "resolve_origin": c.RESOLVE_ORIGIN_SQL,
    "normalize_communities": c.NORMALIZE_COMMUNITIES_SQL,
    "tag_mitigation": c.TAG_MITIGATION_SQL,
    "clean_routes": c.CLEAN_ROUTES_SQL,
    "cleaning_stats": c.CLEANING_STATS_SQL,
    "rejects_by_collection": c.REJECTS_BY_COLLECTION_SQL,
    "mitigation_snapshots": d.MITIGATION_SNAPSHOTS_SQL,
    "attack_events": d.ATTACK_EVENTS_SQL,
    "overview_kpis": r.OVERVIEW_KPIS_SQL,
    "mitigation_by_source": r.MITIGATION_BY_SOURCE_SQL,
    "routes_by_source": r.ROUTES_BY_SOURCE_SQL,
    "distinct_sources": r.DISTINCT_SOURCES_SQL,
    "hourly_volume": r.HOURLY_VOLUME_SQL,
    "top_communities": r.TOP_COMMUNITIES_SQL,
    "path_length_stats": r.PATH_LENGTH_STATS_SQL,
    "mitigated_routes": r.MITIGATED_ROUTES_SQL,
    "top_mitigators": r.TOP_MITIGATORS_SQL,
    "registered_mitigator_counts": r.REGISTERED_MITIGATOR_COUNTS_SQL,
    "owner_mitigation": r.OWNER_MITIGATION_SQL,
    "state_distribution": r.STATE_DISTRIBUTION_SQL,
    "route_listing": r.ROUTE_LISTING_SQL,
    "event_kpis": r.EVENT_KPIS_SQL,
    "hourly_event_starts": r.HOURLY_EVENT_STARTS_SQL,
    "recent_events": r.RECENT_EVENTS_SQL,
    "attack_event_report": r.ATTACK_EVENT_REPORT_SQL,
    "owner_attack_summary": r.OWNER_ATTACK_SUMMARY_SQL,
    "mitigator_event_share": r.MITIGATOR_EVENT_SHARE_SQL,
    "snapshot_audit": r.SNAPSHOT_AUDIT_SQL,
    "prefix_attack_exposure": r.PREFIX_ATTACK_EXPOSURE_SQL,
    "collection_runs": r.COLLECTION_RUNS_SQL,
    "latest_run": r.LATEST_RUN_SQL,
    "run_history": r.RUN_HISTORY_SQL,
    "recent_runs": r.RECENT_RUNS_SQL,
    "late_arrivals": r.LATE_ARRIVALS_SQL,
    "registry_completeness": r.REGISTRY_COMPLETENESS_SQL,
    "registry_listing": r.REGISTRY_LISTING_SQL,
    "asns_by_role": r.ASNS_BY_ROLE_SQL,
    "remove_asns": r.REMOVE_ASNS_SQL,
    "ingest_feed_routes": c.CLEAN_ROUTES_SQL,
    "announced_prefixes": s.ANNOUNCED_SQL,
    "routing_table_prefixes": s.ROUTING_TABLE_PREFIXES_SQL,
    "dump_line_outcomes": s.DUMP_LINE_OUTCOMES_SQL,
    "routes_from_status": s.ROUTES_FROM_STATUS_SQL,
    "routes_with_fallback": s.ROUTES_WITH_FALLBACK_SQL,
    "collection_coverage": s.COLLECTION_COVERAGE_SQL,
    "upstream_edges": s.UPSTREAM_EDGES_SQL,
    "parse_addresses": s.PARSE_ADDRESSES_SQL,
    "asn_profiles": s.ASN_PROFILES_SQL,
    "response_health": s.RESPONSE_HEALTH_SQL,
    "flag_candidates": q.FLAG_CANDIDATES_SQL,
    "name_candidates": q.NAME_CANDIDATES_SQL,
    "discover_mitigators": q.DISCOVER_MITIGATORS_SQL,
    "mitigators_per_owner": q.MITIGATORS_PER_OWNER_SQL,
    "enrich_candidates": q.ENRICH_CANDIDATES_SQL,
    "rank_candidates": q.RANK_CANDIDATES_SQL,
    "register_mitigators": q.REGISTER_MITIGATORS_SQL,
    "discover_and_register": q.DISCOVER_AND_REGISTER_SQL,
    "upsert_registry": q.UPSERT_REGISTRY_SQL,
    "resolve_asn_profiles": q.RESOLVE_ASN_PROFILES_SQL,
    "onboard_owners": q.ONBOARD_OWNERS_SQL,
    "ingest_announcements": s.INGEST_ANNOUNCEMENTS_SQL,
    "ingest_routing_table": s.INGEST_ROUTING_TABLE_SQL,
    "export_route_csv": r.EXPORT_ROUTE_CSV_SQL,
    "export_audit_csv": r.EXPORT_AUDIT_CSV_SQL,
    "provider_daily_coverage": r.PROVIDER_DAILY_COVERAGE_SQL,
    "attack_campaigns": campaigns_sql.ATTACK_CAMPAIGNS_SQL,
    "attack_confirmations": campaigns_sql.ATTACK_CONFIRMATIONS_SQL,
    "path_takeovers": visibility_sql.PATH_TAKEOVERS_SQL,
    "prefix_outages": visibility_sql.PREFIX_OUTAGES_SQL,
    "attack_dossiers": campaigns_sql.ATTACK_DOSSIERS_SQL,
    "hijack_suspects": hijacks_sql.HIJACK_SUSPECTS_SQL,
    "registry_history": history_sql.REGISTRY_HISTORY_SQL,
    "refresh_dashboard": dashboard_sql.REFRESH_DASHBOARD_SQL,
    "event_duration_stats": r.EVENT_DURATION_STATS_SQL,
}
