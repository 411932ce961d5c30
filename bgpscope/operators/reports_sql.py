"""DuckDB statements of the reports, for comparison with the Spark code in tests.

Rounding half up is written with integer arithmetic,
``(2 * n * 10^k + d) // (2 * d)`` scaled by ``10^-k``, so that no binary
floating point is involved before the final value.
"""

from __future__ import annotations

from bgpscope.operators.detection_sql import with_events, with_routes, with_snapshots

AS_OF = "TIMESTAMPTZ '2026-10-31 00:00:00+00'"

OVERVIEW_KPIS_SQL = with_routes("""
SELECT count(*) AS routes,
       count(*) FILTER (WHERE is_mitigated) AS mitigated,
       count(DISTINCT prefix) AS prefixes,
       count(DISTINCT origin_asn) AS origins,
       (SELECT count(*) FROM asn_registry WHERE type = 'mitigator') AS mitigators,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE ((2 * count(*) FILTER (WHERE is_mitigated) * 1000 + count(*))
                  // (2 * count(*))) / 10.0 END AS pct_mitigated
FROM clean_routes
""")

MITIGATION_BY_SOURCE_SQL = with_routes("""
SELECT source, 'mitigated' AS status, count(*) FILTER (WHERE is_mitigated) AS total
FROM clean_routes GROUP BY source
UNION ALL
SELECT source, 'unmitigated' AS status, count(*) FILTER (WHERE NOT is_mitigated) AS total
FROM clean_routes GROUP BY source
""")

ROUTES_BY_SOURCE_SQL = with_routes(
    "SELECT source, count(*) AS total FROM clean_routes GROUP BY source")

DISTINCT_SOURCES_SQL = with_routes("SELECT DISTINCT source FROM clean_routes")

HOURLY_VOLUME_SQL = with_routes("""
SELECT date_trunc('hour', collected_at) AS hour, source, count(*) AS total
FROM clean_routes GROUP BY 1, 2
""")

TOP_COMMUNITIES_SQL = with_routes("""
SELECT CAST(row_number() OVER (ORDER BY freq DESC, community COLLATE "binary") AS INTEGER) AS rank,
       community, freq
FROM (SELECT c AS community, count(*) AS freq
      FROM (SELECT unnest(communities) AS c FROM clean_routes) GROUP BY c)
QUALIFY rank <= 12
""")

PATH_LENGTH_STATS_SQL = with_routes("""
SELECT is_mitigated,
       ((2 * sum(len(as_path_list)) * 100 + count(*)) // (2 * count(*))) / 100.0 AS avg_hops,
       CAST(min(len(as_path_list)) AS INTEGER) AS min_hops,
       CAST(max(len(as_path_list)) AS INTEGER) AS max_hops,
       count(*) AS total
FROM clean_routes GROUP BY is_mitigated
""")

MITIGATED_ROUTES_SQL = with_routes("""
SELECT prefix, mitigator_asn, source, collected_at FROM clean_routes WHERE is_mitigated
""")

TOP_MITIGATORS_SQL = with_routes("""
SELECT CAST(row_number() OVER (ORDER BY total DESC, mitigator) AS INTEGER) AS rank,
       mitigator, total
FROM (SELECT coalesce(r.name, 'AS' || CAST(c.mitigator_asn AS VARCHAR)) AS mitigator,
             CAST(count(*) AS BIGINT) AS total
      FROM clean_routes c LEFT JOIN asn_registry r ON r.asn = c.mitigator_asn
      WHERE c.is_mitigated AND c.mitigator_asn IS NOT NULL
      GROUP BY 1)
QUALIFY rank <= 8
""")

REGISTERED_MITIGATOR_COUNTS_SQL = with_routes("""
SELECT r.name, r.asn, count(*) AS routes
FROM clean_routes c JOIN asn_registry r ON r.asn = c.mitigator_asn
WHERE c.is_mitigated
GROUP BY r.name, r.asn
""")

OWNER_MITIGATION_SQL = with_routes("""
SELECT o.asn, coalesce(o.name, 'AS' || CAST(o.asn AS VARCHAR)) AS name,
       CASE WHEN o.city IS NOT NULL AND o.state IS NOT NULL THEN o.city || ' / ' || o.state
            ELSE coalesce(o.state, o.city, '—') END AS location,
       count(c.origin_asn) AS total_routes,
       count(c.origin_asn) FILTER (WHERE c.is_mitigated) AS mitigated,
       CASE WHEN count(c.origin_asn) = 0 THEN NULL
            ELSE ((2 * count(c.origin_asn) FILTER (WHERE c.is_mitigated) * 1000
                   + count(c.origin_asn)) // (2 * count(c.origin_asn))) / 10.0 END AS pct_mitigated
FROM asn_registry o LEFT JOIN clean_routes c ON c.origin_asn = o.asn
WHERE o.type = 'owner'
GROUP BY o.asn, o.name, o.city, o.state
""")

STATE_DISTRIBUTION_SQL = with_routes("""
SELECT coalesce(o.state, 'N/D') AS state, count(DISTINCT o.asn) AS asns,
       count(c.origin_asn) AS routes,
       count(c.origin_asn) FILTER (WHERE c.is_mitigated) AS mitigated
FROM asn_registry o LEFT JOIN clean_routes c ON c.origin_asn = o.asn
WHERE o.type = 'owner'
GROUP BY 1
""")

ROUTE_LISTING_SQL = with_routes("""
SELECT c.id, c.prefix, c.origin_asn, ro.name AS origin_name, c.is_mitigated,
       coalesce(rm.name, '') AS mitigator_name, c.mitigator_asn, c.source, c.as_path,
       array_to_string(c.communities, ', ') AS communities, c.collected_at
FROM (SELECT * FROM clean_routes WHERE source = 'ripe' AND is_mitigated
      ORDER BY collected_at DESC, id LIMIT 200) c
LEFT JOIN asn_registry ro ON ro.asn = c.origin_asn
LEFT JOIN asn_registry rm ON rm.asn = c.mitigator_asn
""")

EVENT_KPIS_SQL = with_events(f"""
SELECT count(*) AS total, count(*) FILTER (WHERE ended_at IS NULL) AS open,
       count(*) FILTER (WHERE started_at >= {AS_OF} - INTERVAL 24 HOURS) AS last_24h
FROM events
""")

HOURLY_EVENT_STARTS_SQL = with_events("""
SELECT date_trunc('hour', started_at) AS hour, count(*) AS events FROM events GROUP BY 1
""")

RECENT_EVENTS_SQL = with_events("""
SELECT *, CAST(row_number() OVER (ORDER BY started_at DESC, source, prefix, origin_asn)
               AS INTEGER) AS rank
FROM events QUALIFY rank <= 500
""")

ATTACK_EVENT_REPORT_SQL = with_events("""
SELECT e.source, e.prefix, e.origin_asn, ro.name AS owner_name, e.mitigator_asn,
       CASE WHEN e.mitigator_asn IS NOT NULL
            THEN coalesce(rm.name, 'AS' || CAST(e.mitigator_asn AS VARCHAR)) END AS mitigator_label,
       e.started_at, e.ended_at, e.duration_seconds, e.ended_at IS NULL AS is_open
FROM events e
LEFT JOIN asn_registry ro ON ro.asn = e.origin_asn
LEFT JOIN asn_registry rm ON rm.asn = e.mitigator_asn
""")

OWNER_ATTACK_SUMMARY_SQL = with_events("""
SELECT o.asn, coalesce(o.name, 'AS' || CAST(o.asn AS VARCHAR)) AS name,
       count(e.origin_asn) AS events,
       count(e.origin_asn) FILTER (WHERE e.ended_at IS NULL) AS open_events,
       count(DISTINCT e.prefix) AS prefixes,
       CAST(coalesce(sum(e.duration_seconds), 0) AS BIGINT) AS attack_seconds
FROM asn_registry o LEFT JOIN events e ON e.origin_asn = o.asn
WHERE o.type = 'owner'
GROUP BY o.asn, o.name
""")

MITIGATOR_EVENT_SHARE_SQL = with_events("""
SELECT e.mitigator_asn, coalesce(any_value(r.name), 'AS' || CAST(e.mitigator_asn AS VARCHAR)) AS label,
       count(*) AS events, count(DISTINCT e.prefix) AS prefixes,
       count(*) / (SELECT count(*) FROM events)::DOUBLE AS share
FROM events e LEFT JOIN asn_registry r ON r.asn = e.mitigator_asn
GROUP BY e.mitigator_asn
""")

SNAPSHOT_AUDIT_SQL = with_snapshots("""
SELECT source, collection_ts, prefix, origin_asn, total_paths, mitigated_paths,
       CAST(mitigation_ratio * 100 AS DECIMAL(8,2)) AS ratio_pct,
       is_fully_mitigated, mitigator_asn
FROM snapshots
ORDER BY collection_ts DESC, source, prefix, origin_asn
LIMIT 1000
""")

PREFIX_ATTACK_EXPOSURE_SQL = with_snapshots("""
SELECT source, prefix, origin_asn, count(*) AS snapshots,
       count(*) FILTER (WHERE is_fully_mitigated) AS fully,
       count(*) FILTER (WHERE is_fully_mitigated) / count(*)::DOUBLE AS exposure,
       min(collection_ts) AS first_seen, max(collection_ts) AS last_seen
FROM snapshots GROUP BY source, prefix, origin_asn
""")

_RUNS = """
runs AS (
  SELECT l.id, l.source,
         CASE WHEN l.finished_at IS NULL THEN 'running'
              WHEN l.error_msg IS NOT NULL AND l.error_msg <> '' THEN 'error'
              ELSE 'done' END AS status,
         l.started_at, l.finished_at,
         (SELECT count(*) FROM clean_routes c
          WHERE c.source = l.source AND c.collected_at = l.collected_at) AS records_found,
         l.error_msg
  FROM collection_log l)
"""

COLLECTION_RUNS_SQL = with_routes(f", {_RUNS} SELECT * FROM runs")

LATEST_RUN_SQL = with_routes(f""", {_RUNS}
SELECT status, finished_at FROM runs
ORDER BY started_at DESC NULLS FIRST, id LIMIT 1
""")

RUN_HISTORY_SQL = with_routes(f""", {_RUNS}
SELECT *, CASE WHEN finished_at IS NULL OR started_at IS NULL THEN NULL
               ELSE ((2 * (epoch_us(finished_at) - epoch_us(started_at)) * 10 + 1000000)
                     // 2000000) / 10.0 END AS duration_s
FROM runs ORDER BY started_at DESC NULLS FIRST, id LIMIT 20
""")

RECENT_RUNS_SQL = with_routes(f""", {_RUNS}
SELECT id, source, status, records_found, started_at, finished_at FROM runs
WHERE started_at > {AS_OF} - INTERVAL 24 HOURS
""")

LATE_ARRIVALS_SQL = """
SELECT l.id,
       (SELECT count(*) FROM route_feed f
        WHERE f.source = l.source AND f.collected_at = l.collected_at) AS rows,
       (SELECT count(*) FROM route_feed f
        WHERE f.source = l.source AND f.collected_at = l.collected_at
          AND f.received_at > l.finished_at) AS late,
       (SELECT CAST(max(trunc((epoch_us(f.received_at) - epoch_us(f.collected_at)) / 1000000))
                    AS BIGINT)
        FROM route_feed f
        WHERE f.source = l.source AND f.collected_at = l.collected_at) AS max_delay_s
FROM collection_log l
"""

REGISTRY_COMPLETENESS_SQL = """
SELECT count(*) AS total, count(*) FILTER (WHERE city IS NULL) AS missing_city
FROM asn_registry WHERE type = 'owner'
"""

REGISTRY_LISTING_SQL = """
SELECT CAST(row_number() OVER (ORDER BY type ASC NULLS LAST, asn) AS INTEGER) AS pos, *
FROM asn_registry
"""

ASNS_BY_ROLE_SQL = "SELECT asn FROM asn_registry WHERE type = 'mitigator'"

REMOVE_ASNS_SQL = "SELECT * FROM asn_registry WHERE asn NOT IN (64605, 64606)"


def _text(col: str, kind: str = "") -> str:
    if kind == "ts":
        return f"coalesce(strftime({col}, '%Y-%m-%d %H:%M:%S.%f'), '') AS {col}"
    return f"coalesce(CAST({col} AS VARCHAR), '') AS {col}"


EXPORT_ROUTE_CSV_SQL = f"""
SELECT {", ".join(_text(c) for c in ["id", "prefix", "origin_asn", "origin_name",
                                      "is_mitigated", "mitigator_name", "mitigator_asn",
                                      "source", "as_path", "communities"])},
       {_text("collected_at", "ts")}
FROM ({ROUTE_LISTING_SQL})
"""

EXPORT_AUDIT_CSV_SQL = f"""
SELECT {_text("source")}, {_text("collection_ts", "ts")},
       {", ".join(_text(c) for c in ["prefix", "origin_asn", "total_paths", "mitigated_paths",
                                      "ratio_pct", "is_fully_mitigated", "mitigator_asn"])}
FROM ({SNAPSHOT_AUDIT_SQL})
"""

PROVIDER_DAILY_COVERAGE_SQL = with_routes("""
SELECT c.mitigator_asn, coalesce(any_value(r.name), 'AS' || CAST(c.mitigator_asn AS VARCHAR))
         AS label,
       date_trunc('day', c.collected_at) AS day, count(*) AS routes,
       count(DISTINCT c.prefix) AS prefixes, count(DISTINCT c.origin_asn) AS origins
FROM clean_routes c LEFT JOIN asn_registry r ON r.asn = c.mitigator_asn
WHERE c.is_mitigated
GROUP BY c.mitigator_asn, date_trunc('day', c.collected_at)
""")

EVENT_DURATION_STATS_SQL = with_events("""
SELECT source, count(*) AS events, count(*) FILTER (WHERE ended_at IS NULL) AS open_events,
       count(*) FILTER (WHERE ended_at IS NOT NULL) AS closed_events,
       CASE WHEN count(ended_at) = 0 THEN NULL
            ELSE ((2 * sum(duration_seconds) * 10 + count(ended_at)) // (2 * count(ended_at)))
                 / 10.0 END AS avg_seconds,
       min(duration_seconds) AS min_seconds, max(duration_seconds) AS max_seconds,
       CAST(coalesce(sum(duration_seconds), 0) AS BIGINT) AS total_seconds
FROM events GROUP BY source
""")
