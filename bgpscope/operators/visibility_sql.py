"""DuckDB statements of takeovers, outages and late routes, for comparison in tests."""

from __future__ import annotations

from bgpscope.operators.cleaning_sql import clean_routes_sql
from bgpscope.operators.detection_sql import EVENTS_FROM_SNAPSHOTS_SQL, with_snapshots

# Every network ever seen on a path to a key is tested against each of the key's snapshots.
PATH_TAKEOVERS_SQL = with_snapshots(f"""
, hops AS (
  SELECT DISTINCT source, prefix, origin_asn, unnest(as_path_list) AS asn FROM clean_routes),
carried AS (
  SELECT h.asn, r.source || '|' || h.asn AS source, r.prefix, r.origin_asn, r.collected_at AS collection_ts,
         bool_and(list_contains(r.as_path_list, h.asn)) AS is_fully_mitigated, h.asn AS mitigator_asn
  FROM clean_routes r JOIN hops h ON h.source = r.source AND h.prefix = r.prefix AND h.origin_asn = r.origin_asn
  WHERE h.asn <> r.origin_asn GROUP BY ALL),
stretches AS ({EVENTS_FROM_SNAPSHOTS_SQL.replace("FROM snapshots", "FROM carried")}),
firsts AS (SELECT source, prefix, origin_asn, min(collection_ts) AS at FROM carried GROUP BY ALL)
SELECT s.mitigator_asn AS asn, any_value(g.type) AS type, count(*) AS takeovers,
       count(*) FILTER (WHERE s.ended_at IS NULL) AS open_takeovers, count(DISTINCT s.prefix) AS prefixes,
       count(DISTINCT s.origin_asn) AS origins, CAST(coalesce(sum(s.duration_seconds), 0) AS BIGINT) AS seconds
FROM stretches s JOIN firsts f ON f.source = s.source AND f.prefix = s.prefix AND f.origin_asn = s.origin_asn AND f.at < s.started_at
LEFT JOIN asn_registry g ON g.asn = s.mitigator_asn
GROUP BY s.mitigator_asn
""".lstrip())

_DONE = "finished_at IS NOT NULL AND coalesce(error_msg, '') = ''"

# Every key is looked for in every collection after its first one.
PREFIX_OUTAGES_SQL = with_snapshots(f"""
, runs AS (
  SELECT DISTINCT l.source, l.collected_at AS moment FROM collection_log l
  WHERE {_DONE} AND EXISTS (SELECT 1 FROM snapshots s WHERE s.source = l.source AND s.collection_ts = l.collected_at)),
seen AS (
  SELECT s.* FROM snapshots s JOIN runs r ON r.source = s.source AND r.moment = s.collection_ts
  WHERE s.origin_asn IN (SELECT asn FROM asn_registry WHERE type = 'owner')),
grid AS (
  SELECT k.source, k.prefix, k.origin_asn, r.moment, s.is_fully_mitigated AS full, s.source IS NOT NULL AS present
  FROM (SELECT source, prefix, origin_asn, min(collection_ts) AS first FROM seen GROUP BY ALL) k
  JOIN runs r ON r.source = k.source AND r.moment >= k.first
  LEFT JOIN seen s ON s.source = k.source AND s.prefix = k.prefix AND s.origin_asn = k.origin_asn AND s.collection_ts = r.moment),
stretches AS (
  SELECT *, count(*) FILTER (WHERE present) OVER (PARTITION BY source, prefix, origin_asn ORDER BY moment) AS stretch FROM grid)
SELECT a.source, a.prefix, a.origin_asn, min(a.moment) FILTER (WHERE NOT a.present) AS missing_from,
       min(a.moment) FILTER (WHERE a.present) AS last_seen,
       (SELECT min(b.moment) FROM stretches b WHERE b.source = a.source AND b.prefix = a.prefix AND b.origin_asn = a.origin_asn
          AND b.stretch = a.stretch + 1) AS returned_at,
       count(*) FILTER (WHERE NOT a.present) AS missed, bool_or(a.full) FILTER (WHERE a.present) AS was_fully_mitigated
FROM stretches a GROUP BY a.source, a.prefix, a.origin_asn, a.stretch HAVING count(*) > 1
""".lstrip())

LATE_ROUTES_SQL = with_snapshots(f"""
, runs AS (SELECT source, collected_at, max(finished_at) AS finished_at FROM collection_log WHERE {_DONE} GROUP BY ALL),
rows AS (
  SELECT r.*, r.received_at > l.finished_at AS late
  FROM ({clean_routes_sql(extra=("received_at",))}) r
  JOIN runs l ON l.source = r.source AND l.collected_at = r.collected_at)
SELECT source, collected_at AS collection_ts, prefix, origin_asn, count(*) FILTER (WHERE NOT late) AS stored_paths,
       count(*) FILTER (WHERE late) AS late_paths, bool_and(is_mitigated) FILTER (WHERE NOT late) AS was_fully_mitigated,
       bool_and(is_mitigated) AS is_fully_mitigated, min(mitigator_asn) AS mitigator_asn
FROM rows GROUP BY ALL HAVING count(*) FILTER (WHERE late) > 0
""".lstrip())
