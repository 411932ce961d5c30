"""DuckDB statements of campaigns and event evidence, for comparison in tests.

They pair events with events, routes and snapshots outright, where the Spark
code sweeps over moments and windows.
"""

from __future__ import annotations

from bgpscope.operators.detection_sql import with_events

_FOREVER = "TIMESTAMPTZ '9999-01-01 00:00:00+00'"

ATTACK_CAMPAIGNS_SQL = with_events(f"""
SELECT g.origin_asn, g.started_at, g.ended_at,
       CAST((epoch_us(g.ended_at) - epoch_us(g.started_at)) // 1000000 AS BIGINT) AS duration_seconds,
       g.events, g.prefixes, g.sources, g.mitigators,
       (SELECT max(n) FROM (
          SELECT count(DISTINCT a.prefix) AS n FROM events moment JOIN events a
            ON a.origin_asn = moment.origin_asn AND a.started_at <= moment.started_at
           AND coalesce(a.ended_at, {_FOREVER}) > moment.started_at
          WHERE moment.origin_asn = g.origin_asn AND moment.started_at >= g.started_at
            AND moment.started_at < coalesce(g.ended_at, {_FOREVER})
          GROUP BY moment.started_at)) AS peak_prefixes
FROM (
  SELECT origin_asn, min(started_at) AS started_at,
         CASE WHEN bool_and(ended_at IS NOT NULL) THEN max(ended_at) END AS ended_at,
         count(*) AS events, count(DISTINCT prefix) AS prefixes, count(DISTINCT source) AS sources,
         count(DISTINCT mitigator_asn) AS mitigators
  FROM (
    SELECT *, sum(CAST(fresh AS INTEGER)) OVER (PARTITION BY origin_asn ORDER BY started_at, ended_at, prefix, source
                                                ROWS UNBOUNDED PRECEDING) AS campaign
    FROM (
      SELECT *, coalesce(started_at > max(coalesce(ended_at, {_FOREVER})) OVER (
               PARTITION BY origin_asn ORDER BY started_at, ended_at, prefix, source
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS fresh
      FROM events))
  GROUP BY origin_asn, campaign) g
""")

ATTACK_DOSSIERS_SQL = with_events(f"""
, evidence AS (
  SELECT e.source, e.prefix, e.origin_asn, e.started_at, e.ended_at, r.collected_at, r.mitigator_asn, r.communities
  FROM events e JOIN clean_routes r ON r.source = e.source AND r.prefix = e.prefix AND r.origin_asn = e.origin_asn
   AND r.collected_at >= e.started_at AND r.collected_at < coalesce(e.ended_at, {_FOREVER})),
steps AS (
  SELECT e.source, e.prefix, e.origin_asn, e.started_at, s.mitigator_asn IS DISTINCT FROM lag(s.mitigator_asn) OVER w AS differs,
         row_number() OVER w AS n
  FROM events e JOIN snapshots s ON s.source = e.source AND s.prefix = e.prefix AND s.origin_asn = e.origin_asn
   AND s.collection_ts >= e.started_at AND s.collection_ts < coalesce(e.ended_at, {_FOREVER})
  WINDOW w AS (PARTITION BY e.source, e.prefix, e.origin_asn, e.started_at ORDER BY s.collection_ts))
SELECT source, prefix, origin_asn, started_at, ended_at, count(*) AS routes, count(DISTINCT collected_at) AS collections,
       max(collected_at) AS last_seen, list_sort(list(DISTINCT mitigator_asn)) AS providers,
       (SELECT count(*) FROM steps s WHERE s.source = v.source AND s.prefix = v.prefix AND s.origin_asn = v.origin_asn
          AND s.started_at = v.started_at AND s.n > 1 AND s.differs) AS provider_switches,
       list_sort(list_distinct(flatten(list(coalesce(communities, []))))) AS communities
FROM evidence v GROUP BY ALL
""".lstrip())

ATTACK_CONFIRMATIONS_SQL = with_events(f"""
SELECT e.source, e.prefix, e.origin_asn, e.started_at, e.ended_at,
       count(*) FILTER (WHERE s.is_fully_mitigated) AS agreeing,
       count(*) FILTER (WHERE NOT s.is_fully_mitigated) AS disagreeing,
       count(*) FILTER (WHERE s.is_fully_mitigated AND s.mitigator_asn = e.mitigator_asn) AS same_provider,
       min(s.collection_ts) FILTER (WHERE s.is_fully_mitigated) AS first_confirmed_at
FROM events e LEFT JOIN snapshots s
  ON s.prefix = e.prefix AND s.origin_asn = e.origin_asn AND s.source <> e.source
 AND s.collection_ts >= e.started_at AND s.collection_ts < coalesce(e.ended_at, {_FOREVER})
GROUP BY e.source, e.prefix, e.origin_asn, e.started_at, e.ended_at
""")
