"""DuckDB statement of the registry's history, for comparison in tests.

It looks up the entry of every ASN at every moment when something may change,
and keeps the moments when it did.
"""

from __future__ import annotations

from bgpscope.operators.discovery_sql import NAME_CANDIDATES_SQL, VALID_EDITS_SQL
from bgpscope.sources.responses_sql import UPSTREAM_EDGES_SQL

REGISTRY_HISTORY_SQL = f"""
WITH edits AS ({VALID_EDITS_SQL}),
held AS (
  SELECT m.asn, m.edited_at AS moment, arg_max(e, e.edit_id) AS entry
  FROM (SELECT DISTINCT asn, edited_at FROM edits) m JOIN edits e ON e.asn = m.asn AND e.edited_at <= m.edited_at
  GROUP BY m.asn, m.edited_at),
edited AS (SELECT asn, moment, entry FROM held WHERE entry.edited_at = moment),
runs AS (SELECT date_trunc('day', collected_at) AS day, max(collected_at) AS run_at FROM neighbour_lists GROUP BY 1),
found AS (
  SELECT e.upstream_asn AS asn, min(r.run_at) AS run_at
  FROM ({UPSTREAM_EDGES_SQL.replace("neighbour_lists", "(SELECT *, date_trunc('day', collected_at) AS day FROM neighbour_lists)")}) e
  JOIN runs r ON r.day = date_trunc('day', e.collected_at)
  WHERE coalesce((SELECT arg_max(h.entry.type, h.moment) FROM held h WHERE h.asn = e.owner_asn AND h.moment <= r.run_at),
                 (SELECT type FROM asn_registry g WHERE g.asn = e.owner_asn)) = 'owner'
    AND NOT EXISTS (SELECT 1 FROM edits x WHERE x.asn = e.upstream_asn AND x.edited_at <= r.run_at)
    AND e.upstream_asn NOT IN (SELECT asn FROM asn_registry)
  GROUP BY 1),
entries AS (
  SELECT asn, name, type, country, city, state, updated_at, 'registry' AS set_by, NULL::TIMESTAMPTZ AS valid_from FROM asn_registry
  UNION ALL
  SELECT asn, entry.name, entry.type, entry.country, entry.city, entry.state, moment, 'edit', moment FROM edited
  UNION ALL
  SELECT f.asn, c.name, 'mitigator', c.country, NULL, NULL, f.run_at, 'discovery', f.run_at
  FROM found f JOIN ({NAME_CANDIDATES_SQL}) c ON c.asn = f.asn)
SELECT asn, CAST(row_number() OVER w AS INTEGER) AS version, name, type, country, city, state, updated_at, set_by, valid_from,
       lead(valid_from) OVER w AS valid_to
FROM entries WINDOW w AS (PARTITION BY asn ORDER BY valid_from NULLS FIRST)
"""
