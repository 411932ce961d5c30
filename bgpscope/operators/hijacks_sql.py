"""DuckDB statement of hijack suspects, for comparison in tests."""

from __future__ import annotations

from bgpscope.operators.cleaning_sql import CANONICAL_PREFIXES_SQL
from bgpscope.operators.detection_sql import with_routes
from bgpscope.sources.responses_sql import ANNOUNCED_SQL

# The listed prefixes in the form of feed rows, so that they are brought to the same form.
_LISTED = CANONICAL_PREFIXES_SQL.replace("route_feed", f"""(
  SELECT DISTINCT origin_asn AS id, 'x' AS source, NULL::TIMESTAMPTZ AS collected_at, NULL::TIMESTAMPTZ AS received_at, prefix,
         origin_asn, '1' AS as_path, []::VARCHAR[] AS communities, '' AS raw_data FROM ({ANNOUNCED_SQL}))""")

HIJACK_SUSPECTS_SQL = with_routes(f"""
, owners AS (SELECT DISTINCT id AS owner, network AS prefix FROM ({_LISTED})),
suspect AS (
  SELECT r.*, EXISTS (SELECT 1 FROM clean_routes c JOIN owners o ON o.prefix = c.prefix AND o.owner = c.origin_asn
                      WHERE c.prefix = r.prefix AND c.source = r.source AND c.collected_at = r.collected_at) AS contested
  FROM clean_routes r WHERE r.prefix IN (SELECT prefix FROM owners)
   AND NOT EXISTS (SELECT 1 FROM owners o WHERE o.prefix = r.prefix AND o.owner = r.origin_asn))
SELECT s.prefix, s.origin_asn, g.type AS origin_type, count(*) AS routes,
       count(DISTINCT (s.source, s.collected_at)) AS collections,
       count(DISTINCT (s.source, s.collected_at)) FILTER (WHERE contested) AS contested,
       min(s.collected_at) AS first_seen, max(s.collected_at) AS last_seen
FROM suspect s LEFT JOIN asn_registry g ON g.asn = s.origin_asn
GROUP BY s.prefix, s.origin_asn, g.type
""".lstrip())
