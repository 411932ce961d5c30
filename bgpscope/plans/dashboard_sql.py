"""DuckDB statement of the dashboard's totals, for comparison in tests."""

from __future__ import annotations

from bgpscope.operators.detection_sql import with_routes
from bgpscope.operators.discovery_sql import UPSERT_REGISTRY_SQL

REFRESH_DASHBOARD_SQL = with_routes(f"""
, registry AS ({UPSERT_REGISTRY_SQL}),
owned AS (
  SELECT g.asn, g.state, count(r.id) AS total, count(*) FILTER (WHERE r.is_mitigated) AS mitigated
  FROM registry g LEFT JOIN clean_routes r ON r.origin_asn = g.asn WHERE g.type = 'owner' GROUP BY g.asn, g.state)
SELECT 'all' AS report, 'all' AS label, count(*) AS total, count(*) FILTER (WHERE is_mitigated) AS mitigated FROM clean_routes
UNION ALL SELECT 'source', source, count(*), count(*) FILTER (WHERE is_mitigated) FROM clean_routes GROUP BY source
UNION ALL SELECT 'hour', strftime(collected_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:00'), count(*), count(*) FILTER (WHERE is_mitigated)
FROM clean_routes GROUP BY 2
UNION ALL SELECT 'owner', CAST(asn AS VARCHAR), total, mitigated FROM owned
UNION ALL SELECT 'state', coalesce(state, 'N/D'), CAST(sum(total) AS BIGINT), CAST(sum(mitigated) AS BIGINT) FROM owned GROUP BY 2
UNION ALL SELECT 'mitigator', coalesce(g.name, 'AS' || r.mitigator_asn), count(*), count(*)
FROM clean_routes r LEFT JOIN registry g ON g.asn = r.mitigator_asn WHERE r.is_mitigated GROUP BY 2
""".lstrip())
