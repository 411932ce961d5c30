"""DuckDB statements of snapshots and attack events, for comparison in tests.

Events are found here as gaps-and-islands (a running count of
not-fully-mitigated snapshots numbers the islands), unlike the Spark code,
which keeps the rows where the flag changes.
"""

from __future__ import annotations

from bgpscope.operators.cleaning_sql import CLEAN_ROUTES_SQL

# Snapshot measures from clean routes; the ratio is rounded half up with
# integer arithmetic, then scaled into a 4-decimal value.
SNAPSHOTS_FROM_ROUTES_SQL = """
SELECT source, collected_at AS collection_ts, prefix, origin_asn,
       count(*) AS total_paths,
       count(*) FILTER (WHERE is_mitigated) AS mitigated_paths,
       CAST(((2 * count(*) FILTER (WHERE is_mitigated) * 10000 + count(*)) // (2 * count(*)))
            * 0.0001 AS DECIMAL(6,4)) AS mitigation_ratio,
       bool_and(is_mitigated) AS is_fully_mitigated,
       min(mitigator_asn) AS mitigator_asn
FROM clean_routes
GROUP BY source, collected_at, prefix, origin_asn
"""

EVENTS_FROM_SNAPSHOTS_SQL = """
WITH g AS (
  SELECT *, sum(CASE WHEN is_fully_mitigated THEN 0 ELSE 1 END) OVER (
           PARTITION BY source, prefix, origin_asn ORDER BY collection_ts
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM snapshots
), islands AS (
  SELECT source, prefix, origin_asn, grp,
         min(collection_ts) FILTER (WHERE is_fully_mitigated) AS started_at,
         arg_min(mitigator_asn, collection_ts) FILTER (WHERE is_fully_mitigated) AS mitigator_asn
  FROM g GROUP BY source, prefix, origin_asn, grp
  HAVING count(*) FILTER (WHERE is_fully_mitigated) > 0
), closers AS (
  SELECT source, prefix, origin_asn, grp, min(collection_ts) AS ended_at
  FROM g WHERE NOT is_fully_mitigated GROUP BY source, prefix, origin_asn, grp
)
SELECT i.source, i.prefix, i.origin_asn, i.mitigator_asn, i.started_at, c.ended_at,
       CAST((epoch_us(c.ended_at) - epoch_us(i.started_at)) // 1000000 AS BIGINT)
         AS duration_seconds
FROM islands i LEFT JOIN closers c
  ON c.source = i.source AND c.prefix = i.prefix AND c.origin_asn = i.origin_asn
 AND c.grp = i.grp + 1
"""


def with_routes(body: str) -> str:
    """A statement over clean routes; a body that starts with a comma adds common tables first."""
    return f"WITH clean_routes AS ({CLEAN_ROUTES_SQL}) {body}"


def with_snapshots(body: str) -> str:
    return (f"WITH clean_routes AS ({CLEAN_ROUTES_SQL}), "
            f"snapshots AS ({SNAPSHOTS_FROM_ROUTES_SQL}) {body}")


def with_events(body: str) -> str:
    return (f"WITH clean_routes AS ({CLEAN_ROUTES_SQL}), "
            f"snapshots AS ({SNAPSHOTS_FROM_ROUTES_SQL}), "
            f"events AS ({EVENTS_FROM_SNAPSHOTS_SQL}) {body}")


MITIGATION_SNAPSHOTS_SQL = with_routes(SNAPSHOTS_FROM_ROUTES_SQL)

ATTACK_EVENTS_SQL = with_events("SELECT * FROM events")
