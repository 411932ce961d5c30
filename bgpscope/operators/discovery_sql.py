"""DuckDB statements of discovery and registry queries, for tests.

Keyword matching is a join against a keyword table here, where the Spark
code builds one boolean expression.
"""

from __future__ import annotations

from bgpscope.operators.discovery import DISCOVERY_RULES, RESEARCH_RULES, CandidateRules
from bgpscope.sources.responses_sql import ASN_PROFILES_SQL, PROFILES_SQL, UPSTREAM_EDGES_SQL

AS_OF = "TIMESTAMPTZ '2026-10-31 00:00:00+00'"


def _values(items, quote: bool) -> str:
    return ", ".join(f"('{i}')" if quote else f"({i})" for i in items)


def _candidates(upstreams: str, rules: CandidateRules) -> str:
    """``upstreams`` (asn) with profile fields and the candidate flag."""
    return f"""
SELECT u.asn, p.name AS p_name, p.description AS p_desc, p.country AS p_country,
       u.asn IN (SELECT k FROM (VALUES {_values(rules.known_asns, False)}) t(k)) AS is_known,
       (u.asn IN (SELECT k FROM (VALUES {_values(rules.known_asns, False)}) t(k))
        OR EXISTS (SELECT 1 FROM (VALUES {_values(rules.keywords, True)}) kw(w)
                   WHERE contains(lower(coalesce(p.name, '') || ' ' || coalesce(p.description, '')),
                                  kw.w))) AS is_candidate
FROM ({upstreams}) u LEFT JOIN ({PROFILES_SQL}) p ON p.asn = u.asn
"""


def _display(alias: str = "") -> str:
    return (f"CASE WHEN coalesce(p_desc, '') <> '' THEN p_desc "
            f"WHEN coalesce(p_name, '') <> '' THEN p_name ELSE 'AS' || CAST(asn AS VARCHAR) END"
            f" AS name, CASE WHEN coalesce(p_country, '') <> '' THEN p_country ELSE 'BR' END"
            f" AS country")


_UPSTREAMS = f"SELECT DISTINCT upstream_asn AS asn FROM ({UPSTREAM_EDGES_SQL})"
_OWNERS = "(SELECT asn FROM asn_registry WHERE type = 'owner')"

FLAG_CANDIDATES_SQL = f"SELECT asn, is_candidate FROM ({_candidates(_UPSTREAMS, DISCOVERY_RULES)})"

NAME_CANDIDATES_SQL = f"""
SELECT asn, {_display()} FROM ({_candidates(_UPSTREAMS, DISCOVERY_RULES)}) WHERE is_candidate
"""

DISCOVER_MITIGATORS_SQL = f"""
SELECT asn, {_display()} FROM ({_candidates(f'''
  SELECT DISTINCT upstream_asn AS asn FROM ({UPSTREAM_EDGES_SQL})
  WHERE owner_asn IN {_OWNERS} AND upstream_asn NOT IN {_OWNERS}''', DISCOVERY_RULES)})
WHERE is_candidate
"""

MITIGATORS_PER_OWNER_SQL = f"""
SELECT e.owner_asn, c.asn, c.name, c.country
FROM ({UPSTREAM_EDGES_SQL}) e JOIN ({NAME_CANDIDATES_SQL}) c ON c.asn = e.upstream_asn
"""

ENRICH_CANDIDATES_SQL = f"""
WITH c AS ({_candidates(_UPSTREAMS, DISCOVERY_RULES)}),
ov AS (
  SELECT DISTINCT TRY_CAST(nullif(regexp_extract(resource, '^AS([0-9]+)$', 1), '') AS BIGINT) AS asn,
         json_extract_string(body, '$.data.holder') AS holder
  FROM asn_lookups
  WHERE endpoint = 'overview' AND http_status = 200 AND json_valid(body)
    AND coalesce(json_extract_string(body, '$.data.holder'), '') <> '')
SELECT c.asn,
       CASE WHEN NOT c.is_known AND coalesce(c.p_desc, '') = '' AND ov.holder IS NOT NULL
            THEN ov.holder ELSE coalesce(c.p_name, '') END AS name,
       CASE WHEN NOT c.is_known AND coalesce(c.p_desc, '') = '' AND ov.holder IS NOT NULL
            THEN ov.holder ELSE coalesce(c.p_desc, '') END AS description
FROM c LEFT JOIN ov ON ov.asn = c.asn
"""

RANK_CANDIDATES_SQL = f"""
WITH e AS (SELECT upstream_asn AS asn, count(*) AS freq FROM ({UPSTREAM_EDGES_SQL})
           WHERE owner_asn IN {_OWNERS} AND upstream_asn NOT IN {_OWNERS} GROUP BY 1),
c AS ({_candidates("SELECT asn FROM e", RESEARCH_RULES)})
SELECT c.asn, e.freq, CASE WHEN coalesce(c.p_country, '') <> '' THEN c.p_country ELSE 'BR' END
       AS country,
       CASE WHEN coalesce(c.p_name, '') <> '' THEN c.p_name
            WHEN coalesce(c.p_desc, '') <> '' THEN c.p_desc ELSE '?' END AS name,
       c.is_known
FROM c JOIN e ON e.asn = c.asn WHERE c.is_candidate
"""

_ADDED = f"""
SELECT d.asn, d.name, 'mitigator' AS type, d.country, NULL::VARCHAR AS city,
       NULL::VARCHAR AS state, {AS_OF} AS updated_at
FROM ({DISCOVER_MITIGATORS_SQL}) d WHERE d.asn NOT IN (SELECT asn FROM asn_registry)
"""

REGISTER_MITIGATORS_SQL = f"SELECT * FROM asn_registry UNION ALL {_ADDED}"

DISCOVER_AND_REGISTER_SQL = f"SELECT asn, name, country, type FROM ({_ADDED})"

_WS = r"\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}"


def _clean(col: str) -> str:
    return f"nullif(regexp_replace({col}, '^[{_WS}]+|[{_WS}]+$', '', 'g'), '')"


VALID_EDITS_SQL = f"""
SELECT * FROM (
  SELECT DISTINCT edit_id, asn, {_clean('name')} AS name,
         regexp_replace(type, '^[{_WS}]+|[{_WS}]+$', '', 'g') AS type,
         upper({_clean('country')}) AS country, {_clean('city')} AS city,
         upper({_clean('state')}) AS state, edited_at
  FROM registry_edits)
WHERE asn BETWEEN 1 AND 4294967295 AND name IS NOT NULL
  AND type IN ('owner', 'mitigator', 'transit')
"""

_WINNING_EDITS = f"""
SELECT asn, name, type, country, city, state, edited_at AS updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY asn ORDER BY edit_id DESC) AS rn FROM ({VALID_EDITS_SQL}))
WHERE rn = 1
"""

UPSERT_REGISTRY_SQL = f"""
SELECT * FROM asn_registry WHERE asn NOT IN (SELECT asn FROM ({_WINNING_EDITS}))
UNION ALL SELECT * FROM ({_WINNING_EDITS})
"""

RESOLVE_ASN_PROFILES_SQL = f"""
WITH a AS (SELECT DISTINCT TRY_CAST(nullif(regexp_extract(resource, '^AS([0-9]+)$', 1), '')
                                    AS BIGINT) AS asn FROM asn_lookups),
p AS (SELECT DISTINCT ON (asn) * FROM ({ASN_PROFILES_SQL}) ORDER BY asn)
SELECT a.asn,
  CASE WHEN r.asn IS NOT NULL THEN coalesce(r.name, '') WHEN p.asn IS NOT NULL THEN p.name ELSE '' END AS name,
  CASE WHEN r.asn IS NOT NULL THEN coalesce(r.type, 'owner') ELSE 'owner' END AS type,
  CASE WHEN r.asn IS NOT NULL THEN coalesce(r.country, '') WHEN p.asn IS NOT NULL THEN p.country ELSE 'BR' END AS country,
  CASE WHEN r.asn IS NOT NULL THEN coalesce(r.city, '') WHEN p.asn IS NOT NULL THEN p.city ELSE '' END AS city,
  CASE WHEN r.asn IS NOT NULL THEN coalesce(r.state, '') WHEN p.asn IS NOT NULL THEN p.state ELSE '' END AS state,
  CASE WHEN r.asn IS NOT NULL THEN 'registry' WHEN p.asn IS NOT NULL THEN 'lookup' ELSE 'none' END AS found
FROM a LEFT JOIN asn_registry r ON r.asn = a.asn LEFT JOIN p ON p.asn = a.asn
WHERE a.asn IS NOT NULL
"""

ONBOARD_OWNERS_SQL = f"""
WITH reg AS ({UPSERT_REGISTRY_SQL}),
new_owners AS (SELECT asn FROM ({_WINNING_EDITS}) WHERE type = 'owner'),
found AS (SELECT DISTINCT ON (m.asn) m.asn, m.name, m.country
          FROM ({MITIGATORS_PER_OWNER_SQL}) m WHERE m.owner_asn IN (SELECT asn FROM new_owners)
          ORDER BY m.asn)
SELECT * FROM reg
UNION ALL
SELECT f.asn, f.name, 'mitigator', f.country, NULL::VARCHAR, NULL::VARCHAR, {AS_OF}
FROM found f WHERE f.asn NOT IN (SELECT asn FROM reg)
"""
