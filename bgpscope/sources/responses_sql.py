"""DuckDB statements of what the response readers return, for tests.

They use DuckDB's JSON functions (``json_valid``, ``json_type``,
``json_extract``) where the Spark code uses variants.
"""

from __future__ import annotations

from bgpscope.sources.responses import FALLBACK_RAW_DATA

from bgpscope.operators.cleaning_sql import _strip

_OWNERS = "(SELECT asn FROM asn_registry WHERE type = 'owner')"
_RESOURCE_ASN = "TRY_CAST(nullif(regexp_extract(resource, '^AS([0-9]+)$', 1), '') AS BIGINT)"
_EMPTY_OBJECT = "regexp_full_match(body, '\\s*\\{\\s*\\}\\s*')"
_INTEGER_TYPES = "('UBIGINT', 'BIGINT')"

ANNOUNCED_SQL = f"""
SELECT origin_asn, json_extract_string(el, '$.prefix') AS prefix, collected_at
FROM (
  SELECT {_RESOURCE_ASN} AS origin_asn, collected_at,
         unnest(CASE WHEN json_type(body, '$.data.prefixes') = 'ARRAY'
                     THEN json_extract(body, '$.data.prefixes[*]') END) AS el
  FROM prefix_lists WHERE http_status = 200 AND json_valid(body)
)
WHERE json_type(el, '$.prefix') = 'VARCHAR'
  AND json_extract_string(el, '$.prefix') <> ''
  AND contains(json_extract_string(el, '$.prefix'), '/24')
  AND origin_asn IN {_OWNERS}
"""

DUMP_LINES_SQL = f"""
SELECT collected_at, line_no,
  CASE WHEN {_strip('line')} = '' THEN 'blank'
       WHEN NOT ok THEN 'malformed'
       WHEN json_type(j) <> 'OBJECT' THEN 'malformed'
       WHEN coalesce(json_type(j, '$.ASN') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE'), true)
         THEN 'no_asn'
       WHEN json_extract(j, '$.ASN')::DOUBLE NOT IN (SELECT asn::DOUBLE FROM {_OWNERS})
         THEN 'not_owner'
       WHEN coalesce(json_type(j, '$.CIDR') <> 'VARCHAR'
                     OR NOT ends_with(json_extract_string(j, '$.CIDR'), '/24'), true)
         THEN 'not_24'
       ELSE 'kept' END AS outcome,
  CAST(TRY_CAST(json_extract(j, '$.ASN') AS DOUBLE) AS BIGINT) AS origin_asn,
  json_extract_string(j, '$.CIDR') AS prefix
FROM (SELECT *, json_valid(line) AS ok,
             CASE WHEN json_valid(line) THEN line ELSE 'null' END AS j FROM table_dump)
"""

ROUTING_TABLE_PREFIXES_SQL = f"""
SELECT origin_asn, prefix, collected_at FROM ({DUMP_LINES_SQL}) WHERE outcome = 'kept'
"""

DUMP_LINE_OUTCOMES_SQL = f"""
SELECT collected_at, outcome, count(*) AS lines FROM ({DUMP_LINES_SQL}) GROUP BY 1, 2
"""

# Usable status answers: status 200, valid JSON, not an empty object.
_STATUS = f"""
SELECT resource, collected_at, body FROM prefix_status
WHERE http_status = 200 AND json_valid(body) AND NOT {_EMPTY_OBJECT}
"""


def _routes_from(matched: str, source: str) -> str:
    """Raw routes from ``matched`` rows (prefix, origin_asn, collected_at, body)."""
    return f"""
SELECT prefix, origin_asn,
       CASE WHEN el IS NULL OR ann = CAST(origin_asn AS VARCHAR) THEN CAST(origin_asn AS VARCHAR)
            ELSE ann || ' ' || CAST(origin_asn AS VARCHAR) END AS as_path,
       '{source}' AS source, collected_at, []::VARCHAR[] AS communities,
       CASE WHEN el IS NULL THEN '{{"response":' || body || '}}'
            ELSE '{{"announcing_asn":' || to_json(ann)::VARCHAR || ',"response":' || body || '}}'
       END AS raw_data
FROM (
  SELECT *, CASE
      WHEN el IS NULL THEN NULL
      WHEN json_type(el, '$.asn') IN {_INTEGER_TYPES}
           AND json_extract(el, '$.asn')::HUGEINT <> 0 THEN json_extract(el, '$.asn')::VARCHAR
      WHEN json_type(el, '$.asn') = 'VARCHAR' AND json_extract_string(el, '$.asn') <> ''
           THEN json_extract_string(el, '$.asn')
      ELSE CAST(origin_asn AS VARCHAR) END AS ann
  FROM (
    SELECT m.*, unnest(CASE
        WHEN json_type(body, '$.data.announcing_asns') = 'ARRAY'
             AND json_array_length(body, '$.data.announcing_asns') > 0
        THEN json_extract(body, '$.data.announcing_asns[*]')
        ELSE [NULL::JSON] END) AS el
    FROM ({matched}) m))
"""


ROUTES_FROM_STATUS_SQL = _routes_from(f"""
SELECT a.prefix, a.origin_asn, a.collected_at, s.body
FROM ({ANNOUNCED_SQL}) a JOIN ({_STATUS}) s
  ON s.resource = a.prefix AND s.collected_at = a.collected_at
""", "ripe")

ROUTES_WITH_FALLBACK_SQL = f"""
SELECT *, false AS is_fallback FROM ({_routes_from(f'''
SELECT a.prefix, a.origin_asn, a.collected_at, s.body
FROM ({ROUTING_TABLE_PREFIXES_SQL}) a JOIN ({_STATUS}) s
  ON s.resource = a.prefix AND s.collected_at = a.collected_at''', "bgpview")})
UNION ALL
SELECT a.prefix, a.origin_asn, CAST(a.origin_asn AS VARCHAR), 'bgpview', a.collected_at,
       []::VARCHAR[], '{FALLBACK_RAW_DATA}', true
FROM ({ROUTING_TABLE_PREFIXES_SQL}) a
WHERE NOT EXISTS (SELECT 1 FROM ({_STATUS}) s
                  WHERE s.resource = a.prefix AND s.collected_at = a.collected_at)
"""

COLLECTION_COVERAGE_SQL = f"""
WITH a AS ({ANNOUNCED_SQL}), r AS ({ROUTES_FROM_STATUS_SQL})
SELECT a.collected_at, count(*) AS listed,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM ({_STATUS}) s
                                      WHERE s.resource = a.prefix
                                        AND s.collected_at = a.collected_at)) AS answered,
       (SELECT count(*) FROM r WHERE r.collected_at = a.collected_at) AS routes
FROM a GROUP BY a.collected_at
"""

UPSTREAM_EDGES_SQL = f"""
SELECT owner_asn, CAST(json_extract(el, '$.asn')::DOUBLE AS BIGINT) AS upstream_asn,
       collected_at
FROM (
  SELECT {_RESOURCE_ASN} AS owner_asn, collected_at,
         unnest(CASE WHEN json_type(body, '$.data.neighbours') = 'ARRAY'
                     THEN json_extract(body, '$.data.neighbours[*]') END) AS el
  FROM neighbour_lists WHERE http_status = 200 AND json_valid(body)
)
WHERE json_type(el, '$.type') = 'VARCHAR' AND json_extract_string(el, '$.type') = 'left'
  AND json_type(el, '$.asn') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
  AND json_extract(el, '$.asn')::DOUBLE <> 0
"""

# One row per counted profile lookup, with its raw fields (missing as '').
PROFILES_SQL = f"""
SELECT asn, name, description, country, lines FROM (
  SELECT {_RESOURCE_ASN} AS asn,
         coalesce(json_extract_string(body, '$.data.name'), '') AS name,
         coalesce(json_extract_string(body, '$.data.description_short'), '') AS description,
         coalesce(json_extract_string(body, '$.data.country_code'), '') AS country,
         CASE WHEN json_type(body, '$.data.owner_address') = 'ARRAY'
              THEN json_extract_string(body, '$.data.owner_address[*]') END AS lines
  FROM (SELECT DISTINCT * FROM asn_lookups)
  WHERE endpoint = 'profile' AND http_status = 200 AND json_valid(body))
"""

_ADDRESS = f"""
SELECT asn, name, description, country,
       CASE WHEN has_state THEN coalesce(kept[-2], '') ELSE coalesce(kept[-1], '') END AS city,
       CASE WHEN has_state THEN upper(kept[-1]) ELSE '' END AS state
FROM (
  SELECT *, coalesce(regexp_full_match(kept[-1], '\\p{{L}}{{1,3}}'), false) AS has_state
  FROM (
    SELECT *, list_filter(list_transform(coalesce(lines, []::VARCHAR[]),
                                         lambda x: {_strip('x')}),
                          lambda x: x <> '' AND upper(x) <> upper(country)) AS kept
    FROM ({PROFILES_SQL})))
"""

PARSE_ADDRESSES_SQL = f"SELECT asn, city, state FROM ({_ADDRESS})"

ASN_PROFILES_SQL = f"""
SELECT asn, CASE WHEN description <> '' THEN description ELSE name END AS name,
       country, city, state
FROM ({_ADDRESS})
"""

RESPONSE_HEALTH_SQL = f"""
SELECT kind, http_status, json_valid(body) AS parses, count(*) AS responses,
       count(*) FILTER (WHERE json_valid(body) AND {_EMPTY_OBJECT}) AS empty
FROM (
  SELECT 'prefix_lists' AS kind, http_status, body FROM prefix_lists
  UNION ALL SELECT 'prefix_status', http_status, body FROM prefix_status
  UNION ALL SELECT 'neighbour_lists', http_status, body FROM neighbour_lists
  UNION ALL SELECT 'asn_lookups:' || endpoint, http_status, body FROM asn_lookups)
GROUP BY 1, 2, 3
"""


def _as_feed(raw_sql: str, extra: str = "") -> str:
    return (f"(SELECT NULL::BIGINT AS id, source, collected_at, NULL::TIMESTAMPTZ AS received_at, "
            f"prefix, origin_asn, as_path, communities, raw_data{extra} FROM ({raw_sql}))")


def _ingest_sql() -> tuple[str, str]:
    from bgpscope.operators.cleaning_sql import clean_routes_sql
    cols = ("prefix, origin_asn, as_path, as_path_list, communities, source, collected_at, "
            "is_mitigated, mitigator_asn")
    ripe = (f"SELECT {cols}, raw_data FROM ({clean_routes_sql(_as_feed(ROUTES_FROM_STATUS_SQL))}) "
            f"WHERE EXISTS (SELECT 1 FROM asn_registry WHERE type = 'owner')")
    bgpview = (f"SELECT {cols}, is_fallback, raw_data FROM "
               f"({clean_routes_sql(_as_feed(ROUTES_WITH_FALLBACK_SQL, ', is_fallback'), ('is_fallback',))}) "
               f"WHERE EXISTS (SELECT 1 FROM asn_registry WHERE type = 'owner')")
    return ripe, bgpview


INGEST_ANNOUNCEMENTS_SQL, INGEST_ROUTING_TABLE_SQL = _ingest_sql()
