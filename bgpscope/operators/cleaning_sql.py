"""DuckDB statements of what route cleaning returns, written independently of
the Spark code (different techniques on purpose) so that tests can compare
the two.  Each statement reads the input tables registered as views under
their own names.
"""

from __future__ import annotations

# Characters removed by stripping: ASCII white space (vertical tab included),
# the information separators, NEL and the Unicode space separators.
_WS = r"\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{_WS}]+|[{_WS}]+$', '', 'g')"


def _quad_ok(expr: str) -> str:
    """True when ``expr`` is four dot-separated decimal octets 0-255, no leading zeros."""
    return (f"(len(string_split({expr}, '.')) = 4 AND list_bool_and(list_transform("
            f"string_split({expr}, '.'), lambda o: regexp_full_match(o, '0|[1-9][0-9]{{0,2}}') "
            f"AND TRY_CAST(o AS INTEGER) <= 255)))")


def _quad_int(expr: str) -> str:
    return (f"list_reduce(list_transform(string_split({expr}, '.'), "
            f"lambda o: TRY_CAST(o AS BIGINT)), lambda acc, o: acc * 256 + o)")


def _hex_groups_ok(expr: str) -> str:
    return (f"list_bool_and(list_transform({expr}, "
            f"lambda g: regexp_full_match(g, '[0-9A-Fa-f]{{1,4}}')))")


def _ipv6_ok(core: str) -> str:
    """Valid IPv6 address text (no zone), by counting groups on each side of ``::``."""
    left = f"split_part({core}, '::', 1)"
    right = f"split_part({core}, '::', 2)"
    lg = f"(CASE WHEN {left} = '' THEN []::VARCHAR[] ELSE string_split({left}, ':') END)"
    rg = f"(CASE WHEN {right} = '' THEN []::VARCHAR[] ELSE string_split({right}, ':') END)"
    allg = f"string_split({core}, ':')"

    def groups_ok(groups: str, max_count: str) -> str:
        last = f"{groups}[-1]"
        v4_tail = f"(len({groups}) > 0 AND contains({last}, '.') AND {_quad_ok(last)})"
        head = f"(CASE WHEN {v4_tail} THEN {groups}[1:-2] ELSE {groups} END)"
        count = f"(len({groups}) + CASE WHEN {v4_tail} THEN 1 ELSE 0 END)"
        return (f"(coalesce({_hex_groups_ok(head)}, true) AND {count} {max_count})")

    compressed = (f"((length({core}) - length(replace({core}, '::', ''))) = 2 "
                  f"AND {groups_ok(f'({lg} || {rg})', '<= 7')})")
    full = f"(NOT contains({core}, '::') AND {groups_ok(allg, '= 8')})"
    return f"({compressed} OR {full})"


FEED_ANALYSIS_SQL = f"""
WITH s1 AS (
  SELECT *,
    string_split(prefix, '/') AS _parts,
    regexp_replace(coalesce(as_path, ''), '\\{{[^}}]*\\}}', '', 'g') AS _nosets
  FROM route_feed
), s2 AS (
  SELECT *,
    _parts[1] AS _addr,
    CASE WHEN len(_parts) = 2 THEN _parts[2] END AS _mask,
    list_filter(regexp_split_to_array(_nosets, '[^\\p{{L}}\\p{{N}}_]+'),
                lambda w: regexp_full_match(w, '[0-9]+')) AS _words
  FROM s1
), s3 AS (
  SELECT *,
    coalesce({_quad_ok('_addr')}, false) AS _addr_ok,
    CASE WHEN _mask IS NOT NULL AND coalesce({_quad_ok('_mask')}, false)
         THEN {_quad_int('_mask')} END AS _mask_int,
    CASE WHEN regexp_full_match(_mask, '[0-9]+')
         THEN coalesce(TRY_CAST(nullif(ltrim(_mask, '0'), '') AS INTEGER), 0) END AS _mask_num,
    length(ltrim(_mask, '0')) AS _mask_digits,
    list_transform(_words, lambda w: TRY_CAST(w AS BIGINT)) AS _vals
  FROM s2
), s4 AS (
  SELECT *,
    CASE WHEN NOT _addr_ok THEN NULL
         WHEN len(_parts) = 1 THEN 32
         WHEN len(_parts) > 2 THEN NULL
         WHEN _mask_num IS NOT NULL THEN CASE WHEN _mask_digits <= 2 AND _mask_num <= 32 THEN _mask_num END
         WHEN _mask_int IS NOT NULL THEN
           CASE WHEN _mask_int = ((1::BIGINT << bit_count(_mask_int)) - 1) << (32 - bit_count(_mask_int))
                THEN bit_count(_mask_int)
                WHEN _mask_int = (1::BIGINT << bit_count(_mask_int)) - 1
                THEN 32 - bit_count(_mask_int) END
    END AS _plen,
    CASE WHEN len(list_filter(_vals, lambda v: v IS NULL)) > 0 THEN NULL
         ELSE list_filter(_vals, lambda v, i: i = 1 OR v <> _vals[i - 1]) END AS _hops,
    split_part(split_part(prefix, '/', 1), '%', 1) AS _v6core,
    (len(string_split(split_part(prefix, '/', 1), '%')) = 1
     OR (len(string_split(split_part(prefix, '/', 1), '%')) = 2
         AND split_part(split_part(prefix, '/', 1), '%', 2) <> '')) AS _v6zone_ok,
    (len(_parts) = 1 OR (len(_parts) = 2 AND _mask_num IS NOT NULL AND _mask_digits <= 3
                         AND _mask_num <= 128)) AS _v6len_ok
  FROM s3
), s5 AS (
  SELECT *,
    coalesce(_v6zone_ok AND _v6len_ok AND {_ipv6_ok('_v6core')}, false) AS _is_v6,
    CASE WHEN _plen = 24 THEN
      TRY_CAST(string_split(_addr, '.')[1] AS BIGINT) * 16777216
      + TRY_CAST(string_split(_addr, '.')[2] AS BIGINT) * 65536
      + TRY_CAST(string_split(_addr, '.')[3] AS BIGINT) * 256 END AS _net,
    coalesce(nullif(origin_asn, 0), _hops[-1]) AS _origin
  FROM s4
), reserved AS (
  SELECT lo, lo + (1::BIGINT << (32 - len)) - 1 AS hi FROM (
    SELECT {_quad_int('net')} AS lo, len FROM (VALUES
      ('0.0.0.0', 8), ('10.0.0.0', 8), ('127.0.0.0', 8), ('169.254.0.0', 16),
      ('172.16.0.0', 12), ('192.0.0.0', 24), ('192.0.2.0', 24), ('192.168.0.0', 16),
      ('198.18.0.0', 15), ('198.51.100.0', 24), ('203.0.113.0', 24), ('240.0.0.0', 4)
    ) v(net, len))
)
SELECT s5.*,
  CASE WHEN prefix IS NULL OR source IS NULL THEN 'bad_shape'
       WHEN _plen IS NULL AND NOT _is_v6 THEN 'bad_cidr'
       WHEN _plen IS NULL THEN 'ipv6'
       WHEN _plen <> 24 THEN 'not_24'
       WHEN EXISTS (SELECT 1 FROM reserved r WHERE s5._net BETWEEN r.lo AND r.hi) THEN 'reserved'
       WHEN len(_words) = 0 THEN 'empty_path'
       WHEN _hops IS NULL THEN 'bad_path'
       WHEN _origin IS NULL OR _origin < 1 OR _origin > 4294967295 THEN 'bad_origin'
  END AS reject_reason,
  CASE WHEN _plen = 24 THEN array_to_string(string_split(_addr, '.')[1:3], '.') || '.0/24'
  END AS _network
FROM s5
"""


def _community_sql(entry: str) -> str:
    stripped = _strip(entry)
    digits = (f"list_filter(regexp_split_to_array({stripped}, '[{_WS}:,()]+'), "
              f"lambda p: regexp_full_match(p, '[0-9]+'))")
    return (f"CASE WHEN len({digits}) = 2 THEN array_to_string({digits}, ':') "
            f"WHEN {stripped} <> '' THEN {stripped} END")


COMMUNITIES_EXPR = (
    "list_filter(list_transform(coalesce(communities, []::VARCHAR[]), "
    f"lambda c: {_community_sql('c')}), lambda x: x IS NOT NULL)")

VALIDATE_ROUTES_SQL = f"""
SELECT id, collected_at, prefix, reject_reason FROM ({FEED_ANALYSIS_SQL})
"""

READ_RAW_ROUTES_SQL = """
SELECT id, source, collected_at, prefix, origin_asn, coalesce(as_path, '') AS as_path,
       coalesce(communities, []::VARCHAR[]) AS communities, raw_data
FROM route_feed
"""

CANONICAL_PREFIXES_SQL = f"""
SELECT id, prefix, _network AS network FROM ({FEED_ANALYSIS_SQL}) WHERE _plen = 24
"""

DROP_RESERVED_SQL = f"""
SELECT id, _network AS network, coalesce(reject_reason = 'reserved', false) AS is_reserved
FROM ({FEED_ANALYSIS_SQL})
WHERE reject_reason IS NULL
   OR reject_reason IN ('reserved', 'empty_path', 'bad_path', 'bad_origin')
"""

NORMALIZE_AS_PATHS_SQL = f"""
SELECT id, _hops AS as_path_list, CAST(coalesce(len(_hops), 0) AS INTEGER) AS hops,
       coalesce(array_to_string(_hops, ' '), '') AS path_text
FROM ({FEED_ANALYSIS_SQL})
"""

RESOLVE_ORIGIN_SQL = f"""
SELECT id, origin_asn, _origin AS resolved_origin,
       coalesce(_origin BETWEEN 1 AND 4294967295, false) AS origin_ok
FROM ({FEED_ANALYSIS_SQL})
"""

NORMALIZE_COMMUNITIES_SQL = f"""
SELECT id, {COMMUNITIES_EXPR} AS communities FROM route_feed
"""

# The mitigator set, and the first hop of a path that belongs to it.
_MITIGATOR_LIST = "(SELECT coalesce(list(asn), []) FROM asn_registry WHERE type = 'mitigator')"

TAG_MITIGATION_SQL = f"""
WITH a AS ({FEED_ANALYSIS_SQL}), m AS (SELECT {_MITIGATOR_LIST} AS ms)
SELECT id, first_hit IS NOT NULL AS is_mitigated, first_hit AS mitigator_asn
FROM (SELECT a.id, list_filter(coalesce(a._hops, []::BIGINT[]),
                               lambda h: list_contains(m.ms, h))[1] AS first_hit
      FROM a, m)
"""

def clean_routes_sql(feed_sql: str = "route_feed", extra: tuple[str, ...] = ()) -> str:
    """Clean routes of ``feed_sql`` (a table name or a parenthesised query)."""
    analysis = FEED_ANALYSIS_SQL.replace("FROM route_feed", f"FROM {feed_sql}", 1)
    more = "".join(f", {c}" for c in extra)
    return f"""
WITH a AS ({analysis}), m AS (SELECT {_MITIGATOR_LIST} AS ms)
SELECT id, source, collected_at, _network AS prefix, _origin AS origin_asn,
       array_to_string(_hops, ' ') AS as_path, _hops AS as_path_list,
       {COMMUNITIES_EXPR} AS communities,
       list_filter(_hops, lambda h: list_contains(m.ms, h))[1] IS NOT NULL AS is_mitigated,
       list_filter(_hops, lambda h: list_contains(m.ms, h))[1] AS mitigator_asn,
       CASE WHEN coalesce(raw_data, '') <> '' THEN raw_data
            ELSE to_json({{'id': id, 'source': source,
                          'collected_at': strftime(collected_at, '%Y-%m-%dT%H:%M:%S.%fZ'),
                          'received_at': strftime(received_at, '%Y-%m-%dT%H:%M:%S.%fZ'),
                          'prefix': prefix, 'origin_asn': origin_asn, 'as_path': as_path,
                          'communities': communities, 'raw_data': raw_data}})::VARCHAR
       END AS raw_data{more}
FROM a, m
WHERE reject_reason IS NULL
"""


CLEAN_ROUTES_SQL = clean_routes_sql()

CLEANING_STATS_SQL = f"""
WITH r AS (SELECT coalesce(reject_reason, 'accepted') AS reason FROM ({FEED_ANALYSIS_SQL})),
t AS (SELECT count(*) AS total FROM route_feed)
SELECT reason, count(*) AS rows, any_value(t.total) AS total,
       CAST(((2 * count(*) * 1000 + any_value(t.total)) // (2 * any_value(t.total))) / 10.0
            AS DOUBLE) AS pct
FROM r, t GROUP BY reason
"""

REJECTS_BY_COLLECTION_SQL = f"""
WITH r AS (SELECT source, collected_at, coalesce(reject_reason, 'accepted') AS reason
           FROM ({FEED_ANALYSIS_SQL})),
c AS (SELECT source, collected_at, reason, count(*) AS rows FROM r
      GROUP BY source, collected_at, reason)
SELECT source, collected_at, reason, rows,
       sum(rows) OVER (PARTITION BY source, collected_at)::BIGINT AS total,
       CAST(((2 * rows * 1000 + sum(rows) OVER (PARTITION BY source, collected_at))
             // (2 * sum(rows) OVER (PARTITION BY source, collected_at))) / 10.0 AS DOUBLE) AS pct
FROM c
"""
