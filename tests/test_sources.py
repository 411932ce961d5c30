"""Saved API responses: absent, empty and malformed payloads.

All response bodies below are made up for the tests.
"""

import datetime as dt

from bgpscope.functions.json import parse_body
from bgpscope.schemas import ASN_LOOKUPS, RESPONSES, TABLE_DUMP
from bgpscope.sources import responses
from rows import T0, registry


def resp(spark, rows):
    return spark.createDataFrame([(r, T0, s, b) for r, s, b in rows], RESPONSES)


def test_announced_prefixes(spark):
    reg = registry(spark, owners=(100,))
    df = resp(spark, [
        ("AS100", 200, '{"data": {"prefixes": [{"prefix": "1.0.0.0/24"}, {"prefix": ""}, '
                       '{"prefix": "1.0.1.0/24 "}, {"prefix": "1.0.2.0/245"}, {"prefix": "2a00::/32"},'
                       ' {"prefix": 5}, {"prefix": null}, {"prefix": "1.0.0.0/24"}]}}'),
        ("AS100", 503, '{"data": {"prefixes": [{"prefix": "9.9.9.0/24"}]}}'),
        ("AS200", 200, '{"data": {"prefixes": [{"prefix": "9.9.9.0/24"}]}}'),
        ("AS100", 200, '{"data": {"prefixes": null}}'),
        ("AS100", 200, '{}'),
        ("AS100", 200, '{"data": {"prefixes": [{"prefix": "1.0.3.0/24"'),
    ])
    got = sorted(r["prefix"] for r in responses.announced_prefixes(df, reg).collect())
    assert got == ["1.0.0.0/24", "1.0.0.0/24", "1.0.1.0/24 ", "1.0.2.0/245"]


def test_routes_from_status_and_fallback(spark):
    announced = spark.createDataFrame(
        [(100, p, T0) for p in ["1.0.0.0/24", "1.0.1.0/24", "1.0.2.0/24", "1.0.3.0/24",
                                "1.0.4.0/24", "1.0.5.0/24"]],
        "origin_asn long, prefix string, collected_at timestamp")
    status = resp(spark, [
        ("1.0.0.0/24", 200, '{"data": {"announcing_asns": [{"asn": 64500}, {"asn": 0}, {}, '
                            '{"asn": null}, {"asn": 100}]}}'),
        ("1.0.1.0/24", 200, '{"data": {"announcing_asns": []}}'),
        ("1.0.2.0/24", 200, '{}'),
        ("1.0.3.0/24", 500, '{"data": {"announcing_asns": [{"asn": 1}]}}'),
        ("1.0.4.0/24", 200, 'not json'),
    ])
    got = sorted((r["prefix"], r["as_path"]) for r in
                 responses.routes_from_status(announced, status).collect())
    assert got == [("1.0.0.0/24", "100"), ("1.0.0.0/24", "100"), ("1.0.0.0/24", "100"),
                   ("1.0.0.0/24", "100"), ("1.0.0.0/24", "64500 100"), ("1.0.1.0/24", "100")]
    fb = responses.routes_with_fallback(announced, status).collect()
    fallback = sorted(r["prefix"] for r in fb if r["is_fallback"])
    assert fallback == ["1.0.2.0/24", "1.0.3.0/24", "1.0.4.0/24", "1.0.5.0/24"]
    assert all(r["as_path"] == "100" for r in fb if r["is_fallback"])
    assert {r["source"] for r in fb} == {"bgpview"}


def test_dump_lines(spark):
    lines = ['{"CIDR": "1.0.0.0/24", "ASN": 100, "Hits": 3}', '   ', 'garbage {',
             '{"CIDR": "1.0.1.0/24", "ASN": "100"}', '{"CIDR": "1.0.2.0/24"}',
             '{"CIDR": "1.0.3.0/24", "ASN": 999}', '{"CIDR": "1.0.4.0/23", "ASN": 100}',
             '[1, 2]', '{"CIDR": "1.0.0.0/24", "ASN": 100, "Hits": 3}']
    dump = spark.createDataFrame([(T0, i, l) for i, l in enumerate(lines)], TABLE_DUMP)
    reg = registry(spark, owners=(100,))
    outcomes = {r["outcome"]: r["lines"] for r in
                responses.dump_line_outcomes(dump, reg).collect()}
    assert outcomes == {"kept": 2, "blank": 1, "malformed": 2, "no_asn": 2, "not_owner": 1,
                        "not_24": 1}
    kept = responses.routing_table_prefixes(dump, reg).collect()
    assert [(r["origin_asn"], r["prefix"]) for r in kept] == [(100, "1.0.0.0/24")] * 2


def test_text_after_a_json_value_makes_a_body_invalid(spark):
    valid = ['{"a": 1}', ' {"a": [1, 2]}\n', "[]", "1", '"]"', "null"]
    invalid = ['{"a": 1} x', '{"a": 1}{"b": 2}', "1, 2", "1] x", "1, 2]", "1], [2", '{"a": 1', "", " ", "x", None]
    df = resp(spark, [(str(i), 200, body) for i, body in enumerate(valid + invalid)])
    parsed = {int(r["resource"]) for r in df.where(parse_body(df["body"]).isNotNull()).collect()}
    assert parsed == set(range(len(valid)))


def test_upstream_edges(spark):
    df = resp(spark, [
        ("AS100", 200, '{"data": {"neighbours": [{"asn": 13335, "type": "left"}, '
                       '{"asn": 99999, "type": "left"}, {"asn": 20940, "type": "right"}, '
                       '{"asn": 0, "type": "left"}, {"type": "left"}, {"asn": 13335, "type": "left"}]}}'),
        ("AS101", 503, 'Service Unavailable'),
        ("AS102", 200, '{"data": {}}'),
    ])
    got = sorted((r["owner_asn"], r["upstream_asn"]) for r in responses.upstream_edges(df).collect())
    assert got == [(100, 13335), (100, 13335), (100, 99999)]


ADDRESS_CASES = [
    (["São Luís", "MA", "BR"], "BR", ("São Luís", "MA")),
    (["São Luís", "Maranhão"], "BR", ("Maranhão", "")),
    ([], "BR", ("", "")),
    (["BR"], "BR", ("", "")),
    (["Fortaleza", "CE", "br"], "BR", ("Fortaleza", "CE")),
    (["Belém", "pa"], "BR", ("Belém", "PA")),
    (["Av. Central", "São Luís", "65000"], "BR", ("65000", "")),
    ([" Recife ", "\tPE "], "BR", ("Recife", "PE")),
]


def test_parse_addresses_and_profiles(spark):
    import json
    rows = []
    for i, (lines, cc, _) in enumerate(ADDRESS_CASES):
        body = {"data": {"name": f"N{i}", "description_short": "" if i % 2 else f"D{i}",
                         "country_code": cc, "owner_address": lines}}
        rows.append((f"AS{i + 1}", "profile", T0, 200, json.dumps(body)))
    rows.append(("AS99", "profile", T0, 200, "{}"))
    rows.append(("AS98", "profile", T0, 404, "{}"))
    rows.append(("AS97", "overview", T0, 200, '{"data": {"holder": "X"}}'))
    lookups = spark.createDataFrame(rows, ASN_LOOKUPS)
    got = {r["asn"]: (r["city"], r["state"]) for r in responses.parse_addresses(lookups).collect()}
    for i, (_, _, want) in enumerate(ADDRESS_CASES):
        assert got[i + 1] == want
    prof = {r["asn"]: r for r in responses.asn_profiles(lookups).collect()}
    assert prof[99]["name"] == "" and prof[99]["country"] == "" and prof[99]["city"] == ""
    assert prof[1]["name"] == "D0" and prof[2]["name"] == "N1"
    assert 98 not in prof and 97 not in prof
