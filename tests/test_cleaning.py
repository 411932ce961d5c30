import pytest
from pyspark.sql import functions as F

from bgpscope.operators import cleaning
from rows import feed, registry


def _by_id(df, *cols):
    return {r["id"]: tuple(r[c] for c in cols) for r in df.collect()}


REASON_CASES = [
    ({"prefix": "1.2.3.0/24"}, None),
    ({"prefix": "8.8.8.128/24"}, None),
    ({"prefix": "8.8.8.0/23"}, "not_24"),
    ({"prefix": "8.8.0.0/16"}, "not_24"),
    ({"prefix": "8.8.8.8/32"}, "not_24"),
    ({"prefix": "8.8.8.8"}, "not_24"),
    ({"prefix": "8.8.8.0/024"}, None),
    ({"prefix": "8.8.8.0/255.255.255.0"}, None),
    ({"prefix": "8.8.8.0/0.0.0.255"}, None),
    ({"prefix": "08.8.8.0/24"}, "bad_cidr"),
    ({"prefix": " 8.8.8.0/24"}, "bad_cidr"),
    ({"prefix": "8.8.8/24"}, "bad_cidr"),
    ({"prefix": "8.8.8.0/33"}, "bad_cidr"),
    ({"prefix": "8.8.8.0/24/1"}, "bad_cidr"),
    ({"prefix": "8.8.8.0/255.0.255.0"}, "bad_cidr"),
    ({"prefix": "not-a-cidr"}, "bad_cidr"),
    ({"prefix": "2001:db8::/32"}, "ipv6"),
    ({"prefix": "2a00::/24"}, "ipv6"),
    ({"prefix": "10.0.0.0/24"}, "reserved"),
    ({"prefix": "192.168.1.0/24"}, "reserved"),
    ({"prefix": "127.0.0.0/24"}, "reserved"),
    ({"prefix": "169.254.1.0/24"}, "reserved"),
    ({"prefix": "100.64.0.0/24"}, None),
    ({"prefix": "224.0.0.0/24"}, None),
    ({"prefix": None}, "bad_shape"),
    ({"source": None}, "bad_shape"),
    ({"as_path": ""}, "empty_path"),
    ({"as_path": None}, "empty_path"),
    ({"as_path": "{1234,5678}"}, "empty_path"),
    ({"as_path": "AS64500 AS15169"}, "empty_path"),
    ({"as_path": "64500 99999999999999999999"}, "bad_path"),
    ({"as_path": "64500 9223372036854775808"}, "bad_path"),
    ({"as_path": "64500 9223372036854775807", "origin_asn": None}, "bad_origin"),
    ({"origin_asn": 4294967296}, "bad_origin"),
    ({"origin_asn": -1}, "bad_origin"),
    ({"origin_asn": 4294967295}, None),
    ({"origin_asn": 0}, None),
]


def test_reject_reasons(spark):
    df = feed(spark, [c for c, _ in REASON_CASES])
    got = _by_id(cleaning.validate_routes(df), "reject_reason")
    for i, (case, want) in enumerate(REASON_CASES, start=1):
        assert got[i][0] == want, (case, got[i][0])


PATH_CASES = [
    ("64500 {1234,5678} 64500 13335 13335 15169", [64500, 13335, 15169]),
    ("[65000, 65000, 64512]", [65000, 64512]),
    ("64500 13335 15169 15169 15169", [64500, 13335, 15169]),
    ("1 2 1", [1, 2, 1]),
    ("AS13335 7", [7]),
    ("1.10 5", [1, 10, 5]),
    ("1{9}2", [12]),
    ("-5 007 7", [5, 7]),
    ("  64586\t4200001001 ", [64586, 4200001001]),
    ("000000000000000000000064500 64500", [64500]),
    ("", []),
    (None, []),
]


def test_normalize_as_paths(spark):
    df = feed(spark, [{"as_path": p} for p, _ in PATH_CASES])
    got = _by_id(cleaning.normalize_as_paths(df), "as_path_list", "hops", "path_text")
    for i, (_, want) in enumerate(PATH_CASES, start=1):
        assert got[i][0] == want
        assert got[i][1] == len(want)
        assert got[i][2] == " ".join(str(h) for h in want)


def test_hop_overflow_gives_null_list(spark):
    df = feed(spark, [{"as_path": "1 9223372036854775808"}])
    row = cleaning.normalize_as_paths(df).collect()[0]
    assert row["as_path_list"] is None and row["hops"] == 0 and row["path_text"] == ""


COMMUNITY_CASES = [
    (["13335:1000", "13335 2000", "(13335, 3000)", "invalid"],
     ["13335:1000", "13335:2000", "13335:3000", "invalid"]),
    (["1:2:3", "rt:65000:100", "007:01", "  ", ""], ["1:2:3", "65000:100", "007:01"]),
    (["\t64500 100 ", "64500 100", "64500 100"], ["64500:100", "64500:100", "64500:100"]),
    (None, []),
    ([], []),
]


def test_normalize_communities(spark):
    df = feed(spark, [{"communities": c} for c, _ in COMMUNITY_CASES])
    got = _by_id(cleaning.normalize_communities(df), "communities")
    for i, (_, want) in enumerate(COMMUNITY_CASES, start=1):
        assert got[i][0] == want


def test_resolve_origin(spark):
    cases = [({"origin_asn": 99999, "as_path": "64500 15169"}, 99999, True),
             ({"origin_asn": 0, "as_path": "64500 15169"}, 15169, True),
             ({"origin_asn": None, "as_path": "64500 15169"}, 15169, True),
             ({"origin_asn": None, "as_path": ""}, None, False),
             ({"origin_asn": 4294967296}, 4294967296, False)]
    got = _by_id(cleaning.resolve_origin(feed(spark, [c for c, _, _ in cases])),
                 "resolved_origin", "origin_ok")
    for i, (_, origin, ok) in enumerate(cases, start=1):
        assert got[i] == (origin, ok)


def test_tag_first_mitigator_in_path_order(spark):
    cases = [("64500 13335 15169", 13335), ("64500 13335 20940 15169", 13335),
             ("64500 20940 13335 15169", 20940), ("64500 15169", None), ("13335", 13335)]
    df = feed(spark, [{"as_path": p} for p, _ in cases])
    got = _by_id(cleaning.tag_feed(df, registry(spark)), "is_mitigated", "mitigator_asn")
    for i, (_, m) in enumerate(cases, start=1):
        assert got[i] == (m is not None, m)


def test_unregistered_protection_like_asn_never_counts(spark):
    extra = [(64999, "Big DDoS Shield", "transit", "US", None, None, None)]
    df = feed(spark, [{"as_path": "64500 64999 15169"}])
    row = cleaning.tag_feed(df, registry(spark, extra=extra)).collect()[0]
    assert row["is_mitigated"] is False and row["mitigator_asn"] is None


def test_clean_routes_rows_and_defaults(spark):
    df = feed(spark, [
        {"prefix": "8.8.8.128/24", "as_path": "64500 13335 13335 15169", "raw_data": ""},
        {"prefix": "8.8.8.0/24", "as_path": "64500 13335 13335 15169", "raw_data": ""},
        {"prefix": "10.0.0.0/24"},
    ])
    out = cleaning.clean_routes(df, registry(spark)).orderBy("id").collect()
    assert len(out) == 2
    r = out[0]
    assert r["prefix"] == "8.8.8.0/24" and r["origin_asn"] == 15169
    assert r["as_path"] == "64500 13335 15169" and r["as_path_list"] == [64500, 13335, 15169]
    assert r["is_mitigated"] and r["mitigator_asn"] == 13335
    assert r["raw_data"].startswith('{"id":1,"source":"ripe"')


def test_cleaning_is_idempotent(spark, small_dir):
    from bgpscope.schemas import ROUTE_COLUMNS
    from bgpscope.sources.tables import Tables
    t = Tables(spark, small_dir)
    once = cleaning.clean_routes(t.route_feed, t.asn_registry)
    again_input = once.select("id", "source", "collected_at",
                              F.col("collected_at").alias("received_at"), "prefix",
                              "origin_asn", "as_path", "communities", "raw_data")
    twice = cleaning.clean_routes(again_input, t.asn_registry)
    cols = [c for c in ROUTE_COLUMNS]
    assert once.select(*cols).exceptAll(twice.select(*cols)).count() == 0
    assert twice.select(*cols).exceptAll(once.select(*cols)).count() == 0
    assert once.filter(F.size("as_path_list") == 0).count() == 0


def test_cleaning_stats_counts_add_up(spark, odd_dir):
    from bgpscope.sources.tables import Tables
    t = Tables(spark, odd_dir)
    rows = cleaning.cleaning_stats(t.route_feed).collect()
    total = t.route_feed.count()
    assert sum(r["rows"] for r in rows) == total
    assert all(r["total"] == total for r in rows)


def test_tagging_plan_does_not_depend_on_the_number_of_providers(spark):
    routes = spark.createDataFrame([([1, 70_000, 2],), ([1, 2],)], "as_path_list array<bigint>")
    for providers in (range(70_000, 70_005), range(50_000, 100_000)):
        tagged = cleaning.tag_mitigation(routes, registry(spark, mitigators=providers))
        assert {(r["mitigator_asn"], r["is_mitigated"]) for r in tagged.collect()} == {(70_000, True), (None, False)}
        assert "Join" not in tagged._jdf.queryExecution().executedPlan().toString()



def test_tagging_with_no_registered_mitigators(spark):
    df = feed(spark, [{"as_path": "64500 13335"}, {"as_path": "1 2"}])
    with_none = cleaning.clean_routes(df, registry(spark, mitigators=()))
    assert [r["is_mitigated"] for r in with_none.collect()] == [False, False]
    with_two = cleaning.clean_routes(df, registry(spark))
    assert sorted((r["as_path"], r["mitigator_asn"]) for r in with_two.collect()) == [
        ("1 2", None), ("64500 13335", 13335)]
