"""Registry edits, discovery rules and profile resolution (inputs made up for the tests)."""

import datetime as dt
import json

from bgpscope.operators import discovery, registry as reg
from bgpscope.schemas import ASN_LOOKUPS, ASN_REGISTRY, REGISTRY_EDITS
from rows import T0

EDIT_SCHEMA = REGISTRY_EDITS


def test_upsert_registry_normalizes_and_last_valid_wins(spark):
    base = spark.createDataFrame([
        (100, "Old", "owner", "BR", "X", "Y", T0),
        (200, "Keep", "transit", None, None, None, T0)], ASN_REGISTRY)
    t1, t2 = T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=2)
    edits = spark.createDataFrame([
        (1, 100, " New Name ", " owner ", " br ", "   ", " ma ", t1),
        (2, 100, "Bad", "peer", None, None, None, t2),
        (3, 100, "   ", "owner", None, None, None, t2),
        (4, 0, "Zero", "owner", None, None, None, t2),
        (5, 4294967296, "Big", "owner", None, None, None, t2),
        (6, 300, "Added", "mitigator", None, None, None, t2),
        (6, 300, "Added", "mitigator", None, None, None, t2),
    ], EDIT_SCHEMA)
    out = {r["asn"]: r for r in reg.upsert_registry(base, edits).collect()}
    assert set(out) == {100, 200, 300}
    r = out[100]
    assert (r["name"], r["type"], r["country"], r["city"], r["state"], r["updated_at"]) == (
        "New Name", "owner", "BR", None, "MA", t1)
    assert out[200]["name"] == "Keep"
    assert out[300]["type"] == "mitigator"


def test_winning_edit_is_the_latest_and_ties_are_broken_the_same_way(spark):
    t1 = T0 + dt.timedelta(days=1)
    rows = [(1, 500, "First", "owner", None, None, None, t1),
            (9, 500, "Copy B", "owner", None, None, None, t1),
            (9, 500, "Copy A", "owner", None, None, None, t1),
            (9, 500, "Invalid", "peer", None, None, None, t1),
            (2, 500, "Older", "owner", None, None, None, t1)]
    for order in (rows, list(reversed(rows))):
        edits = spark.createDataFrame(order, EDIT_SCHEMA).repartition(3)
        won = reg.winning_edits(edits).collect()
        assert [(r["asn"], r["edit_id"], r["name"]) for r in won] == [(500, 9, "Copy B")]


def test_register_only_absent_asns(spark):
    base = spark.createDataFrame([(100, "Owner", "owner", "BR", None, None, T0)], ASN_REGISTRY)
    found = spark.createDataFrame([(100, "X", "BR"), (13335, "Cloud", "US")],
                                  "asn long, name string, country string")
    added = reg.register_mitigators(base, found, "2026-10-31 00:00:00").collect()
    assert [(r["asn"], r["type"]) for r in added] == [(13335, "mitigator")]
    again = reg.with_mitigators(base, reg.register_mitigators(base, found, "2026-10-31 00:00:00"))
    assert reg.register_mitigators(again, found, "2026-10-31 00:00:00").count() == 0


def _lookups(spark, profiles):
    rows = [(f"AS{a}", "profile", T0, 200, json.dumps({"data": d})) for a, d in profiles.items()]
    return spark.createDataFrame(rows, ASN_LOOKUPS)


def test_candidates_and_names(spark):
    lookups = _lookups(spark, {
        99999: {"name": "AnyDDoS Provider", "description_short": ""},
        99998: {"name": "", "description_short": "scrubbing center Brasil"},
        99997: {"name": "Regular Broadband ISP", "description_short": ""},
    })
    edges = spark.createDataFrame([(1, a, T0) for a in (99999, 99998, 99997, 13335, 55555)],
                                  "owner_asn long, upstream_asn long, collected_at timestamp")
    flags = {r["asn"]: r["is_candidate"] for r in discovery.flag_candidates(edges, lookups).collect()}
    assert flags == {99999: True, 99998: True, 99997: False, 13335: True, 55555: False}
    names = {r["asn"]: (r["name"], r["country"]) for r in
             discovery.name_candidates(edges, lookups).collect()}
    assert names[13335] == ("AS13335", "BR")
    assert names[99998] == ("scrubbing center Brasil", "BR")
    assert names[99999] == ("AnyDDoS Provider", "BR")


def test_discover_excludes_owners(spark):
    registry = spark.createDataFrame([(1, "O1", "owner", "BR", None, None, T0),
                                      (13335, "O2", "owner", "BR", None, None, T0)], ASN_REGISTRY)
    edges = spark.createDataFrame([(1, 13335, T0), (1, 20940, T0), (1, 20940, T0), (7, 14840, T0)],
                                  "owner_asn long, upstream_asn long, collected_at timestamp")
    lookups = _lookups(spark, {})
    got = sorted(r["asn"] for r in discovery.discover_mitigators(edges, lookups, registry).collect())
    assert got == [20940]
    per_owner = discovery.mitigators_per_owner(edges, lookups).collect()
    assert sorted(r["asn"] for r in per_owner) == [13335, 14840, 20940, 20940]


def test_resolve_profiles(spark):
    registry = spark.createDataFrame([(1, None, None, None, None, None, T0)], ASN_REGISTRY)
    lookups = _lookups(spark, {2: {"name": "N", "description_short": "", "country_code": "AR",
                                   "owner_address": ["Rosario", "SF"]}})
    lookups = lookups.unionByName(spark.createDataFrame(
        [("AS1", "overview", T0, 200, "{}"), ("AS3", "profile", T0, 500, "x")], ASN_LOOKUPS))
    got = {r["asn"]: tuple(r) for r in reg.resolve_asn_profiles(lookups, registry).collect()}
    assert got[1] == (1, "", "owner", "", "", "", "registry")
    assert got[2] == (2, "N", "owner", "AR", "Rosario", "SF", "lookup")
    assert got[3] == (3, "", "owner", "BR", "", "", "none")
