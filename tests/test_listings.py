"""Listings of runs, events, snapshots and provider candidates, worked out by hand."""

import json
from decimal import Decimal

from bgpscope.operators import discovery, reports
from bgpscope.plans.store import EVENTS
from bgpscope.sources import responses
from rows import feed, registry, ts

RUNS = ("id long, source string, status string, started_at timestamp, finished_at timestamp, "
        "records_found long, error_msg string")
RESPONSES = "resource string, collected_at timestamp, http_status int, body string"


def listed(frame):
    return [tuple(r) for r in frame.collect()]


def runs(spark):
    return spark.createDataFrame([
        (1, "ripe", "done", ts(0), ts(0, 1, 0, 250_000), 5, None),
        (2, "ripe", "error", ts(1), ts(1, 0, 0, 40_000), 0, "timeout"),
        (4, "ripe", "running", ts(2), None, 0, None),
        (3, "bgpview", "done", ts(2), ts(2, 0, 7), 9, "")], RUNS)


def test_run_history_is_newest_first_with_durations_rounded_half_up(spark):
    history = reports.run_history(runs(spark), k=3)
    assert [(r["id"], r["duration_s"]) for r in history.collect()] == [(3, 7.0), (4, None), (2, 0.0)]
    assert {r["id"]: r["duration_s"] for r in reports.run_history(runs(spark)).collect()}[1] == 60.3


def test_recent_runs_leave_out_the_run_exactly_a_day_ago(spark):
    assert [r[0] for r in listed(reports.recent_runs(runs(spark), "2026-10-02 00:00:00"))] == [3, 4, 2]
    assert listed(reports.recent_runs(runs(spark), "2026-10-09 00:00:00")) == []


def test_late_arrivals(spark):
    log = spark.createDataFrame([(1, "ripe", ts(0), ts(0, 10)), (2, "ripe", ts(1), ts(1, 10)), (3, "ripe", ts(2), None)],
                                "id long, source string, collected_at timestamp, finished_at timestamp")
    rows = feed(spark, [{"received_at": ts(0, 5)}, {"received_at": ts(0, 10)}, {"received_at": ts(3)},
                        {"collected_at": ts(2), "received_at": ts(2, 5)}, {"source": "bgpview", "received_at": ts(9)}])
    assert set(listed(reports.late_arrivals(log, rows))) == {(1, 3, 1, 10_800), (2, 0, 0, None), (3, 1, 0, 300)}


def test_recent_events_are_ranked_with_ties_by_source_and_prefix(spark):
    events = [dict(source=s, prefix=p, origin_asn=1, mitigator_asn=2, started_at=at, ended_at=None, duration_seconds=None)
              for s, p, at in [("ripe", "8.8.8.0/24", ts(1)), ("ripe", "1.1.1.0/24", ts(5)), ("bgpview", "9.9.9.0/24", ts(5)),
                               ("ripe", "9.9.9.0/24", ts(0))]]
    top = reports.recent_events(spark.createDataFrame(events, EVENTS), k=3).collect()
    assert {(r["rank"], r["source"], r["prefix"]) for r in top} == {
        (1, "bgpview", "9.9.9.0/24"), (2, "ripe", "1.1.1.0/24"), (3, "ripe", "8.8.8.0/24")}


def test_snapshot_audit_shows_the_ratio_as_a_percentage(spark):
    snapshots = spark.createDataFrame(
        [("ripe", ts(1), "8.8.8.0/24", 1, 3, 1, Decimal("0.3333"), False, None),
         ("ripe", ts(2), "9.9.9.0/24", 1, 2, 2, Decimal("1.0000"), True, 13335),
         ("ripe", ts(0), "8.8.8.0/24", 1, 1, 0, Decimal("0.0000"), False, None)],
        "source string, collection_ts timestamp, prefix string, origin_asn long, total_paths long, mitigated_paths long, "
        "mitigation_ratio decimal(5,4), is_fully_mitigated boolean, mitigator_asn long")
    assert listed(reports.snapshot_audit(snapshots, limit=2)) == [
        ("ripe", ts(2), "9.9.9.0/24", 1, 2, 2, Decimal("100.00"), True, 13335),
        ("ripe", ts(1), "8.8.8.0/24", 1, 3, 1, Decimal("33.33"), False, None)]


def lookups(spark, profiles=(), overviews=()):
    """Saved answers: ``(asn, name, description, country)`` profiles and ``(asn, status, holder)`` overviews."""
    rows = [(f"AS{asn}", "profile", ts(0), 200, json.dumps({"data": {"name": n, "description_short": d, "country_code": c}}))
            for asn, n, d, c in profiles]
    rows += [(f"AS{asn}", "overview", ts(0), status, json.dumps({"data": {"holder": holder}})) for asn, status, holder in overviews]
    return spark.createDataFrame(rows, "resource string, endpoint string, collected_at timestamp, http_status int, body string")


def test_overviews_fill_only_empty_descriptions_of_unlisted_networks(spark):
    edges = spark.createDataFrame([(1, n) for n in (100, 100, 200, 300, 400, 13335)], "owner_asn long, upstream_asn long")
    answers = lookups(spark, [(100, "Old", "", ""), (200, "Two", "kept", ""), (400, "Four", None, ""), (13335, "Known", "", "")],
                      [(100, 200, "New"), (200, 200, "New"), (300, 500, "New"), (400, 200, ""), (13335, 200, "New")])
    assert set(listed(discovery.enrich_candidates(edges, answers))) == {
        (100, "New", "New"), (200, "Two", "kept"), (300, "", ""), (400, "Four", ""), (13335, "Known", "")}


def test_candidates_are_ranked_by_edges_from_owners(spark):
    # 9 is no owner and 2 is one, so the edges (9, 100) and (1, 2) do not count; 200 looks like any carrier.
    edges = spark.createDataFrame([(1, 100), (1, 100), (2, 100), (9, 100), (1, 2), (1, 200), (2, 13335)],
                                  "owner_asn long, upstream_asn long")
    answers = lookups(spark, [(100, "Guard Net", "", "US"), (200, "Carrier", "", "US"), (2, "Shield", "", "US")])
    assert set(listed(discovery.rank_candidates(edges, answers, registry(spark, owners=[1, 2])))) == {
        (100, 3, "US", "Guard Net", False), (13335, 1, "BR", "?", True)}


def test_collection_coverage_counts_one_route_for_an_empty_list(spark):
    prefixes = ["1.1.1.0/24", "2.2.2.0/24", "3.3.3.0/24", "4.4.4.0/24"]
    announced = spark.createDataFrame([(1, p, ts(0)) for p in prefixes], "origin_asn long, prefix string, collected_at timestamp")
    two = '{"data": {"announcing_asns": [{"asn": 5}, {"asn": 6}]}}'
    status = spark.createDataFrame(
        [(prefixes[0], ts(0), 200, two), (prefixes[1], ts(0), 200, '{"data": {"announcing_asns": []}}'),
         (prefixes[2], ts(0), 200, "{}"), (prefixes[3], ts(1), 200, two)], RESPONSES)
    assert listed(responses.collection_coverage(announced, status)) == [(ts(0), 4, 2, 3)]
