"""Jobs over stored routes: dashboard totals, retagging and late rows, with hand-worked rows."""

from pyspark.sql import functions as F

from bgpscope.operators import cleaning, detection
from bgpscope.plans import dashboard, ingest, late, retag, store
from bgpscope.schemas import COLLECTION_LOG, EVENT_COLUMNS, REGISTRY_HISTORY
from rows import feed, registry, ts


def stored(spark, target):
    tables = {"routes": store.read_routes(spark, target.path("routes")), "snapshots": store.read_snapshots(spark, target.path("snapshots")),
              "events": store.read_events(spark, target.path("events"))}
    return {name: sorted(map(repr, rows.collect())) for name, rows in tables.items()}


def test_dashboard_totals_come_from_the_store(spark):
    owners = [(100, "A", "owner", None, None, "MA", ts(0)), (200, "B", "owner", None, None, None, ts(0)),
              (300, "C", "owner", None, None, "MA", ts(0))]
    rows = [{"as_path": "13335 100", "collected_at": ts(0, 5)}, {"as_path": "20940 100", "collected_at": ts(0, 50)},
            {"as_path": "1 200", "source": "bgpview", "collected_at": ts(30)}, {"as_path": "1 999"}]
    target = ingest.new_store(spark, "t-dashboard")
    store.append_routes(cleaning.clean_routes(feed(spark, rows), registry(spark)), target.path("routes"))
    # Today 13335 has another name and 20940 is gone; the stored tags stay.
    today = registry(spark, mitigators=(), extra=[*owners, (13335, "AS20940", "transit", None, None, None, ts(0))])
    report = dashboard.refresh_dashboard(spark, target, today)
    assert "route_feed" not in report._jdf.queryExecution().toString()
    assert {(r.report, r.label): (r.total, r.mitigated) for r in report.collect()} == {
        ("all", "all"): (4, 2), ("source", "ripe"): (3, 2), ("source", "bgpview"): (1, 0),
        ("hour", "2026-10-01 00:00"): (3, 2), ("hour", "2026-10-02 06:00"): (1, 0),
        ("owner", "100"): (2, 2), ("owner", "200"): (1, 0), ("owner", "300"): (0, 0),
        ("state", "MA"): (2, 2), ("state", "N/D"): (1, 0), ("mitigator", "AS20940"): (2, 2)}


def test_a_dashboard_without_routes(spark):
    report = dashboard.refresh_dashboard(spark, ingest.new_store(spark, "t-empty"), registry(spark, owners=(100,))).collect()
    assert {(r.report, r.label, r.total) for r in report} == {("all", "all", 0), ("owner", "100", 0), ("state", "ST", 0)}


def version(asn, number, role, start, end):
    return asn, number, f"N{asn}", role, None, None, None, ts(0), "edit", start, end


def test_retagging(spark):
    history = spark.createDataFrame([
        version(10, 1, "mitigator", None, None),
        version(20, 1, "mitigator", None, ts(2)), version(20, 2, "transit", ts(2), None),         # no provider any more
        version(30, 1, "transit", None, ts(1)), version(30, 2, "mitigator", ts(1), ts(2)),         # two terms that touch
        version(30, 3, "mitigator", ts(2), None)], REGISTRY_HISTORY)
    paths = {"8.8.1.0/24": "1 20 30 100", "8.8.2.0/24": "20 100", "8.8.3.0/24": "10 100", "8.8.4.0/24": "30 100"}
    rows = [{"collected_at": ts(h), "prefix": p, "as_path": path} for h in range(4) for p, path in paths.items()]
    routes = retag.tag_at_time(cleaning.clean_routes(feed(spark, rows), registry(spark, mitigators=())), history)
    tags = {(r.prefix[4], r.collected_at): r.mitigator_asn for r in routes.collect()}
    assert [tags["1", ts(h)] for h in range(4)] == [20, 20, 30, 30]
    assert [tags["4", ts(h)] for h in range(4)] == [None, 30, 30, 30]

    target = ingest.new_store(spark, "t-retag")
    retag.store_tagged(spark, routes, target, ts(9))
    before = {r.id: r.as_path for r in routes.collect()}
    today = registry(spark, mitigators=(10, 30))
    report = retag.retag_history(spark, target, today, ts(9))
    changes = report.collect()
    assert {(r.prefix[4], r.started_at): (r.change, r.old_ended_at, r.new_ended_at, r.old_mitigator_asn, r.new_mitigator_asn) for r in changes} == {
        ("1", ts(0)): ("changed", None, None, 20, 30), ("2", ts(0)): ("removed", ts(2), None, 20, None),
        ("3", ts(0)): ("same", None, None, 10, 10), ("4", ts(0)): ("added", None, None, None, 30),
        ("4", ts(1)): ("removed", None, None, 30, None)}
    after = stored(spark, target)
    rebuilt = detection.attack_events(store.read_snapshots(spark, target.path("snapshots")))
    assert after["events"] == sorted(map(repr, rebuilt.select(*EVENT_COLUMNS).collect()))
    assert after["events"] == sorted(map(repr, retag.events_of(report).collect()))
    assert {r.id: r.as_path for r in store.read_routes(spark, target.path("routes")).collect()} == before
    again = retag.retag_history(spark, target, today, ts(9))
    assert {r.change for r in again.collect()} == {"same"} and again.count() == 3
    assert stored(spark, target) == after


def test_rejected_rows_are_written_as_they_come(spark):
    rows = [{"collected_at": ts(h), "prefix": "nonsense", "source": source} for h in (2, 0, 1) for source in ("ripe", None)]
    target = ingest.new_store(spark, "t-rejects")
    found = ingest.ingest_feed(spark, feed(spark, [*rows, {"collected_at": None}]).coalesce(1), registry(spark), target)
    assert found == {"accepted": 1, "quarantined": 6}
    stored = spark.read.parquet(target.path("quarantine/rows")).groupBy("source_key").agg(F.collect_list("id").alias("ids"))
    assert {r.source_key: r.ids for r in stored.collect()} == {"of-ripe": [1, 3, 5], "none": [2, 4, 6]}


def test_late_routes(spark):
    log = spark.createDataFrame([(1, "ripe", ts(0), ts(0), ts(0, 10), None), (2, "ripe", ts(1), ts(1), ts(1, 10), ""),
                                 (3, "ripe", ts(2), ts(2), ts(2, 10), "failed"), (4, "ripe", ts(1), ts(1), ts(1, 20), None)], COLLECTION_LOG)

    def row(hour, minute, path, prefix="8.8.8.0/24"):
        return {"collected_at": ts(hour), "received_at": ts(hour, minute), "as_path": path, "prefix": prefix}
    rows = feed(spark, [row(0, 10, "13335 100"), row(0, 11, "1 100"), row(1, 20, "13335 100"),  # the run that shares its time finished later
                        row(1, 21, "13335 100", "8.8.9.0/24"), row(2, 50, "1 100"), row(0, 1, "1 100", "8.8.7.0/24")])
    reg, target = registry(spark), ingest.new_store(spark, "t-late")
    punctual = late.routes_of_runs(rows, log, reg).filter(~F.col("is_late"))
    retag.store_tagged(spark, punctual, target, ts(9))
    untouched = [r for r in stored(spark, target)["snapshots"] if "8.8.7.0" in r]
    report = late.fold_late_routes(spark, rows, log, reg, target, ts(10))
    assert {(r.prefix[4], r.collection_ts): tuple(r)[4:] for r in report.collect()} == {
        ("8", ts(0)): (1, 1, True, False, 13335), ("9", ts(1)): (0, 1, None, True, 13335)}
    after = stored(spark, target)
    assert [r for r in after["snapshots"] if "8.8.7.0" in r] == untouched and len(after["routes"]) == 5
    # The first collection is no longer fully mitigated, so its event starts an hour later.
    assert {(r.prefix[4], r.started_at) for r in store.read_events(spark, target.path("events")).collect()} == {("8", ts(1)), ("9", ts(1))}
    late.fold_late_routes(spark, rows, log, reg, target, ts(11))
    assert stored(spark, target) == after
