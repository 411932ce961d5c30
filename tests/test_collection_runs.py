"""Collecting one run at a time (saved responses made up for the tests)."""

import json

from bgpscope.operators import detection
from bgpscope.plans import ingest, store
from bgpscope.schemas import ASN_REGISTRY, COLLECTION_LOG, RESPONSES, SNAPSHOTS
from bgpscope.session import checkpoint_root
from bgpscope.sources.tables import table_path
from pyspark.sql import functions as F
from rows import T0, ts

OWNER, PROVIDER = 64500, 13335
# Announcers of each prefix by run; None where the prefix is absent.
RUNS = {
    "8.8.1.0/24": [[1], [PROVIDER], [PROVIDER]],          # attacked from the second run on
    "8.8.2.0/24": [[PROVIDER], [PROVIDER], [PROVIDER, 1]],  # recovers in the third
    "8.8.3.0/24": [[1], [1], [PROVIDER]],                 # attacked in the third
    "8.8.4.0/24": [[1], [PROVIDER], [1]],
    "8.8.5.0/24": [[PROVIDER], [PROVIDER], None],         # absent: the event stays open
    "8.8.6.0/24": [None, None, [1]],
}


def write_inputs(spark, last_error=None):
    base = store.new_location(checkpoint_root(spark), "t-runs")
    lists, status, log = [], [], []
    for run in range(3):
        at = ts(run)
        seen = {p: who[run] for p, who in RUNS.items() if who[run]}
        lists.append((f"AS{OWNER}", at, 200, json.dumps({"data": {"prefixes": [{"prefix": p} for p in seen]}})))
        status += [(p, at, 200, json.dumps({"data": {"announcing_asns": [{"asn": a} for a in who]}})) for p, who in seen.items()]
        log.append((run, "ripe", at, at, ts(run, 5), last_error if run == 2 else None))
    # A later run without prefix lists, and one of another source.
    log += [(8, "ripe", ts(9), ts(9), ts(9, 5), None), (9, "bgpview", ts(2), ts(2), ts(2, 5), None)]
    registry = [(OWNER, "Owner", "owner", "BR", None, None, T0), (PROVIDER, "P", "mitigator", "US", None, None, T0)]
    for name, rows, schema in [("prefix_lists", lists, RESPONSES), ("prefix_status", status, RESPONSES),
                               ("collection_log", log, COLLECTION_LOG), ("asn_registry", registry, ASN_REGISTRY)]:
        spark.createDataFrame(rows, schema).write.parquet(table_path(base, name))
    return base


def contents(spark, target):
    tables = {"routes": store.read_routes(spark, target.path("routes")), "runs": store.read_runs(spark, target.path("runs")),
              "snapshots": store.read_snapshots(spark, target.path("snapshots")), "events": store.read_events(spark, target.path("events"))}
    return {name: sorted(map(repr, rows.collect())) for name, rows in tables.items()}


def test_the_newest_run_changes_only_what_it_must(spark):
    base = write_inputs(spark)
    target = ingest.new_store(spark, "t-runs-store")
    earlier = F.col("collected_at") < F.lit(ts(2))
    ingest.ingest_announcements(spark, base, target, only=earlier)
    report = ingest.collect_newest_run(spark, base, target)
    assert {r.prefix: (r.change, r.started_at) for r in report.collect()} == {
        "8.8.1.0/24": ("ongoing", ts(1)), "8.8.2.0/24": ("closed", ts(0)), "8.8.3.0/24": ("opened", ts(2)),
        "8.8.4.0/24": ("closed", ts(1)), "8.8.6.0/24": ("none", None)}

    after = contents(spark, target)
    again = ingest.collect_newest_run(spark, base, target)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, report.collect()))
    assert contents(spark, target) == after
    # One run after the other gives what all runs at once give.
    whole = ingest.new_store(spark, "t-runs-whole")
    ingest.ingest_announcements(spark, base, whole)
    assert {name: rows for name, rows in contents(spark, whole).items() if name != "runs"} == {
        name: rows for name, rows in after.items() if name != "runs"}

    # An earlier run that comes again rebuilds the events from all snapshots.
    ingest.ingest_announcements(spark, base, target, only=F.col("collected_at") == F.lit(ts(0)))
    assert contents(spark, target)["events"] == after["events"]


def test_a_failed_run_is_not_the_newest(spark):
    base = write_inputs(spark, last_error="timeout")
    target = ingest.new_store(spark, "t-runs-failed")
    report = ingest.collect_newest_run(spark, base, target)
    assert {r.collection_ts for r in report.collect()} == {ts(1)}


def test_stored_tables_are_read_for_the_named_collections_only(spark):
    table = store.new_location(checkpoint_root(spark), "t-pruned")
    rows = [("ripe", ts(h), "8.8.8.0/24", 1, 1, 0, None, False, None) for h in range(4)]
    snapshots = spark.createDataFrame(rows, SNAPSHOTS)
    store.write_snapshots(store.stamp_snapshots(snapshots, "2026-10-01 00:00:00"), table)
    names = store.collection_names(snapshots.limit(1), "collection_ts")
    one = store.read_snapshots(spark, table, names)
    assert len(one.inputFiles()) >= 1 and one.count() == 1
    scan = [line for line in one._jdf.queryExecution().executedPlan().toString().split("\n") if "FileScan parquet" in line][0]
    assert "collection_us" in scan.split("PartitionFilters: [")[1].split("]")[0]


def test_events_before_a_collection(spark):
    events = spark.createDataFrame([("ripe", "a", 1, 5, ts(1), ts(2), 3600), ("ripe", "b", 1, 5, ts(1), ts(3), 7200),
                                    ("ripe", "c", 1, 5, ts(3), None, None)], store.EVENTS)
    before = detection.events_before(events, F.lit(ts(3))).collect()
    assert {(r.prefix, r.ended_at, r.duration_seconds) for r in before} == {("a", ts(2), 3600), ("b", None, None)}
