"""Replay-safe storage, merges and CSV export."""

import csv
import glob
import os
from decimal import Decimal

from pyspark.sql import functions as F

from bgpscope.operators import cleaning, detection
from bgpscope.plans import store
from bgpscope.schemas import ROUTE_COLUMNS, SNAPSHOTS
from bgpscope.session import checkpoint_root
from rows import feed, registry, ts


def _routes(spark):
    rows = [{"collected_at": ts(h), "prefix": f"8.8.{h}.0/24", "as_path": f"1 {'13335 ' if h % 2 else ''}15169"}
            for h in range(4) for _ in range(3)]
    rows.append(dict(rows[0]))
    return cleaning.clean_routes(feed(spark, rows), registry(spark))


def test_append_is_replay_safe(spark):
    routes = _routes(spark)
    table = store.new_location(checkpoint_root(spark), "t-routes")
    assert store.append_routes(routes, table) == 13
    assert store.append_routes(routes.filter(F.col("collected_at") == ts(0)), table) == 4
    assert store.append_routes(routes.limit(0), table) == 0
    back = store.read_routes(spark, table)
    assert back.count() == 13
    assert back.select(*ROUTE_COLUMNS).exceptAll(routes.select(*ROUTE_COLUMNS)).count() == 0


def test_upsert_keeps_ids_and_takes_fresh_measures(spark):
    def snap(prefix, hour, mit, full, m):
        return ("ripe", ts(hour), prefix, 1, 2, mit, Decimal(mit) / 2, full, m)
    stored = spark.createDataFrame([snap("a", 1, 2, True, 13335), snap("b", 1, 0, False, None),
                                    snap("c", 2, 1, False, 1)], SNAPSHOTS)
    fresh = spark.createDataFrame([snap("a", 1, 1, False, None), snap("d", 1, 0, False, None)],
                                  SNAPSHOTS)
    table = store.new_location(checkpoint_root(spark), "t-snaps")
    store.write_snapshots(store.stamp_snapshots(stored, "2026-10-01 00:00:00"), table)
    before = {r["prefix"]: (r["id"], r["created_at"]) for r in store.read_snapshots(spark, table).collect()}
    staging = store.new_location(checkpoint_root(spark), "t-staging")
    store.upsert_snapshots(spark, table, fresh, "2026-10-31 00:00:00", staging)
    store.upsert_snapshots(spark, table, fresh, "2026-10-31 00:00:00", staging)
    after = {r["prefix"]: r for r in store.read_snapshots(spark, table).collect()}
    assert set(after) == {"a", "b", "c", "d"}
    assert after["a"]["mitigated_paths"] == 1 and after["a"]["mitigator_asn"] is None
    assert (after["a"]["id"], after["a"]["created_at"]) == before["a"]
    assert after["c"]["mitigator_asn"] == 1


def test_replace_events_even_when_empty(spark):
    ev = spark.createDataFrame(
        [("ripe", "a", 1, 5, ts(1), None, None), ("bgpview", "a", 1, 5, ts(1), ts(2), 3600)],
        "source string, prefix string, origin_asn long, mitigator_asn long, "
        "started_at timestamp, ended_at timestamp, duration_seconds long")
    table = store.new_location(checkpoint_root(spark), "t-events")
    store.write_events(ev, table)
    staging = store.new_location(checkpoint_root(spark), "t-staging")
    store.replace_events(spark, table, "ripe", ev.limit(0), staging)
    assert [r["source"] for r in store.read_events(spark, table).collect()] == ["bgpview"]


def test_csv_quotes_text_safely(spark):
    # Made-up text with commas, quotes and a line break.
    df = spark.createDataFrame([("a,b", 'say "hi"', "line\nbreak", None, "")],
                               "x string, y string, z string, n string, e string")
    path = store.export_csv(df, store.new_location(checkpoint_root(spark), "t-csv"))
    files = glob.glob(os.path.join(path, "*.csv"))
    assert len(files) == 1
    with open(files[0], newline="", encoding="utf-8") as fh:
        rows = list(csv.reader(fh))
    assert rows == [["x", "y", "z", "n", "e"], ["a,b", 'say "hi"', "line\nbreak", "", ""]]
    back = store.read_csv_text(spark, path, ["x", "y", "z", "n", "e"]).collect()[0]
    assert (back["x"], back["y"], back["z"]) == ("a,b", 'say "hi"', "line\nbreak")


def test_feed_replay_replaces_every_collection_it_holds(spark):
    from bgpscope.plans import ingest
    target = ingest.new_store(spark, "t-feed")
    good = [{"source": s, "collected_at": ts(h)} for s in ("ripe", "bgpview") for h in (1, 2)]
    assert ingest.ingest_feed(spark, feed(spark, good), registry(spark), target) == {"accepted": 4, "quarantined": 0}
    # The first ripe collection comes again, now with nothing but a bad prefix.
    bad = [{"source": "ripe", "collected_at": ts(1), "prefix": "nonsense"}]
    for _ in range(2):
        assert ingest.ingest_feed(spark, feed(spark, bad), registry(spark), target) == {"accepted": 0, "quarantined": 1}
    stored = {(r["source"], r["collected_at"]) for r in store.read_routes(spark, target.path("routes")).collect()}
    assert stored == {("ripe", ts(2)), ("bgpview", ts(1)), ("bgpview", ts(2))}


def test_upsert_of_no_snapshots_into_no_table(spark):
    table = store.new_location(checkpoint_root(spark), "t-none")
    store.upsert_snapshots(spark, table, spark.createDataFrame([], SNAPSHOTS), "2026-10-31 00:00:00",
                           store.new_location(checkpoint_root(spark), "t-staging"))
    assert store.read_snapshots(spark, table).count() == 0


def test_ratios_are_rounded_once(spark):
    from bgpscope.functions.numeric import pct_half_up, ratio_half_up
    row = spark.createDataFrame([(50, 101, 50, 100_001, -1, 8, 0)], "a long, b long, c long, d long, e long, f long, z long").select(
        ratio_half_up(F.col("a"), F.col("b"), 4), pct_half_up(F.col("c"), F.col("d")),
        ratio_half_up(F.col("e"), F.col("f"), 2), ratio_half_up(F.col("a"), F.col("z"), 2)).first()
    assert tuple(row) == (Decimal("0.4950"), 0.0, Decimal("-0.13"), None)


def test_files_do_not_multiply_with_collections(spark):
    # Two days of runs, one every ten minutes.
    rows = [{"collected_at": ts(0, 10 * n)} for n in range(288)]
    table = store.new_location(checkpoint_root(spark), "t-files")
    routes = cleaning.clean_routes(feed(spark, rows), registry(spark))
    assert store.append_routes(routes, table) == 288
    assert len(glob.glob(f"{table}/**/*.parquet", recursive=True)) < 20
    # One run comes again; the rest of its day stays.
    again = feed(spark, [{"collected_at": ts(0, 10), "prefix": "9.9.9.0/24"}] * 2)
    assert store.append_routes(cleaning.clean_routes(again, registry(spark)), table) == 2
    back = store.read_routes(spark, table)
    assert back.count() == 289 and {r["prefix"] for r in back.filter(F.col("collected_at") == ts(0, 10)).collect()} == {"9.9.9.0/24"}


def test_files_do_not_multiply_with_days(spark):
    rows = [{"collected_at": ts(24 * day), "source": source} for day in range(200) for source in ("ripe", "bgpview")]
    rows += [{"collected_at": None}, {"collected_at": ts(0), "source": "bgptools"}]
    table = store.new_location(checkpoint_root(spark), "t-days")
    routes = cleaning.clean_routes(feed(spark, rows), registry(spark))
    assert store.append_routes(routes, table) == 402
    assert len(glob.glob(f"{table}/rows/**/*.parquet", recursive=True)) < 20

    def named(*times):
        wanted = spark.createDataFrame([("ripe", at) for at in times], "source string, collected_at timestamp")
        return store.read_routes(spark, table, collections=store.collection_names(wanted, "collected_at"))
    found = named(ts(24 * 3), ts(24 * 150))
    assert sorted((r.source, r.collected_at) for r in found.collect()) == [("ripe", ts(24 * 3)), ("ripe", ts(24 * 150))]
    assert [r.collected_at for r in named(None).collect()] == [None] and named().count() == 0
    assert named(None, ts(0)).count() == 2
    # The collections' span reaches the scan, where it skips parts of files.
    assert "GreaterThanOrEqual(collected_at" in found._jdf.queryExecution().toString()


def test_routes_are_written_as_they_come(spark):
    times = [ts(2), ts(0), None, ts(1), ts(24 * 400), ts(0)]
    rows = [{"collected_at": at, "source": source} for at in times for source in ("ripe", "bgpview")]
    table = store.new_location(checkpoint_root(spark), "t-unsorted")
    setting = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    assert store.append_routes(cleaning.clean_routes(feed(spark, rows).coalesce(1), registry(spark)), table) == 12
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == setting
    files = glob.glob(f"{table}/rows/**/*.parquet", recursive=True)
    # A sort by time would put the third collection before the first.
    stored = sorted([r.id for r in spark.read.parquet(f).collect()] for f in files)
    assert stored == [[1, 3, 7, 11], [2, 4, 8, 12], [5], [6], [9], [10]]


def test_a_task_with_more_partitions_than_open_files(spark):
    rows = [{"source": f"s{n % 20}", "collected_at": ts(n % 3)} for n in range(200)]
    table = store.new_location(checkpoint_root(spark), "t-many")
    routes = cleaning.clean_routes(feed(spark, rows).coalesce(1), registry(spark))
    assert store.append_routes(routes, table) == 200
    assert store.read_routes(spark, table).exceptAll(routes).isEmpty()
    assert len(glob.glob(f"{table}/rows/**/*.parquet", recursive=True)) == 20


def test_merged_snapshots_are_not_sorted_again(spark, monkeypatch):
    def snaps(hours):
        rows = [(source, ts(h), f"8.8.{n}.0/24", 1, 1, 0, Decimal(0), False, None)
                for source in ("ripe", "bgpview") for h in hours for n in range(20)]
        return spark.createDataFrame(rows, SNAPSHOTS).repartition(5)
    table = store.new_location(checkpoint_root(spark), "t-merged")
    staging = store.new_location(checkpoint_root(spark), "t-staging")
    store.upsert_snapshots(spark, table, snaps([5, 1, 3, 2]), "2026-10-31 00:00:00", staging)
    monkeypatch.delattr(type(spark.range(0)), "sortWithinPartitions")
    store.upsert_snapshots(spark, table, snaps([4, 3, 1, 0]), "2026-10-31 00:00:00", staging)
    assert store.read_snapshots(spark, table).count() == 2 * 6 * 20
    newest = sorted(glob.glob(f"{table}/rows/write=*"))[-1]
    for file in glob.glob(f"{newest}/**/*.parquet", recursive=True):
        times = [r.collection_ts for r in spark.read.parquet(file).collect()]
        assert times == sorted(times)
