"""Streaming jobs equal their batch counterparts across batches and restarts."""

import os

from pyspark.sql import functions as F

from bgpscope.operators import detection, reports
from bgpscope.plans import store
from bgpscope.session import checkpoint_root
from bgpscope.sources.tables import Tables
from bgpscope.streaming import events as sev
from bgpscope.streaming import volume as svol
from rows import feed, ts


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_event_changes_match_batch_events(spark, small_dir):
    from bgpscope import jobs
    snaps = jobs.snapshots(spark, small_dir).cache()
    root = store.new_location(checkpoint_root(spark), "t-ev")
    landing, out, ckpt = f"{root}/in", f"{root}/out", f"{root}/ck"
    times = [r[0] for r in snaps.select("collection_ts").distinct().orderBy("collection_ts").collect()]
    half = len(times) // 2
    def land(chunk):
        (snaps.filter(F.col("collection_ts").isin(*chunk)).coalesce(1)
         .write.mode("append").parquet(landing))

    # Collections land in time order, one file each micro-batch, with a restart.
    land(times[:2])
    land(times[2:half])
    sev.start_event_changes(spark, landing, out, ckpt).awaitTermination()
    land(times[half:])
    # A snapshot delivered again after its key moved on is late.
    snaps.filter(F.col("collection_ts") == times[0]).limit(1).write.mode("append").parquet(landing)
    sev.start_event_changes(spark, landing, out, ckpt).awaitTermination()
    ev = detection.attack_events(snaps)
    opens = ev.select("source", "prefix", "origin_asn", F.lit("open").alias("change"),
                      F.col("started_at").alias("at"), "started_at", "mitigator_asn")
    closes = ev.filter(F.col("ended_at").isNotNull()).select(
        "source", "prefix", "origin_asn", F.lit("close").alias("change"),
        F.col("ended_at").alias("at"), "started_at", "mitigator_asn")
    assert _rows(sev.read_changes(spark, out)) == _rows(opens.unionByName(closes))
    assert sev.read_late(spark, out).count() == 1
    snaps.unpersist()


def test_event_state_is_kept_for_groups_of_keys(spark):
    from bgpscope.schemas import SNAPSHOTS
    root = store.new_location(checkpoint_root(spark), "t-groups")
    keys = sev.KEY_GROUPS + 500
    for hour, full in ((0, True), (1, False)):
        rows = spark.range(keys).select(
            F.lit("ripe").alias("source"), F.lit(ts(hour)).alias("collection_ts"), F.concat(F.lit("p"), "id").alias("prefix"),
            F.when(F.col("id") > 0, F.col("id")).alias("origin_asn"), F.lit(full).alias("is_fully_mitigated"),
            F.when(F.col("id") % 2 == 0, F.lit(7)).cast("long").alias("mitigator_asn"))
        rows.coalesce(1).write.mode("append").parquet(f"{root}/in")
        query = sev.start_event_changes(spark, f"{root}/in", f"{root}/out", f"{root}/ck")
        query.awaitTermination()
        assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= sev.KEY_GROUPS
    changes = sev.read_changes(spark, f"{root}/out")
    assert _rows(changes.groupBy("change", "at", "started_at").count()) == [
        ("close", ts(1), ts(0), keys), ("open", ts(0), ts(0), keys)]
    assert _rows(changes.filter("prefix in ('p0', 'p1')").select("prefix", "change", "origin_asn", "mitigator_asn").orderBy("prefix", "change")
                 .fillna(-1)) == [("p0", "close", -1, 7), ("p0", "open", -1, 7), ("p1", "close", 1, -1), ("p1", "open", 1, -1)]


def test_hourly_volume_stream_counts_late_rows(spark, small_dir):
    arrived = Tables(spark, small_dir).route_feed
    root = store.new_location(checkpoint_root(spark), "t-vol")
    landing, table, ckpt = f"{root}/in", f"{root}/t", f"{root}/ck"
    cut = arrived.agg(F.expr("percentile_approx(unix_micros(received_at), 0.5)")).collect()[0][0]
    first = arrived.filter(F.unix_micros("received_at") <= cut)
    rest = arrived.filter(F.unix_micros("received_at") > cut)
    first.write.mode("append").parquet(landing)
    svol.start_hourly_volume(spark, landing, table, ckpt).awaitTermination()
    rest.write.mode("append").parquet(landing)
    svol.start_hourly_volume(spark, landing, table, ckpt).awaitTermination()
    from bgpscope import jobs
    assert _rows(svol.read_hourly_volume(spark, table)) == _rows(jobs.hourly_volume(spark, small_dir))


def test_old_hours_leave_the_state_while_late_rows_count(spark):
    root = store.new_location(checkpoint_root(spark), "t-state")
    landing, table, ckpt = f"{root}/in", f"{root}/t", f"{root}/ck"
    held = []
    # Hours since the first collection: 72 hours late is in time, ten days is not.
    for hours in ([0, 0], [240], [240 - 72, 1], [241]):
        feed(spark, [{"collected_at": ts(h)} for h in hours]).coalesce(1).write.mode("append").parquet(landing)
        query = svol.start_hourly_volume(spark, landing, table, ckpt)
        query.awaitTermination()
        held.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
    counts = {r["hour"]: r["total"] for r in svol.read_hourly_volume(spark, table).collect()}
    assert counts == {ts(0): 2, ts(240): 1, ts(168): 1, ts(241): 1}
    assert held[-1] == 3  # the first hour is gone


def test_a_backlog_of_runs_is_one_batch(spark):
    from bgpscope.plans import ingest
    from bgpscope.schemas import COLLECTION_LOG
    from bgpscope.streaming import collections as scol
    from rows import registry
    root = store.new_location(checkpoint_root(spark), "t-backlog")
    feed(spark, [{"collected_at": ts(h)} for h in range(5)]).write.parquet(f"{root}/feed")
    registry(spark).write.parquet(f"{root}/registry")
    for h in range(4):
        run = (h, "ripe", ts(h), ts(h), ts(h, 10), "timeout" if h == 3 else None)
        spark.createDataFrame([run], COLLECTION_LOG).coalesce(1).write.mode("append").parquet(f"{root}/in")
    target = ingest.Store(f"{root}/store")
    query = scol.start_collections(spark, f"{root}/in", f"{root}/feed", f"{root}/registry", target, f"{root}/ck")
    query.awaitTermination()
    assert {p["batchId"] for p in query.recentProgress if p["numInputRows"]} == {0}
    assert {r["collection_ts"] for r in store.read_snapshots(spark, target.path("snapshots")).collect()} == {ts(0), ts(1), ts(2)}
