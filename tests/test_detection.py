import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from bgpscope.operators import detection
from bgpscope.schemas import SNAPSHOTS
from rows import T0, feed, registry, ts

KEY = ("ripe", "1.1.1.0/24", 64500)


def snaps(spark, flags, key=KEY, mitigators=None):
    rows = []
    for i, (hour, full) in enumerate(flags):
        m = (mitigators or {}).get(hour, 13335 if full else None)
        rows.append((key[0], ts(hour), key[1], key[2], 1, 1 if full else 0,
                     Decimal("1.0000") if full else Decimal("0.0000"), full, m))
    return spark.createDataFrame(rows, SNAPSHOTS)


def events(spark, flags, **kw):
    out = detection.attack_events(snaps(spark, flags, **kw)).orderBy("started_at").collect()
    return [(r["started_at"], r["ended_at"], r["duration_seconds"]) for r in out]


def test_event_vectors(spark):
    assert events(spark, []) == []
    assert events(spark, [(10, False), (11, False), (12, False)]) == []
    assert events(spark, [(10, False), (11, True), (12, True), (13, False)]) == [
        (ts(11), ts(13), 7200)]
    assert events(spark, [(11, True), (12, True)]) == [(ts(11), None, None)]
    assert events(spark, [(10, True), (13, False)]) == [(ts(10), ts(13), 10800)]
    assert events(spark, [(1, False), (2, True), (3, False), (4, False), (5, True),
                          (6, False)]) == [(ts(2), ts(3), 3600), (ts(5), ts(6), 3600)]
    assert events(spark, [(13, False), (10, True), (11, True)]) == [(ts(10), ts(13), 10800)]


def test_mitigator_is_the_opening_snapshots(spark):
    out = detection.attack_events(snaps(spark, [(10, True), (11, True), (12, False)],
                                        mitigators={10: 20940, 11: 13335})).collect()
    assert [r["mitigator_asn"] for r in out] == [20940]


def test_keys_are_independent(spark):
    a = snaps(spark, [(10, True), (11, False)])
    b = snaps(spark, [(10, True), (11, False)], key=("ripe", "2.2.2.0/24", 64500))
    c = snaps(spark, [(10, True), (11, False)], key=("bgpview", "1.1.1.0/24", 64500))
    assert detection.attack_events(a.unionByName(b).unionByName(c)).count() == 3


def test_duration_truncates(spark):
    rows = [("ripe", ts(0), "1.1.1.0/24", 1, 1, 1, Decimal("1"), True, 1),
            ("ripe", ts(0, 0, 1, 200000), "1.1.1.0/24", 1, 1, 0, Decimal("0"), False, None)]
    out = detection.attack_events(spark.createDataFrame(rows, SNAPSHOTS)).collect()
    assert out[0]["duration_seconds"] == 1


def test_snapshot_measures(spark):
    df = feed(spark, [
        {"prefix": "8.8.8.0/24", "as_path": "1 20940 15169"},
        {"prefix": "8.8.8.0/24", "as_path": "1 13335 15169"},
        {"prefix": "9.9.9.0/24", "as_path": "1 13335 15169"},
        {"prefix": "9.9.9.0/24", "as_path": "2 13335 15169"},
        {"prefix": "9.9.9.0/24", "as_path": "1 15169"},
        {"prefix": "7.7.7.0/24", "as_path": "1 15169"},
    ] + [{"prefix": "6.6.6.0/24", "as_path": "3 13335 15169" if i == 0 else f"{i + 3} 15169"}
         for i in range(32)])
    from bgpscope.operators import cleaning
    routes = cleaning.clean_routes(df, registry(spark))
    got = {r["prefix"]: (r["total_paths"], r["mitigated_paths"], r["mitigation_ratio"],
                         r["is_fully_mitigated"], r["mitigator_asn"])
           for r in detection.mitigation_snapshots(routes).collect()}
    assert got["8.8.8.0/24"] == (2, 2, Decimal("1.0000"), True, 13335)
    assert got["9.9.9.0/24"] == (3, 2, Decimal("0.6667"), False, 13335)
    assert got["7.7.7.0/24"] == (1, 0, Decimal("0.0000"), False, None)
    assert got["6.6.6.0/24"] == (32, 1, Decimal("0.0313"), False, 13335)


def test_events_never_overlap(spark, small_dir):
    from bgpscope import jobs
    from pyspark.sql import Window
    ev = jobs.attack_events(spark, small_dir)
    w = Window.partitionBy("source", "prefix", "origin_asn").orderBy("started_at")
    with_prev = ev.withColumn("_prev_end", F.lag("ended_at").over(w)).withColumn(
        "_n", F.row_number().over(w))
    bad = with_prev.filter((F.col("_n") > 1) & (F.col("_prev_end").isNull()
                                                | (F.col("_prev_end") > F.col("started_at"))))
    assert bad.count() == 0
    assert ev.filter(F.col("ended_at").isNull()).groupBy("source", "prefix", "origin_asn") \
        .count().filter("count > 1").count() == 0
