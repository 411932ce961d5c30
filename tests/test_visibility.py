"""Hijack suspects, takeovers and outages, with hand-worked rows."""

from bgpscope.operators import cleaning, detection, hijacks, visibility
from bgpscope.schemas import COLLECTION_LOG
from rows import feed, registry, ts


def route(hour, path, source="ripe", prefix="8.8.8.0/24"):
    return {"collected_at": ts(hour), "as_path": path, "source": source, "prefix": prefix}


def test_hijack_suspects(spark):
    announced = spark.createDataFrame([
        (100, "8.8.8.0/24", ts(0)), (200, "8.8.8.9/24", ts(5)), (100, "8.8.8.0/24", ts(1)),  # two owners
        (100, "8.8.9.0/24 ", ts(0)), (100, "2001:db8::/24", ts(0)), (300, "9.9.9.0/24", ts(0))],
        "origin_asn long, prefix string, collected_at timestamp")
    rows = [route(0, "1 100"), route(0, "1 666"), route(0, "2 666"), route(1, "1 666"), route(1, "1 200"), route(2, "1 666"),
            route(2, "1 100", source="bgpview"),  # another source contests nothing
            route(0, "1 13335"), route(0, "1 666", prefix="8.8.9.0/24"), route(0, "1 300", prefix="9.9.9.0/24")]
    reg = registry(spark, owners=(100, 200, 300))
    routes = cleaning.clean_routes(feed(spark, rows), reg)
    found = {(r.prefix, r.origin_asn): tuple(r)[2:] for r in hijacks.hijack_suspects(routes, announced, reg).collect()}
    assert found == {("8.8.8.0/24", 666): (None, 4, 3, 2, ts(0), ts(2)), ("8.8.8.0/24", 13335): ("mitigator", 1, 1, 1, ts(0), ts(0))}


def test_takeovers(spark):
    # Network 5 carries hours F T T F T; 9 is there from the first snapshot on, leaves and returns.
    paths = [["9 1 100"], ["9 5 100", "2 5 9 100", "2 5 9 100"], ["5 9 100"], ["1 100", "5 9 100"], ["9 5 100"]]
    rows = [route(hour, path) for hour, group in enumerate(paths) for path in group]
    reg = registry(spark, mitigators=(9,))
    found = visibility.path_takeovers(cleaning.clean_routes(feed(spark, rows), reg), reg).collect()
    assert {r.asn: tuple(r)[1:] for r in found} == {5: (None, 2, 1, 1, 1, 7200), 9: ("mitigator", 1, 1, 1, 1, 0)}


def test_outages(spark):
    log = [(h, "ripe", ts(h), ts(h), ts(h, 5), "failed" if h == 3 else None) for h in range(8)]
    log.append((9, "bgpview", ts(0), ts(0), None, None))
    keep = [route(h, "1 300", prefix="9.9.9.0/24") for h in (0, 1, 2, 3, 4, 5, 7)]  # hour 6 delivered nothing
    rows = keep + [route(1, "1 13335 100"), route(1, "13335 100"), route(3, "1 100"), route(5, "1 100"), route(0, "1 100", source="bgpview"),
                   route(0, "1 555")]
    reg = registry(spark, owners=(100, 300))
    snapshots = detection.mitigation_snapshots(cleaning.clean_routes(feed(spark, rows), reg))
    found = visibility.prefix_outages(snapshots, spark.createDataFrame(log, COLLECTION_LOG), reg).collect()
    # The failed run of hour 3 says nothing, so hours 2 and 4 are one outage.
    assert {(r.prefix, r.origin_asn, r.missing_from): tuple(r)[4:] for r in found} == {
        ("8.8.8.0/24", 100, ts(2)): (ts(1), ts(5), 2, True), ("8.8.8.0/24", 100, ts(7)): (ts(5), None, 1, False)}
