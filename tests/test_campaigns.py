"""Campaigns, dossiers and confirmations of attack events, with hand-worked rows."""

from bgpscope.operators import campaigns, cleaning, detection
from bgpscope.plans.store import EVENTS
from rows import feed, registry, ts


def event(prefix, start, end, source="ripe", mitigator=1, origin=7):
    ended = None if end is None else ts(end)
    return source, prefix, origin, mitigator, ts(start), ended, None if end is None else (end - start) * 3600


def campaigns_of(spark, *events):
    found = campaigns.attack_campaigns(spark.createDataFrame(list(events), EVENTS)).collect()
    return {(r.origin_asn, r.started_at): (r.ended_at, r.duration_seconds, r.events, r.prefixes, r.sources, r.mitigators,
                                           r.peak_prefixes) for r in found}


def test_campaigns(spark):
    found = campaigns_of(
        spark,
        # Touching events are one campaign, but never coincide.
        event("a", 1, 3), event("b", 3, 5, mitigator=2), event("a", 5, 6),
        # One prefix in two sources counts once; the second event lies inside the first.
        event("a", 10, 20), event("a", 12, 14, source="bgpview"), event("b", 13, 15),
        # Nothing follows an event without end but its own campaign.
        event("c", 30, None), event("a", 40, 41), event("b", 40, 42, mitigator=None),
        # Another network at the same time.
        event("a", 2, 4, origin=8))
    assert found == {
        (7, ts(1)): (ts(6), 5 * 3600, 3, 2, 1, 2, 1),
        (7, ts(10)): (ts(20), 10 * 3600, 3, 2, 2, 1, 2),
        (7, ts(30)): (None, None, 3, 3, 1, 1, 3),
        (8, ts(2)): (ts(4), 2 * 3600, 1, 1, 1, 1, 1),
    }


def test_a_prefix_handed_from_one_source_to_another(spark):
    # The same prefix ends in one source as it starts in the other: still one prefix at a time.
    assert campaigns_of(spark, event("a", 1, 2), event("a", 2, 4, source="bgpview"), event("a", 3, 5)) == {
        (7, ts(1)): (ts(5), 4 * 3600, 3, 1, 2, 1, 1)}
    assert campaigns_of(spark) == {}


def history(spark, *collections, source="ripe", prefix="8.8.8.0/24"):
    """Feed rows of one prefix: per hour a list of (provider or None, communities)."""
    rows = []
    for hour, paths in enumerate(collections):
        for provider, communities in paths:
            rows.append({"collected_at": ts(hour), "source": source, "prefix": prefix, "communities": communities,
                         "as_path": f"1 {provider} 15169" if provider else "1 15169"})
    return rows


def test_dossiers(spark):
    rows = history(spark, [(13335, ["1 2"])], [(13335, ["1:2", "0:9"]), (20940, None)], [(20940, ["z"])], [(20940, None), (None, ["no:evidence"])],
                   [(None, None)], [(20940, None)])
    rows.append(dict(rows[1]))  # a repeated delivery counts
    routes = cleaning.clean_routes(feed(spark, rows), registry(spark))
    found = {r.started_at: r for r in campaigns.attack_dossiers(routes).collect()}
    assert set(found) == {ts(0), ts(5)}
    first, second = found[ts(0)], found[ts(5)]
    assert (first.ended_at, first.routes, first.collections, first.last_seen) == (ts(3), 5, 3, ts(2))
    assert (first.providers, first.provider_switches, first.communities) == ([13335, 20940], 1, ["0:9", "1:2", "z"])
    assert (second.ended_at, second.routes, second.providers, second.provider_switches, second.communities) == (None, 1, [20940], 0, [])


def test_confirmations(spark):
    ripe = history(spark, [(None, None)], [(13335, None)], [(13335, None)], [(None, None)])
    # The other source sees the attack as it starts, by another provider, then part of it, then its end.
    other = history(spark, [(13335, None)], [(20940, None)] * 3, [(13335, None), (None, None)], [(13335, None)], source="bgpview")
    elsewhere = history(spark, [], [(13335, None)], source="bgpview", prefix="8.8.9.0/24")
    snapshots = detection.mitigation_snapshots(cleaning.clean_routes(feed(spark, ripe + other + elsewhere), registry(spark)))
    found = campaigns.attack_confirmations(snapshots, detection.attack_events(snapshots)).collect()
    assert {(r.source, r.prefix[4], r.started_at): (r.agreeing, r.disagreeing, r.same_provider, r.first_confirmed_at) for r in found} == {
        ("ripe", "8", ts(1)): (1, 1, 0, ts(1)),
        ("bgpview", "8", ts(0)): (1, 1, 1, ts(1)),
        ("bgpview", "8", ts(3)): (0, 1, 0, None),
        ("bgpview", "9", ts(1)): (0, 0, 0, None),
    }
