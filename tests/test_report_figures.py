"""Report figures of a few routes and events, worked out by hand."""

from bgpscope.operators import reports
from rows import T0, registry, ts


def routes(spark):
    rows = [("ripe", "8.8.8.0/24", 10, True, 13335, [1, 13335, 10]),
            ("ripe", "8.8.8.0/24", 10, True, 13335, [13335, 10]),
            ("ripe", "9.9.9.0/24", 10, False, None, [1, 10]),
            ("ripe", "9.9.9.0/24", 10, False, None, [1, 10]),
            ("bgpview", "8.8.8.0/24", 20, False, None, [5, 4, 3, 20])]
    return spark.createDataFrame(rows, "source string, prefix string, origin_asn long, is_mitigated boolean, "
                                       "mitigator_asn long, as_path_list array<long>")


def networks(spark):
    """Owner 10 has a full address, 30 only a state and no name, 40 no address; 20 is not registered."""
    return registry(spark, owners=[10], extra=[(30, None, "owner", "BR", None, "RJ", T0), (40, "Forty", "owner", None, None, None, T0)])


def found(frame):
    return {tuple(r) for r in frame.collect()}


def test_headline_figures(spark):
    assert found(reports.overview_kpis(routes(spark), networks(spark))) == {(5, 2, 2, 2, 2, 40.0)}
    assert found(reports.overview_kpis(routes(spark).limit(0), networks(spark))) == {(0, 0, 0, 0, 2, 0.0)}


def test_figures_per_source_and_path_length(spark):
    assert found(reports.mitigation_by_source(routes(spark))) == {
        ("ripe", "mitigated", 2), ("ripe", "unmitigated", 2), ("bgpview", "mitigated", 0), ("bgpview", "unmitigated", 1)}
    assert found(reports.path_length_stats(routes(spark))) == {(True, 2.5, 2, 3, 2), (False, 2.67, 2, 4, 3)}


def test_figures_per_owner_and_state(spark):
    assert found(reports.owner_mitigation(routes(spark), networks(spark))) == {
        (10, "Owner 10", "City / ST", 4, 2, 50.0), (30, "AS30", "RJ", 0, 0, None), (40, "Forty", "—", 0, 0, None)}
    assert found(reports.state_distribution(routes(spark), networks(spark))) == {("ST", 1, 4, 2), ("RJ", 1, 0, 0), ("N/D", 1, 0, 0)}


def test_event_figures_include_the_first_moment_of_the_day(spark):
    events = spark.createDataFrame([(ts(-1), ts(3)), (ts(0), ts(1)), (ts(5), None)], "started_at timestamp, ended_at timestamp")
    assert found(reports.event_kpis(events, "2026-10-02 00:00:00")) == {(3, 1, 2)}
    assert found(reports.hourly_event_starts(events)) == {(ts(-1), 1), (ts(0), 1), (ts(5), 1)}
