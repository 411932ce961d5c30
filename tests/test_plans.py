"""Plan shape: native expressions only, pushed filters, pruned columns, one exchange."""

from bgpscope import jobs
from bgpscope.operators import cleaning, detection
from bgpscope.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_runs_without_python(spark, small_dir):
    plan = _plan(jobs.clean_routes(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_reports_prune_columns(spark, small_dir):
    plan = _plan(jobs.routes_by_source(spark, small_dir))
    scan = [l for l in plan.split("\n") if "FileScan parquet" in l and "route_feed" in l][0]
    assert "received_at" not in scan.split("ReadSchema: ")[1]


def test_source_filter_reaches_the_scan(spark, small_dir):
    from pyspark.sql import functions as F
    from bgpscope.sources.tables import Tables
    t = Tables(spark, small_dir)
    df = cleaning.clean_routes(t.route_feed, t.asn_registry).filter(F.col("source") == "ripe")
    plan = _plan(df)
    scan = [l for l in plan.split("\n") if "FileScan parquet" in l and "route_feed" in l][0]
    assert "EqualTo(source,ripe)" in scan


def test_events_need_one_exchange(spark, small_dir):
    plan = _plan(detection.attack_events(jobs.snapshots(spark, small_dir)))
    # One hash exchange for the snapshot aggregate and one for the event window.
    assert plan.count("Exchange hashpartitioning") == 2


def _feed_scan_filters(plan: str) -> str:
    scan = [l for l in plan.split("\n") if "FileScan parquet" in l and "route_feed" in l][0]
    return scan.split("DataFilters: ")[1].split("], ")[0]


def test_filters_on_derived_columns_stay_above_the_parsing(spark, small_dir):
    # Filters on the tag, the resolved origin (inferred by joins) and the
    # exploded communities must not pull the path or community parsing into
    # the scan, where it would run a second time.
    for name in ["top_mitigators", "owner_mitigation", "state_distribution",
                 "top_communities", "route_listing", "canonical_prefixes"]:
        filters = _feed_scan_filters(_plan(getattr(jobs, name)(spark, small_dir)))
        for parsing in ["regexp", "split(", "transform(", "filter("]:
            assert parsing not in filters, (name, filters)


def test_mitigator_set_is_a_hash_lookup(spark, small_dir):
    plan = _plan(jobs.clean_routes(spark, small_dir))
    assert "INSET" in plan and "array_intersect" not in plan


def test_fallback_routes_read_the_dump_once(spark, small_dir):
    plan = _plan(jobs.routes_with_fallback(spark, small_dir))
    scans = [l for l in plan.split("\n") if "FileScan parquet" in l and "table_dump" in l]
    assert len(scans) == 1
