"""Every query with an independent DuckDB statement agrees with it."""

import pytest

from bgpscope import jobs
from bgpscope.oracle import ORACLE_SQL
from compare import compare, duck


@pytest.fixture(scope="module")
def small_duck(small_dir):
    return duck(small_dir)


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_small_scale(spark, small_dir, small_duck, name):
    ok, msg = compare(getattr(jobs, name)(spark, small_dir), small_duck, ORACLE_SQL[name])
    assert ok, msg


@pytest.mark.parametrize("name", ["validate_routes", "clean_routes", "cleaning_stats",
                                  "rejects_by_collection",
                                  "mitigation_snapshots", "attack_events", "collection_runs",
                                  "owner_mitigation", "top_communities"])
def test_odd_rows(spark, odd_dir, odd_duck, name):
    ok, msg = compare(getattr(jobs, name)(spark, odd_dir), odd_duck, ORACLE_SQL[name])
    assert ok, msg
