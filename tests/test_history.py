"""Registry history and the jobs that store the registry (inputs made up for the tests)."""

import datetime as dt
import json

from bgpscope.operators import history
from bgpscope.plans import registry as registry_jobs
from bgpscope.schemas import ASN_LOOKUPS, ASN_REGISTRY, REGISTRY_EDITS, RESPONSES
from bgpscope.session import checkpoint_root
from bgpscope.plans.store import new_location
from bgpscope.sources.tables import table_path
from rows import T0

DAY = dt.timedelta(days=1)


def edit(edit_id, asn, name, role, at):
    return edit_id, asn, name, role, None, None, None, at


def neighbours(owner, at, *upstreams, status=200):
    body = json.dumps({"data": {"neighbours": [{"asn": a, "type": "left"} for a in upstreams]}})
    return f"AS{owner}", at, status, body


REGISTRY = [(1, "One", "owner", "BR", None, None, T0), (2, "Two", "transit", "BR", None, None, T0)]
EDITS = [
    # Of two edits at one moment the higher id holds; a lower id never takes over later.
    edit(5, 2, "Two B", "transit", T0 + 2 * DAY), edit(6, 2, "Two C", "owner", T0 + 2 * DAY),
    edit(4, 2, "Late but older", "owner", T0 + 3 * DAY),
    edit(7, 2, "Two D", "owner", T0 + 9 * DAY), edit(7, 2, "Two D", "owner", T0 + 9 * DAY),
    edit(8, 1, "Invalid", "peer", T0 + 4 * DAY),
    # 13335 becomes an owner after the first search has found it, 20940 before any search does.
    edit(9, 13335, "Cloud", "owner", T0 + 5 * DAY), edit(10, 20940, "Early", "transit", T0 + DAY),
]
# The searches run on day 1 and day 8, each at its latest collection.
LISTS = [neighbours(1, T0 + DAY, 13335, 20940, 777), neighbours(9, T0 + DAY + dt.timedelta(hours=1), status=500),
         neighbours(2, T0 + DAY, 14840),  # 2 is no owner yet
         neighbours(2, T0 + 8 * DAY, 14840, 13335, 1)]


def tables(spark):
    return (spark.createDataFrame(REGISTRY, ASN_REGISTRY), spark.createDataFrame(EDITS, REGISTRY_EDITS),
            spark.createDataFrame(LISTS, RESPONSES), spark.createDataFrame([], ASN_LOOKUPS))


def test_every_version_of_every_entry(spark):
    found = history.registry_history(*tables(spark)).collect()
    got = {(r.asn, r.version): (r.name, r.type, r.set_by, r.valid_from, r.valid_to) for r in found}
    first, second = T0 + DAY + dt.timedelta(hours=1), T0 + 8 * DAY
    assert got == {
        (1, 1): ("One", "owner", "registry", None, None),
        (2, 1): ("Two", "transit", "registry", None, T0 + 2 * DAY),
        (2, 2): ("Two C", "owner", "edit", T0 + 2 * DAY, T0 + 9 * DAY),
        (2, 3): ("Two D", "owner", "edit", T0 + 9 * DAY, None),
        (13335, 1): ("AS13335", "mitigator", "discovery", first, T0 + 5 * DAY),
        (13335, 2): ("Cloud", "owner", "edit", T0 + 5 * DAY, None),
        (20940, 1): ("Early", "transit", "edit", T0 + DAY, None),
        (14840, 1): ("AS14840", "mitigator", "discovery", second, None),
    }
    assert all(r.updated_at == (r.valid_from or T0) for r in found)


def stored_tables(spark):
    base = new_location(checkpoint_root(spark), "t-registry")
    for name, rows in zip(("asn_registry", "registry_edits", "neighbour_lists", "asn_lookups"), tables(spark)):
        rows.write.parquet(table_path(base, name))
    return base, f"{base}/store"


def test_history_is_stored_and_a_second_run_adds_nothing(spark):
    base, root = stored_tables(spark)
    versions, runs = registry_jobs.keep_history(spark, base, root)
    assert sorted(r.added for r in runs.collect()) == [1, 1]
    again, runs = registry_jobs.keep_history(spark, base, root)
    assert [r.added for r in runs.collect()] == [0, 0]
    assert sorted(map(repr, again.collect())) == sorted(map(repr, versions.collect()))
    # Later jobs read the stored registry.
    current = {r.asn: r.type for r in registry_jobs.read_registry(spark, base, root).collect()}
    assert current == {1: "owner", 2: "owner", 13335: "owner", 14840: "mitigator", 20940: "transit"}


def test_registry_jobs_count_what_they_add_and_keep_it(spark):
    base, root = stored_tables(spark)
    changed = registry_jobs.register_discovered(spark, base, T0, root)
    assert (changed.count, {r.asn for r in changed.added.collect()}) == (2, {13335, 20940})
    again = registry_jobs.register_discovered(spark, base, T0, root)
    assert again.count == 0 and again.registry.count() == 4
    # Applying the edits makes 2 and 13335 owners; their upstream 14840 is new.
    onboarded = registry_jobs.onboard_owners(spark, base, T0, root)
    assert (onboarded.count, {r.asn for r in onboarded.added.collect()}) == (1, {14840})
    assert registry_jobs.onboard_owners(spark, base, T0, root).count == 0


def test_an_unfinished_version_is_not_read(spark):
    base, root = stored_tables(spark)
    registry_jobs.apply_edits(spark, base, root)
    # Made up: a write that died before Spark marked it as complete.
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{root}/registry/version-000002")
    assert registry_jobs.read_registry(spark, base, root).count() == 4
    assert registry_jobs.apply_edits(spark, base, root).count() == 4
