"""Tag stored routes by the providers of their time, or anew by today's, and see what changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bgpscope.functions.numeric import whole_seconds
from bgpscope.operators import cleaning, detection
from bgpscope.plans import store
from bgpscope.plans.ingest import Store
from bgpscope.schemas import EVENT_KEY, ROUTE_COLUMNS

TAGS = ["is_mitigated", "mitigator_asn"]
ALWAYS = (-2**63, 2**63 - 1)


def provider_terms(history: DataFrame) -> dict[int, list[tuple[int, int]]]:
    """When each ASN was registered as a provider, in epoch microseconds; terms that touch are one.

    There is one row per version of a registry entry, so the result is as
    small as the registry and its edits.
    """
    begin, end = F.coalesce(F.unix_micros("valid_from"), F.lit(ALWAYS[0])), F.coalesce(F.unix_micros("valid_to"), F.lit(ALWAYS[1]))
    rows = history.filter(F.col("type") == "mitigator").select("asn", begin.alias("a"), end.alias("b")).collect()
    terms: dict[int, list[tuple[int, int]]] = {}
    for asn, start, stop in sorted(rows):
        spans = terms.setdefault(asn, [])
        if spans and spans[-1][1] == start:
            start = spans.pop()[0]
        spans.append((start, stop))
    return terms


def tag_at_time(routes: DataFrame, history: DataFrame) -> DataFrame:
    """Tag each route by the providers registered at its ``collected_at``.

    Most providers never change: a hop is looked up in their constant hash set.
    Only hops in the set of the others are held against the terms of their ASN.
    """
    terms = provider_terms(history)
    changing = {asn: spans for asn, spans in terms.items() if spans != [ALWAYS]}
    at = F.unix_micros("collected_at")

    def is_provider(hop: Column) -> Column:
        lasting = hop.isin(sorted(terms.keys() - changing.keys()))
        if not changing:
            return lasting
        pairs = [part for asn, spans in changing.items()
                 for part in (F.lit(asn).cast("long"), F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in spans]))]
        held = F.exists(F.try_element_at(F.create_map(*pairs), hop), lambda term: (term["a"] <= at) & (at < term["b"]))
        return lasting | (hop.isin(sorted(changing)) & held)

    return cleaning.tag_providers(routes.drop(*TAGS), is_provider).select(*routes.columns)


def _events(spark: SparkSession, target: Store) -> DataFrame:
    return detection.attack_events(store.read_snapshots(spark, target.path("snapshots")))


def store_tagged(spark: SparkSession, routes: DataFrame, target: Store, as_of) -> None:
    """Store tagged routes with their snapshots and events."""
    store.append_routes(routes, target.path("routes"))
    snapshots = detection.mitigation_snapshots(store.read_routes(spark, target.path("routes")))
    store.upsert_snapshots(spark, target.path("snapshots"), snapshots, as_of, target.staging)
    store.write_events(_events(spark, target), target.path("events"))


def compare_events(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per event of either side: ``added``, ``removed``, ``changed`` or ``same``."""
    key = [*EVENT_KEY, "started_at"]
    values = ["ended_at", "mitigator_asn"]
    sides = [events.select(*key, *[F.col(v).alias(f"{side}_{v}") for v in values], F.lit(True).alias(f"in_{side}"))
             for side, events in (("old", old), ("new", new))]
    equal = F.lit(True)
    for value in values:
        equal = equal & F.col(f"old_{value}").eqNullSafe(F.col(f"new_{value}"))
    change = (F.when(F.col("in_old").isNull(), "added").when(F.col("in_new").isNull(), "removed")
              .when(equal, "same").otherwise("changed"))
    return sides[0].join(sides[1], key, "full_outer").select(
        *key, change.alias("change"), *[f"{side}_{value}" for value in values for side in ("old", "new")])


def events_of(report: DataFrame) -> DataFrame:
    """The new events that a comparison (see :func:`compare_events`) holds."""
    ended, started = F.col("new_ended_at"), F.col("started_at")
    return report.filter(F.col("change") != "removed").select(
        *EVENT_KEY, F.col("new_mitigator_asn").alias("mitigator_asn"), "started_at", ended.alias("ended_at"),
        whole_seconds(ended, started).cast("long").alias("duration_seconds"))


def retag_history(spark: SparkSession, target: Store, registry: DataFrame, as_of) -> DataFrame:
    """Tag all stored routes by the providers in ``registry``; return how the attack events change.

    Only collections in which a tag changes are written again.  Snapshots and
    events then follow from the stored routes, and the comparison is stored
    before the old events are replaced: a job that dies anywhere reports the
    same when it is run again, and once it has finished nothing changes any more.
    The new events are taken from the comparison, so snapshots are searched for them once.
    """
    table = target.path("routes")
    old_tag = F.struct("is_mitigated", "mitigator_asn").alias("old_tag")
    narrow = store.read_routes(spark, table, ["source", "collected_at", "prefix", "as_path_list", *TAGS])
    tagged = cleaning.tag_mitigation(narrow.select("source", "collected_at", "as_path_list", old_tag), registry)
    changed = tagged.filter(F.col("old_tag") != F.struct("is_mitigated", "mitigator_asn"))
    changed = store.collection_names(changed, "collected_at")
    if not changed.isEmpty():
        routes = store.read_routes(spark, table, collections=changed)
        # The new rows count only when all are written.
        store.append_routes(cleaning.tag_mitigation(routes.drop(*TAGS), registry).select(*ROUTE_COLUMNS), table)

    snapshots = detection.mitigation_snapshots(store.read_routes(spark, table))
    store.upsert_snapshots(spark, target.path("snapshots"), snapshots, as_of, target.staging)
    old = store.read_events(spark, target.path("events"))
    report = store.save_version(spark, compare_events(old, _events(spark, target)), target.path("retagging"))
    store.replace_all_events(events_of(report), report, target.path("events"))
    return report
