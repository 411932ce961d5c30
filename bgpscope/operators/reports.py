"""Dashboard reports over clean routes, snapshots, events, runs and the registry.

Each report is a function from DataFrames to a DataFrame.  Routes are
aggregated *before* they meet the registry, so the large side is reduced by a
partial aggregate and only a small per-key result is joined to the small
registry (broadcast by the planner).  Every top-k has an explicit tie-break
so the result is deterministic.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bgpscope.functions.numeric import pct_half_up, ratio_half_up, whole_seconds
from bgpscope.schemas import EVENT_COLUMNS


def _ts(value) -> Column:
    """A UTC timestamp literal from a ``datetime`` or ISO text."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(str(value)))


def asn_label(name: Column, asn: Column) -> Column:
    """A display label: the registered name, else ``AS<n>``."""
    return F.coalesce(name, F.concat(F.lit("AS"), asn.cast("string")))


def _names(registry: DataFrame, key: str, name_col: str) -> DataFrame:
    return registry.select(F.col("asn").alias(key), F.col("name").alias(name_col))


# Route volume -------------------------------------------------------------

def routes_by_source(routes: DataFrame) -> DataFrame:
    return routes.groupBy("source").agg(F.count(F.lit(1)).alias("total"))


def distinct_sources(routes: DataFrame) -> DataFrame:
    return routes.select("source").distinct()


def mitigation_by_source(routes: DataFrame) -> DataFrame:
    """Mitigated and unmitigated counts per source, in long form; zeros kept."""
    wide = routes.groupBy("source").agg(
        F.count_if(F.col("is_mitigated")).alias("mitigated"),
        F.count_if(~F.col("is_mitigated")).alias("unmitigated"))
    return wide.unpivot("source", ["mitigated", "unmitigated"], "status", "total")


def hourly_volume(routes: DataFrame) -> DataFrame:
    """Routes per UTC hour of collection and source; empty hours are absent."""
    return (routes.groupBy(F.date_trunc("hour", "collected_at").alias("hour"), "source")
            .agg(F.count(F.lit(1)).alias("total")))


def path_length_stats(routes: DataFrame) -> DataFrame:
    hops = F.size("as_path_list")
    return routes.groupBy("is_mitigated").agg(
        F.round(F.avg(hops).cast("decimal(20,10)"), 2).cast("double").alias("avg_hops"),
        F.min(hops).cast("int").alias("min_hops"),
        F.max(hops).cast("int").alias("max_hops"),
        F.count(F.lit(1)).alias("total"))


def top_communities(routes: DataFrame, k: int = 12) -> DataFrame:
    """The ``k`` most frequent communities; repeats within a route count.

    ``explode_outer`` plus a filter on the exploded value is used instead of
    ``explode``: the latter makes Catalyst infer a non-empty-list filter that
    is pushed into the scan with the community normalisation inlined, so
    every list would be normalised twice.
    """
    counts = (routes.select(F.explode_outer("communities").alias("community"))
              .filter(F.col("community").isNotNull())
              .groupBy("community").agg(F.count(F.lit(1)).alias("freq")))
    top = counts.orderBy(F.desc("freq"), F.asc("community")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("freq"), F.asc("community")))
    return top.select(rank.cast("int").alias("rank"), "community", "freq")


def mitigated_routes(routes: DataFrame) -> DataFrame:
    return (routes.filter(F.col("is_mitigated"))
            .select("prefix", "mitigator_asn", "source", "collected_at"))


def overview_kpis(routes: DataFrame, registry: DataFrame) -> DataFrame:
    """Headline figures in one row.

    Routes are first reduced to one row per (prefix, origin) with their
    counts.  Those pairs and the registry's mitigator rows then go through a
    single aggregate: sums for the route totals, exact distinct counts over
    the pairs (NULL on registry rows, so they do not count) and a count of
    the registry rows.  The feed is cleaned once and no route row is expanded
    per distinct column.
    """
    pairs = (routes.groupBy("prefix", "origin_asn")
             .agg(F.count(F.lit(1)).alias("_n"),
                  F.count_if(F.col("is_mitigated")).alias("_m"))
             .withColumn("_registry", F.lit(False)))
    provider_rows = (registry.filter(F.col("type") == "mitigator")
                     .select(F.lit(None).cast("string").alias("prefix"),
                             F.lit(None).cast("long").alias("origin_asn"),
                             F.lit(0).cast("long").alias("_n"), F.lit(0).cast("long").alias("_m"),
                             F.lit(True).alias("_registry")))
    row = pairs.unionByName(provider_rows).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("routes"),
        F.coalesce(F.sum("_m"), F.lit(0)).cast("long").alias("mitigated"),
        F.count_distinct("prefix").alias("prefixes"),
        F.count_distinct("origin_asn").alias("origins"),
        F.count_if(F.col("_registry")).alias("mitigators"))
    return row.select(
        "routes", "mitigated", "prefixes", "origins", "mitigators",
        F.coalesce(pct_half_up(F.col("mitigated"), F.col("routes")), F.lit(0.0))
        .alias("pct_mitigated"))


def approx_overview_kpis(routes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per source: exact route count and HyperLogLog++ distinct estimates.

    With a relative standard deviation of 1 % the estimates stay well inside
    a 5 % band; the sketches merge map-side, so the shuffle carries one
    small sketch per source per task.
    """
    return routes.groupBy("source").agg(
        F.count(F.lit(1)).alias("routes"),
        F.approx_count_distinct("prefix", rsd).alias("prefixes"),
        F.approx_count_distinct("origin_asn", rsd).alias("origins"))


# Providers and owners -----------------------------------------------------

def top_mitigators(routes: DataFrame, registry: DataFrame, k: int = 8) -> DataFrame:
    """Mitigated routes per display label of the provider, top ``k``."""
    per_asn = (routes.filter(F.col("is_mitigated") & F.col("mitigator_asn").isNotNull())
               .groupBy("mitigator_asn").agg(F.count(F.lit(1)).alias("total")))
    labelled = (per_asn.join(_names(registry, "mitigator_asn", "_name"), "mitigator_asn", "left")
                .select(asn_label(F.col("_name"), F.col("mitigator_asn")).alias("mitigator"),
                        "total"))
    per_label = labelled.groupBy("mitigator").agg(F.sum("total").cast("long").alias("total"))
    order = [F.desc("total"), F.asc("mitigator")]
    top = per_label.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "mitigator", "total")


def registered_mitigator_counts(routes: DataFrame, registry: DataFrame) -> DataFrame:
    per_asn = (routes.filter(F.col("is_mitigated"))
               .groupBy(F.col("mitigator_asn").alias("asn"))
               .agg(F.count(F.lit(1)).alias("routes")))
    return per_asn.join(registry.select("asn", "name"), "asn", "inner").select("name", "asn", "routes")


def _owner_counts(routes: DataFrame) -> DataFrame:
    return (routes.groupBy(F.col("origin_asn").alias("asn"))
            .agg(F.count(F.lit(1)).alias("total_routes"),
                 F.count_if(F.col("is_mitigated")).alias("mitigated")))


def owner_mitigation(routes: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per registered owner, owners without routes included."""
    owners = registry.filter(F.col("type") == "owner")
    joined = owners.join(_owner_counts(routes), "asn", "left")
    total = F.coalesce(F.col("total_routes"), F.lit(0))
    location = (F.when(F.col("city").isNotNull() & F.col("state").isNotNull(),
                       F.concat(F.col("city"), F.lit(" / "), F.col("state")))
                .otherwise(F.coalesce(F.col("state"), F.col("city"), F.lit("—"))))
    return joined.select(
        "asn", asn_label(F.col("name"), F.col("asn")).alias("name"),
        location.alias("location"), total.alias("total_routes"),
        F.coalesce(F.col("mitigated"), F.lit(0)).alias("mitigated"),
        pct_half_up(F.col("mitigated"), F.col("total_routes")).alias("pct_mitigated"))


def state_distribution(routes: DataFrame, registry: DataFrame) -> DataFrame:
    owners = registry.filter(F.col("type") == "owner")
    joined = owners.join(_owner_counts(routes), "asn", "left")
    return (joined.groupBy(F.coalesce(F.col("state"), F.lit("N/D")).alias("state"))
            .agg(F.count_distinct("asn").alias("asns"),
                 F.coalesce(F.sum("total_routes"), F.lit(0)).cast("long").alias("routes"),
                 F.coalesce(F.sum("mitigated"), F.lit(0)).cast("long").alias("mitigated")))


def route_listing(routes: DataFrame, registry: DataFrame, source: str | None = "ripe",
                  mitigated: bool | None = True, origin_asn: int | None = None,
                  limit: int = 200) -> DataFrame:
    """The newest routes under optional ANDed filters, with owner and provider names.

    The limit is applied first (a top-k per task, then a merge), and only the
    surviving rows are joined to the registry.
    """
    df = routes
    if source is not None:
        df = df.filter(F.col("source") == source)
    if mitigated is not None:
        df = df.filter(F.col("is_mitigated") == F.lit(mitigated))
    if origin_asn is not None:
        df = df.filter(F.col("origin_asn") == F.lit(origin_asn))
    order = [F.desc("collected_at"), F.asc("id")]
    top = df.select("id", "prefix", "origin_asn", "is_mitigated", "mitigator_asn", "source",
                    "as_path", "communities", "collected_at").orderBy(*order).limit(limit)
    named = (top.join(_names(registry, "origin_asn", "origin_name"), "origin_asn", "left")
             .join(_names(registry, "mitigator_asn", "_mit_name"), "mitigator_asn", "left"))
    return named.select(
        "id", "prefix", "origin_asn", "origin_name", "is_mitigated",
        F.coalesce(F.col("_mit_name"), F.lit("")).alias("mitigator_name"),
        "mitigator_asn", "source", "as_path",
        F.array_join("communities", ", ").alias("communities"),
        "collected_at").orderBy(*order)


# Events -------------------------------------------------------------------

def event_kpis(events: DataFrame, as_of) -> DataFrame:
    since = _ts(as_of) - F.expr("INTERVAL 24 HOURS")
    return events.agg(F.count(F.lit(1)).alias("total"),
                      F.count_if(F.col("ended_at").isNull()).alias("open"),
                      F.count_if(F.col("started_at") >= since).alias("last_24h"))


def hourly_event_starts(events: DataFrame) -> DataFrame:
    return (events.groupBy(F.date_trunc("hour", "started_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("events")))


def recent_events(events: DataFrame, k: int = 500) -> DataFrame:
    order = [F.desc("started_at"), F.asc("source"), F.asc("prefix"), F.asc("origin_asn")]
    top = events.select(*EVENT_COLUMNS).orderBy(*order).limit(k)
    return top.select(*EVENT_COLUMNS,
                      F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


def attack_event_report(events: DataFrame, registry: DataFrame) -> DataFrame:
    owners = _names(registry, "origin_asn", "owner_name")
    providers = _names(registry, "mitigator_asn", "_mit_name")
    joined = events.join(owners, "origin_asn", "left").join(providers, "mitigator_asn", "left")
    label = F.when(F.col("mitigator_asn").isNotNull(),
                   asn_label(F.col("_mit_name"), F.col("mitigator_asn")))
    return joined.select(
        "source", "prefix", "origin_asn", "owner_name", "mitigator_asn",
        label.alias("mitigator_label"), "started_at", "ended_at", "duration_seconds",
        F.col("ended_at").isNull().alias("is_open"))


def owner_attack_summary(events: DataFrame, registry: DataFrame) -> DataFrame:
    per_owner = (events.groupBy(F.col("origin_asn").alias("asn"))
                 .agg(F.count(F.lit(1)).alias("events"),
                      F.count_if(F.col("ended_at").isNull()).alias("open_events"),
                      F.count_distinct("prefix").alias("prefixes"),
                      F.sum("duration_seconds").alias("attack_seconds")))
    owners = registry.filter(F.col("type") == "owner").select("asn", "name")
    joined = owners.join(per_owner, "asn", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "asn", asn_label(F.col("name"), F.col("asn")).alias("name"),
        F.coalesce("events", zero).alias("events"),
        F.coalesce("open_events", zero).alias("open_events"),
        F.coalesce("prefixes", zero).alias("prefixes"),
        F.coalesce(F.col("attack_seconds").cast("long"), zero).alias("attack_seconds"))


def mitigator_event_share(events: DataFrame, registry: DataFrame) -> DataFrame:
    per = (events.groupBy("mitigator_asn")
           .agg(F.count(F.lit(1)).alias("events"),
                F.count_distinct("prefix").alias("prefixes")))
    joined = per.join(_names(registry, "mitigator_asn", "_name"), "mitigator_asn", "left")
    all_events = F.sum("events").over(Window.partitionBy())
    return joined.select(
        "mitigator_asn", asn_label(F.col("_name"), F.col("mitigator_asn")).alias("label"),
        "events", "prefixes", (F.col("events") / all_events).cast("double").alias("share"))


# Snapshots ----------------------------------------------------------------

def snapshot_audit(snapshots: DataFrame, source: str | None = None,
                   limit: int = 1000) -> DataFrame:
    df = snapshots if source is None else snapshots.filter(F.col("source") == source)
    order = [F.desc("collection_ts"), F.asc("source"), F.asc("prefix"), F.asc("origin_asn")]
    top = df.orderBy(*order).limit(limit)
    return top.select(
        "source", "collection_ts", "prefix", "origin_asn", "total_paths", "mitigated_paths",
        (F.col("mitigation_ratio") * 100).cast("decimal(8,2)").alias("ratio_pct"),
        "is_fully_mitigated", "mitigator_asn").orderBy(*order)


def prefix_attack_exposure(snapshots: DataFrame) -> DataFrame:
    return (snapshots.groupBy("source", "prefix", "origin_asn")
            .agg(F.count(F.lit(1)).alias("snapshots"),
                 F.count_if(F.col("is_fully_mitigated")).alias("fully"),
                 F.min("collection_ts").alias("first_seen"),
                 F.max("collection_ts").alias("last_seen"))
            .select("source", "prefix", "origin_asn", "snapshots", "fully",
                    (F.col("fully") / F.col("snapshots")).cast("double").alias("exposure"),
                    "first_seen", "last_seen"))


# Runs ---------------------------------------------------------------------

def run_status(finished_at: Column, error_msg: Column) -> Column:
    """``running`` until finished, then ``error`` with a non-empty message, else ``done``."""
    return (F.when(finished_at.isNull(), F.lit("running"))
            .when(error_msg.isNotNull() & (error_msg != ""), F.lit("error"))
            .otherwise(F.lit("done")))


def collection_runs(log: DataFrame, routes: DataFrame) -> DataFrame:
    """One row per run with status and the number of accepted routes.

    Routes are first reduced to one count per collection, so the join is
    between two small tables.
    """
    counts = (routes.groupBy("source", "collected_at")
              .agg(F.count(F.lit(1)).alias("records_found")))
    joined = log.join(counts, ["source", "collected_at"], "left")
    return joined.select(
        "id", "source", run_status(F.col("finished_at"), F.col("error_msg")).alias("status"),
        "started_at", "finished_at",
        F.coalesce(F.col("records_found"), F.lit(0).cast("long")).alias("records_found"),
        "error_msg")


def _run_order():
    return [F.desc_nulls_first("started_at"), F.asc("id")]


def latest_run(runs: DataFrame) -> DataFrame:
    return runs.orderBy(*_run_order()).limit(1).select("status", "finished_at")


def latest_runs(runs: DataFrame, k: int) -> DataFrame:
    return runs.orderBy(*_run_order()).limit(k)


def started_since(runs: DataFrame, as_of) -> DataFrame:
    """Runs started in the 24 hours before ``as_of``, or later."""
    return runs.filter(F.col("started_at") > _ts(as_of) - F.expr("INTERVAL 24 HOURS"))


def run_history(runs: DataFrame, k: int = 20) -> DataFrame:
    micros = F.unix_micros("finished_at") - F.unix_micros("started_at")
    duration = ratio_half_up(micros, F.lit(1_000_000), 1).cast("double")
    return (latest_runs(runs, k)
            .select("id", "source", "status", "started_at", "finished_at", "records_found",
                    "error_msg", duration.alias("duration_s"))
            .orderBy(*_run_order()))


def recent_runs(runs: DataFrame, as_of) -> DataFrame:
    return (started_since(runs, as_of)
            .select("id", "source", "status", "records_found", "started_at", "finished_at")
            .orderBy(F.desc("started_at"), F.asc("id")))


def late_arrivals(log: DataFrame, feed: DataFrame) -> DataFrame:
    """Per run: feed rows, rows received after the run finished, largest delay.

    The join is left to the planner: a short run log is broadcast, and hot
    collections of a long one are split by adaptive execution.  The joined
    rows are reduced per run with partial aggregation.
    """
    runs = log.select("id", "source", "collected_at", "finished_at")
    rows = feed.select("source", "collected_at", "received_at")
    side = runs.select(F.col("id").alias("_run"), "source", "collected_at", "finished_at")
    joined = rows.join(side, ["source", "collected_at"], "inner")
    delay = whole_seconds(F.col("received_at"), F.col("collected_at"))
    per_run = (joined.groupBy("_run")
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.count_if(F.col("received_at") > F.col("finished_at")).alias("late"),
                    F.max(delay).cast("long").alias("max_delay_s")))
    out = runs.join(per_run, runs["id"] == per_run["_run"], "left")
    zero = F.lit(0).cast("long")
    return out.select("id", F.coalesce("rows", zero).alias("rows"),
                      F.coalesce("late", zero).alias("late"), "max_delay_s")


def provider_daily_coverage(routes: DataFrame, registry: DataFrame) -> DataFrame:
    """Per protection provider and UTC day of collection: mitigated routes,
    distinct prefixes and distinct origins carried through it.

    Distinct counts are taken over the (provider, day, prefix, origin) pairs
    left after a partial aggregate, so a provider carrying most of the feed
    costs one row per pair, not per route.
    """
    pairs = (routes.filter(F.col("is_mitigated"))
             .groupBy("mitigator_asn", F.date_trunc("day", "collected_at").alias("day"),
                      "prefix", "origin_asn")
             .agg(F.count(F.lit(1)).alias("_n")))
    per_day = (pairs.groupBy("mitigator_asn", "day")
               .agg(F.sum("_n").cast("long").alias("routes"),
                    F.count_distinct("prefix").alias("prefixes"),
                    F.count_distinct("origin_asn").alias("origins")))
    named = per_day.join(_names(registry, "mitigator_asn", "_name"), "mitigator_asn", "left")
    return named.select("mitigator_asn",
                        asn_label(F.col("_name"), F.col("mitigator_asn")).alias("label"),
                        "day", "routes", "prefixes", "origins")


def event_duration_stats(events: DataFrame) -> DataFrame:
    """Per source: all, open and closed events, and closed-event durations
    (mean rounded half up to 1 decimal, shortest, longest, total)."""
    closed = F.col("ended_at").isNotNull()
    agg = events.groupBy("source").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(~closed).alias("open_events"),
        F.count_if(closed).alias("closed_events"),
        F.sum("duration_seconds").alias("_total"),
        F.min("duration_seconds").alias("min_seconds"),
        F.max("duration_seconds").alias("max_seconds"))
    return agg.select(
        "source", "events", "open_events", "closed_events",
        ratio_half_up(F.col("_total"), F.col("closed_events"), 1).cast("double")
        .alias("avg_seconds"),
        "min_seconds", "max_seconds",
        F.coalesce(F.col("_total"), F.lit(0)).cast("long").alias("total_seconds"))


# Registry -----------------------------------------------------------------

def registry_completeness(registry: DataFrame, role: str | None = "owner") -> DataFrame:
    df = registry if role is None else registry.filter(F.col("type") == role)
    return df.agg(F.count(F.lit(1)).alias("total"),
                  F.count_if(F.col("city").isNull()).alias("missing_city"))


def registry_listing(registry: DataFrame, role: str | None = None) -> DataFrame:
    df = registry if role is None else registry.filter(F.col("type") == role)
    order = [F.asc_nulls_last("type"), F.asc("asn")]
    return df.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"),
                     "asn", "name", "type", "country", "city", "state", "updated_at")
