"""Jobs that change the registry and keep it for later jobs.

A registry store is a folder with these tables, each kept as versions:

``registry``   the current registry
``additions``  the rows that the last job added as new providers
``history``    every version of every entry (:func:`keep_history` only)
``runs``       the searches for providers and how many each added (:func:`keep_history` only)

A job starts from the stored registry, or from the ``asn_registry`` table where
nothing has been stored yet, so running it again adds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bgpscope.operators import discovery, history, registry as reg
from bgpscope.plans import store
from bgpscope.schemas import ASN_REGISTRY, REGISTRY_HISTORY
from bgpscope.session import checkpoint_root
from bgpscope.sources.responses import upstream_edges
from bgpscope.sources.tables import Tables


@dataclass(frozen=True)
class Changed:
    """The stored registry after a job, and the providers that the job added."""

    registry: DataFrame
    added: DataFrame
    count: int


def new_store(spark: SparkSession) -> str:
    return store.new_location(checkpoint_root(spark), "registry")


def read_registry(spark: SparkSession, base: str, root: str) -> DataFrame:
    """The stored registry, or the initial table where none is stored."""
    stored = store.read_current(spark, f"{root}/registry", ASN_REGISTRY)
    return Tables(spark, base).asn_registry if stored is None else stored


def _add(spark: SparkSession, root: str, registry: DataFrame, found: DataFrame, as_of) -> Changed:
    """Store the registry with those of the found providers that have no entry."""
    added = store.save_version(spark, reg.register_mitigators(registry, found, as_of), f"{root}/additions")
    stored = store.save_version(spark, reg.with_mitigators(registry, added), f"{root}/registry")
    return Changed(stored, added, added.count())


def apply_edits(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Apply the requested edits and return the stored registry."""
    root = root or new_store(spark)
    updated = reg.upsert_registry(read_registry(spark, base, root), Tables(spark, base).registry_edits)
    return store.save_version(spark, updated, f"{root}/registry")


def register_discovered(spark: SparkSession, base: str, as_of, root: str | None = None) -> Changed:
    """Weekly job: add protection providers found upstream of registered owners."""
    root, t = root or new_store(spark), Tables(spark, base)
    registry = read_registry(spark, base, root)
    found = discovery.discover_mitigators(upstream_edges(t.neighbour_lists), t.asn_lookups, registry)
    return _add(spark, root, registry, found, as_of)


def onboard_owners(spark: SparkSession, base: str, as_of, root: str | None = None) -> Changed:
    """Apply edits, then add protection providers found upstream of the owners they saved."""
    root, t = root or new_store(spark), Tables(spark, base)
    updated = apply_edits(spark, base, root)
    saved = reg.winning_edits(t.registry_edits).filter(F.col("type") == "owner").select(F.col("asn").alias("owner_asn"))
    edges = upstream_edges(t.neighbour_lists).join(saved, "owner_asn", "left_semi")
    return _add(spark, root, updated, discovery.mitigators_per_owner(edges, t.asn_lookups), as_of)


def keep_history(spark: SparkSession, base: str, root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Bring the stored history and registry up to date with all edits and searches.

    Returns the history and, per search, the number of providers that were not
    in the stored history before (``run_at, added``).
    """
    root, t = root or new_store(spark), Tables(spark, base)
    before = store.read_current(spark, f"{root}/history", REGISTRY_HISTORY)
    versions = history.registry_history(t.asn_registry, t.registry_edits, t.neighbour_lists, t.asn_lookups)
    versions = store.save_version(spark, versions, f"{root}/history")
    store.save_version(spark, history.current_registry(versions), f"{root}/registry")

    added = versions.filter(F.col("set_by") == "discovery")
    if before is not None:
        added = added.join(before.select("asn", "valid_from"), ["asn", "valid_from"], "left_anti")
    counts = added.groupBy(F.col("valid_from").alias("run_at")).agg(F.count(F.lit(1)).alias("added"))
    runs = (history.discovery_runs(t.neighbour_lists).select("run_at").join(counts, "run_at", "left")
            .select("run_at", F.coalesce("added", F.lit(0).cast("long")).alias("added")))
    return versions, store.save_version(spark, runs, f"{root}/runs")
