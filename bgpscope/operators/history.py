"""Every version of every registry entry, with the time it held.

An entry changes by edits and by weekly searches for protection providers.  At
any time an ASN's entry is its valid edit with the highest ``edit_id`` so far,
else its row of the initial registry, else its discovery.  Whether a search
adds a provider depends on the owners and entries of that moment.  Since a
search only adds ASNs without an entry, and never owners, that state follows
from the edits alone: all searches are answered by joins, none waits for the
one before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bgpscope.operators.discovery import DISCOVERY_RULES, CandidateRules, candidates_among
from bgpscope.operators.registry import EDIT_FIELDS, normalized_edits
from bgpscope.schemas import REGISTRY_COLUMNS, REGISTRY_HISTORY
from bgpscope.sources.responses import upstream_edges


def holds_at(at: Column) -> Column:
    """Whether a version (``valid_from`` inclusive, ``valid_to`` exclusive) holds at a time."""
    return ((F.col("valid_from").isNull() | (F.col("valid_from") <= at))
            & (F.col("valid_to").isNull() | (at < F.col("valid_to"))))


def edited_entries(edits: DataFrame) -> DataFrame:
    """Entries set by edits, from the moment each took effect.

    An edit takes effect unless one with a higher ``edit_id`` was made before
    or at the same moment.  Resent edits count once.
    """
    valid = normalized_edits(edits).filter("is_valid")
    latest = valid.groupBy("asn", "edited_at").agg(F.max(F.struct(*EDIT_FIELDS)).alias("edit"))
    before = Window.partitionBy("asn").orderBy("edited_at").rowsBetween(Window.unboundedPreceding, -1)
    effective = (latest.withColumn("_highest", F.max("edit.edit_id").over(before))
                 .filter(F.col("_highest").isNull() | (F.col("edit.edit_id") > F.col("_highest"))))
    return effective.select("asn", "edit.name", "edit.type", "edit.country", "edit.city", "edit.state",
                            F.col("edited_at").alias("updated_at"), F.lit("edit").alias("set_by"),
                            F.col("edited_at").alias("valid_from"))


def number_versions(entries: DataFrame) -> DataFrame:
    """Entries with their version number and the time the next one took over."""
    by_time = Window.partitionBy("asn").orderBy(F.asc_nulls_first("valid_from"), "updated_at")
    return (entries.withColumn("version", F.row_number().over(by_time).cast("int"))
            .withColumn("valid_to", F.lead("valid_from").over(by_time)).select(*REGISTRY_HISTORY.names))


def discovery_runs(neighbour_lists: DataFrame) -> DataFrame:
    """One search per UTC day with neighbour lists, at the day's latest collection: ``day, run_at``."""
    return (neighbour_lists.groupBy(F.date_trunc("day", "collected_at").alias("day"))
            .agg(F.max("collected_at").alias("run_at")))


def discovered_entries(neighbour_lists: DataFrame, lookups: DataFrame, versions: DataFrame,
                       rules: CandidateRules = DISCOVERY_RULES) -> DataFrame:
    """Providers that the searches add, each by the first one that found it without an entry.

    ``versions`` are the entries that edits and the initial registry give.
    """
    edges = (upstream_edges(neighbour_lists)
             .select("owner_asn", "upstream_asn", F.date_trunc("day", "collected_at").alias("day")).distinct()
             .join(discovery_runs(neighbour_lists), "day"))
    owners = versions.filter(F.col("type") == "owner")
    of_owners = edges.join(owners, (F.col("owner_asn") == F.col("asn")) & holds_at(F.col("run_at")), "left_semi")
    known = F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("run_at"))
    absent = of_owners.join(versions, (F.col("upstream_asn") == F.col("asn")) & known, "left_anti")
    first = absent.groupBy(F.col("upstream_asn").alias("asn")).agg(F.min("run_at").alias("run_at"))
    found = candidates_among(first.select("asn"), lookups, rules).join(first, "asn")
    nothing = F.lit(None).cast("string")
    return found.select("asn", "name", F.lit("mitigator").alias("type"), "country", nothing.alias("city"),
                        nothing.alias("state"), F.col("run_at").alias("updated_at"), F.lit("discovery").alias("set_by"),
                        F.col("run_at").alias("valid_from"))


def registry_history(registry: DataFrame, edits: DataFrame, neighbour_lists: DataFrame, lookups: DataFrame,
                     rules: CandidateRules = DISCOVERY_RULES) -> DataFrame:
    """All versions of all entries; those without ``valid_to`` are the current registry."""
    initial = registry.select(*REGISTRY_COLUMNS, F.lit("registry").alias("set_by"),
                              F.lit(None).cast("timestamp").alias("valid_from"))
    entries = initial.unionByName(edited_entries(edits))
    found = discovered_entries(neighbour_lists, lookups, number_versions(entries), rules)
    return number_versions(entries.unionByName(found))


def current_registry(history: DataFrame) -> DataFrame:
    return history.filter(F.col("valid_to").isNull()).select(*REGISTRY_COLUMNS)
