"""Bulk edits of the ASN registry, expressed as pure DataFrame functions.

The registry is a small mutable dimension keyed by ``asn``.  Edits never
mutate a table in place: each function returns the new registry, which a
job writes to a new location before it replaces the old one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bgpscope.functions.paths import strip_text
from bgpscope.operators.reports import _ts
from bgpscope.schemas import REGISTRY_COLUMNS
from bgpscope.sources.responses import asn_profiles

ROLES = ("owner", "mitigator", "transit")
MAX_ASN = 4294967295


def _blank_to_null(col):
    s = strip_text(col)
    return F.when(s != "", s)


def normalized_edits(edits: DataFrame) -> DataFrame:
    """Edits with stripped text, upper-cased country and state, blanks as NULL,
    and a validity flag."""
    df = edits.select(
        "edit_id", "asn", "edited_at",
        _blank_to_null(F.col("name")).alias("name"),
        strip_text(F.col("type")).alias("type"),
        F.upper(_blank_to_null(F.col("country"))).alias("country"),
        _blank_to_null(F.col("city")).alias("city"),
        F.upper(_blank_to_null(F.col("state"))).alias("state"))
    valid = (F.col("asn").between(1, MAX_ASN) & F.col("name").isNotNull()
             & F.coalesce(F.col("type").isin(*ROLES), F.lit(False)))
    return df.withColumn("is_valid", valid)


EDIT_FIELDS = ["edit_id", "edited_at", "name", "type", "country", "city", "state"]


def winning_edits(edits: DataFrame) -> DataFrame:
    """Per ASN, the valid edit with the highest ``edit_id``.

    One aggregate: the maximum of a struct led by ``edit_id`` (the later
    fields only break ties between copies of one edit id, deterministically).
    Each task reduces its edits per ASN before the shuffle, so an ASN with a
    great many edits is never sorted as one group.
    """
    valid = normalized_edits(edits).filter("is_valid")
    latest = valid.groupBy("asn").agg(F.max(F.struct(*EDIT_FIELDS)).alias("_edit"))
    return latest.select(F.col("_edit.edit_id").alias("edit_id"), "asn",
                         *[F.col(f"_edit.{f}").alias(f) for f in EDIT_FIELDS[1:]])


def upsert_registry(registry: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply edits: the winning edit of an ASN overwrites every attribute or adds the row."""
    win = winning_edits(edits).select(
        "asn", "name", "type", "country", "city", "state",
        F.col("edited_at").alias("updated_at"))
    untouched = registry.join(win.select("asn"), "asn", "left_anti")
    return untouched.select(*REGISTRY_COLUMNS).unionByName(win.select(*REGISTRY_COLUMNS))


def register_mitigators(registry: DataFrame, found: DataFrame, as_of) -> DataFrame:
    """Add found providers as ``mitigator`` only where the ASN is absent.

    Returns ``(new_registry, added)``-style data through two functions; this
    one returns only the rows to add.
    """
    return (found.select("asn", "name", "country").dropDuplicates(["asn"])
            .join(registry.select("asn"), "asn", "left_anti")
            .select("asn", "name", F.lit("mitigator").alias("type"), "country",
                    F.lit(None).cast("string").alias("city"),
                    F.lit(None).cast("string").alias("state"),
                    _ts(as_of).alias("updated_at")))


def with_mitigators(registry: DataFrame, added: DataFrame) -> DataFrame:
    return registry.select(*REGISTRY_COLUMNS).unionByName(added.select(*REGISTRY_COLUMNS))


def remove_asns(registry: DataFrame, asns: list[int]) -> DataFrame:
    """Delete registry rows by ASN; stored routes keep their tags."""
    return registry.filter(~F.col("asn").isin(*asns))


def resolve_asn_profiles(lookups: DataFrame, registry: DataFrame,
                         default_country: str = "BR") -> DataFrame:
    """Each looked-up ASN from the registry, else its profile, else blanks."""
    from bgpscope.functions.json import resource_asn
    asns = (lookups.select(resource_asn(F.col("resource")).alias("asn"))
            .filter(F.col("asn").isNotNull()).distinct())
    reg = registry.select("asn", *[F.col(c).alias("_r_" + c) for c in
                                   ("name", "type", "country", "city", "state")],
                          F.lit(True).alias("_in_reg"))
    prof = (asn_profiles(lookups).dropDuplicates(["asn"])
            .select("asn", *[F.col(c).alias("_p_" + c) for c in
                             ("name", "country", "city", "state")],
                    F.lit(True).alias("_in_prof")))
    df = asns.join(reg, "asn", "left").join(prof, "asn", "left")
    in_reg = F.coalesce(F.col("_in_reg"), F.lit(False))
    in_prof = F.coalesce(F.col("_in_prof"), F.lit(False))

    def pick(field: str, reg_default: str, none_value: str):
        reg_v = F.coalesce(F.col("_r_" + field), F.lit(reg_default))
        prof_v = F.col("_p_" + field) if field != "type" else F.lit("owner")
        return F.when(in_reg, reg_v).when(in_prof, prof_v).otherwise(F.lit(none_value))

    return df.select(
        "asn", pick("name", "", "").alias("name"), pick("type", "owner", "owner").alias("type"),
        pick("country", "", default_country).alias("country"),
        pick("city", "", "").alias("city"), pick("state", "", "").alias("state"),
        F.when(in_reg, F.lit("registry")).when(in_prof, F.lit("lookup"))
        .otherwise(F.lit("none")).alias("found"))
