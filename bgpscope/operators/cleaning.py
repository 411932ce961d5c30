"""Validation, normalisation and tagging of raw routes.

Everything here is a narrow transformation: no operator shuffles the route
feed.  The only side input is the set of mitigator ASNs, which travels inside
the plan as a constant set.

Reject reasons, first applicable wins:

``bad_shape``   prefix or source missing
``bad_cidr``    prefix is not an IPv4 (nor IPv6) network text
``ipv6``        prefix is a valid IPv6 network (only IPv4 is analysed)
``not_24``      prefix length is not 24 (a bare address is a /32)
``reserved``    the /24 lies in reserved address space
``empty_path``  the normalised AS path has no hop
``bad_path``    a hop does not fit a signed 64-bit integer
``bad_origin``  the resolved origin lies outside 1..4294967295
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bgpscope.functions.paths import (hop_tokens, hop_values, normalized_hops,
                                      normalize_communities as _norm_communities)
from bgpscope.functions.prefixes import (canonical_slash24,
                                         in_reserved_space, is_ipv6_network,
                                         prefix_stages, with_prefix_analysis)
from bgpscope.functions.computed import with_computed
from bgpscope.functions.numeric import pct_half_up
from bgpscope.schemas import ROUTE_COLUMNS

MAX_ASN = 4294967295
REJECT_REASONS = ["bad_shape", "bad_cidr", "ipv6", "not_24", "reserved",
                  "empty_path", "bad_path", "bad_origin"]

def read_raw_routes(feed: DataFrame) -> DataFrame:
    """Typed raw routes with defaults: empty path text, empty community list."""
    return feed.select(
        "id", "source", "collected_at", "prefix", "origin_asn",
        F.coalesce(F.col("as_path"), F.lit("")).alias("as_path"),
        F.coalesce(F.col("communities"), F.array().cast("array<string>")).alias("communities"),
        "raw_data")


def path_stages(path_col: str = "as_path") -> list[dict[str, Column]]:
    """The parsing steps of a raw AS path, one projection per step.

    ``_tokens`` holds the hop texts, ``_hop_values`` the parsed hops and
    ``as_path_list`` the normalised hop list (NULL if a hop overflows).  The
    parsed hops are computed once and only referenced inside the
    de-duplication lambda.
    """
    return [
        {"_tokens": hop_tokens(F.col(path_col))},
        {"_hop_values": hop_values(F.col("_tokens"))},
        {"as_path_list": normalized_hops(F.col("_hop_values"))},
    ]


def _apply_stages(df: DataFrame, *parsers: list[dict[str, Column]]) -> DataFrame:
    """Apply several parsers' steps side by side: step i of each in one projection."""
    for i in range(max(len(p) for p in parsers)):
        step: dict[str, Column] = {}
        for parser in parsers:
            if i < len(parser):
                step.update(parser[i])
        df = df.withColumns(step)
    return df


def with_normalized_path(df: DataFrame, path_col: str = "as_path") -> DataFrame:
    """Add ``_tokens`` (hop texts) and ``as_path_list`` (normalised hops)."""
    return _apply_stages(df, path_stages(path_col)).drop("_hop_values")


def resolved_origin(origin: Column, hops: Column) -> Column:
    """The stated origin unless NULL or 0, else the path's last hop."""
    return F.coalesce(F.nullif(origin, F.lit(0)), F.try_element_at(hops, F.lit(-1)))


def origin_ok(origin: Column) -> Column:
    return F.coalesce(origin.between(F.lit(1), F.lit(MAX_ASN)), F.lit(False))


def _reject_reason(prefix: Column, source: Column, plen: Column, base: Column,
                   tokens: Column, hops: Column, origin: Column) -> Column:
    return (F.when(prefix.isNull() | source.isNull(), F.lit("bad_shape"))
            .when(plen.isNull() & ~is_ipv6_network(prefix), F.lit("bad_cidr"))
            .when(plen.isNull(), F.lit("ipv6"))
            .when(plen != 24, F.lit("not_24"))
            .when(in_reserved_space(base), F.lit("reserved"))
            .when(F.size(tokens) == 0, F.lit("empty_path"))
            .when(hops.isNull(), F.lit("bad_path"))
            .when(~origin_ok(origin), F.lit("bad_origin")))


def analyse_routes(feed: DataFrame) -> DataFrame:
    """Feed rows with every intermediate of validation.

    Adds the parsed prefix parts (``_plen``, ``_poct``, ``_pbase``, ...),
    ``_tokens``, ``as_path_list``, ``resolved_origin`` and ``reject_reason``
    to the input columns.  Each intermediate is its own column, so every
    string is parsed once per row.  The origin and the reason come out of
    ``with_computed``: filters on them (including the not-NULL filters that
    joins on the origin infer) stay above the parsing.
    """
    df = _apply_stages(feed, prefix_stages(), path_stages()).drop("_hop_values")
    origin = resolved_origin(F.col("origin_asn"), F.col("as_path_list"))
    reason = _reject_reason(
        F.col("prefix"), F.col("source"), F.col("_plen"), F.col("_pbase"), F.col("_tokens"),
        F.col("as_path_list"), origin)
    return with_computed(df, resolved_origin=origin, reject_reason=reason)


def validate_routes(feed: DataFrame) -> DataFrame:
    """Every feed row with the first reason it must be rejected, or NULL."""
    return analyse_routes(feed).select("id", "collected_at", "prefix", "reject_reason")


def canonical_prefixes(feed: DataFrame) -> DataFrame:
    """Well-formed IPv4 /24 prefixes with their canonical ``a.b.c.0/24`` form."""
    df = with_prefix_analysis(feed.select("id", "prefix"))
    network = F.when(F.col("_plen") == 24, canonical_slash24(F.col("_poct")))
    return (with_computed(df, network=network).filter(F.col("network").isNotNull())
            .select("id", "prefix", "network"))


def drop_reserved(feed: DataFrame) -> DataFrame:
    """Valid /24 rows marked with whether they fall in reserved space."""
    kept = ["reserved", "empty_path", "bad_path", "bad_origin"]
    df = analyse_routes(feed)
    return (df.filter(F.col("reject_reason").isNull() | F.col("reject_reason").isin(*kept))
            .select("id", canonical_slash24(F.col("_poct")).alias("network"),
                    F.coalesce(F.col("reject_reason") == "reserved", F.lit(False))
                    .alias("is_reserved")))


def normalize_as_paths(feed: DataFrame) -> DataFrame:
    """Each row's normalised hop list, hop count and space-joined text."""
    df = with_normalized_path(feed.select("id", "as_path"))
    return df.select(
        "id", "as_path_list",
        F.coalesce(F.size("as_path_list"), F.lit(0)).cast("int").alias("hops"),
        F.coalesce(F.array_join("as_path_list", " "), F.lit("")).alias("path_text"))


def resolve_origin(feed: DataFrame) -> DataFrame:
    """Each row's resolved origin and whether it is a valid ASN."""
    df = with_normalized_path(feed.select("id", "origin_asn", "as_path"))
    df = df.withColumn("resolved_origin",
                       resolved_origin(F.col("origin_asn"), F.col("as_path_list")))
    return df.select("id", "origin_asn", "resolved_origin",
                     origin_ok(F.col("resolved_origin")).alias("origin_ok"))


def normalize_communities(feed: DataFrame) -> DataFrame:
    """Each row's community list in normalised form."""
    return feed.select("id", _norm_communities(F.col("communities")).alias("communities"))


def asns_by_role(registry: DataFrame, role: str) -> DataFrame:
    """The registered ASNs whose type is exactly ``role``."""
    return registry.filter(F.col("type") == role).select("asn")


def tag_providers(routes: DataFrame, is_provider: Callable[[Column], Column],
                  path_col: str = "as_path_list") -> DataFrame:
    """Add ``mitigator_asn`` (the first hop that is a provider) and ``is_mitigated``."""
    first = F.get(F.filter(F.col(path_col), is_provider), 0)
    return (with_computed(routes, mitigator_asn=first)
            .withColumn("is_mitigated", F.col("mitigator_asn").isNotNull()))


def tag_mitigation(routes: DataFrame, registry: DataFrame,
                   path_col: str = "as_path_list") -> DataFrame:
    """Tag routes by the providers in the registry.

    The provider set is part of the registry, which holds at most one row per
    allocated ASN (about a megabyte in all), so it travels to every task as a
    constant set; routes are tagged where they are, in batch and in streams.
    """
    asns = sorted(r["asn"] for r in asns_by_role(registry, "mitigator").distinct().collect())
    # ``isin`` over a literal list becomes a hash-set lookup built once
    # per task, so each hop costs O(1) whatever the size of the set.
    return tag_providers(routes, lambda hop: hop.isin(*asns), path_col)


def tag_feed(feed: DataFrame, registry: DataFrame) -> DataFrame:
    """Mitigation tag of every feed row, from its normalised path."""
    df = with_normalized_path(feed.select("id", "as_path"))
    df = df.withColumn("as_path_list", F.coalesce(F.col("as_path_list"),
                                                  F.array().cast("array<bigint>")))
    return tag_mitigation(df, registry).select("id", "is_mitigated", "mitigator_asn")


ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def record_json(df: DataFrame, columns: list[str]) -> Column:
    """The whole input record as compact JSON text, NULL fields kept.

    Timestamps print as UTC ISO-8601 with microseconds.
    """
    types = dict(df.dtypes)
    fields = [F.date_format(F.col(c), ISO_MICROS).alias(c) if types[c] == "timestamp"
              else F.col(c) for c in columns]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def accepted_routes(feed: DataFrame, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Accepted feed rows as clean routes without a mitigation tag.

    The prefix becomes its canonical /24, the origin is resolved, and the path
    and communities are normalised.  ``raw_data`` keeps the feed value unless
    NULL or empty, else a JSON text of the whole input row.  Repeated
    deliveries stay separate rows.  ``extra_columns`` are carried through
    unchanged (for instance an ``is_fallback`` flag).
    """
    record_cols = [c for c in feed.columns if not c.startswith("_")]
    record = record_json(feed, record_cols)
    df = analyse_routes(feed).filter(F.col("reject_reason").isNull())
    raw = F.when(F.coalesce(F.col("raw_data"), F.lit("")) != "",
                 F.col("raw_data")).otherwise(record)
    return df.select(
        "id", "source", "collected_at",
        canonical_slash24(F.col("_poct")).alias("prefix"),
        F.col("resolved_origin").alias("origin_asn"),
        F.array_join("as_path_list", " ").alias("as_path"),
        "as_path_list",
        _norm_communities(F.col("communities")).alias("communities"),
        raw.alias("raw_data"),
        *extra_columns)


def clean_routes(feed: DataFrame, registry: DataFrame,
                 extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Accepted feed rows as clean routes, tagged by the providers in the registry."""
    tagged = tag_mitigation(accepted_routes(feed, extra_columns), registry)
    return tagged.select(*ROUTE_COLUMNS, *extra_columns)


def cleaning_stats(feed: DataFrame) -> DataFrame:
    """Row counts per reject reason plus ``accepted``, with share of all rows.

    One pass: a partial aggregate per task, then a tiny final aggregate; the
    total is a window over those few reason rows only.
    """
    reasons = analyse_routes(feed).select(
        F.coalesce(F.col("reject_reason"), F.lit("accepted")).alias("reason"))
    counts = reasons.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(
        "reason", "rows", total.cast("long").alias("total"),
        F.coalesce(pct_half_up(F.col("rows"), total), F.lit(0.0)).alias("pct"))


def rejects_by_collection(feed: DataFrame) -> DataFrame:
    """Per source and collection: rows per outcome (a reject reason or ``accepted``).

    ``total`` is the collection's row count and ``pct`` the outcome's share of
    it.  A collector that starts sending malformed rows shows up as a jump in
    one reason for its newest collections.  Partial aggregation reduces each
    task to one row per (source, collection, outcome) before the shuffle; the
    share is a window over the at most nine outcome rows of one collection.
    """
    outcomes = analyse_routes(feed).select(
        "source", "collected_at",
        F.coalesce(F.col("reject_reason"), F.lit("accepted")).alias("reason"))
    counts = (outcomes.groupBy("source", "collected_at", "reason")
              .agg(F.count(F.lit(1)).alias("rows")))
    total = F.sum("rows").over(Window.partitionBy("source", "collected_at"))
    return counts.select(
        "source", "collected_at", "reason", "rows", total.cast("long").alias("total"),
        F.coalesce(pct_half_up(F.col("rows"), total), F.lit(0.0)).alias("pct"))
