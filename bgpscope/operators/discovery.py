"""Find likely DDoS-protection providers among the upstreams of monitored networks.

An upstream is a *candidate* when its ASN is on a known list or its profile
text (name and short description, lower-cased) contains a keyword.  Two rule
sets exist: the discovery rules used by the weekly job and by owner
onboarding, and the research rules used to rank candidates.

Edges and lookups are joined on ASN; profile lookups are one row per ASN,
and the rule lists are literals evaluated inside the plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bgpscope.sources.responses import overviews, profiles


@dataclass(frozen=True)
class CandidateRules:
    known_asns: tuple[int, ...]
    keywords: tuple[str, ...]


# Known protection-provider ASNs and keywords of the weekly discovery job.
DISCOVERY_RULES = CandidateRules(
    known_asns=(13335, 14840, 19551, 20940, 262254, 268696,
                174, 3356, 6939, 28329, 52573, 53013, 263138, 265649),
    keywords=("anti-ddos", "antiddos", "cleantransit", "ddos", "mitigation", "protection",
              "scrub", "shield", "blackhole", "clean pipe", "flowspec", "null route", "rtbh"),
)

# Known ASNs and keywords of the research ranking.
RESEARCH_RULES = CandidateRules(
    known_asns=(13335, 14840, 19551, 20940, 262254, 268696),
    keywords=("anti-ddos", "antiddos", "cleantransit", "ddos", "mitigation", "protection",
              "scrub", "shield", "clean", "cogent", "defend", "guard", "nexus"),
)

DEFAULT_COUNTRY = "BR"


def is_known(asn: Column, rules: CandidateRules) -> Column:
    return asn.isin(*rules.known_asns)


def matches_keyword(text: Column, rules: CandidateRules) -> Column:
    cond = F.lit(False)
    for kw in rules.keywords:
        cond = cond | text.contains(kw)
    return cond


def candidate_flag(asn: Column, name: Column, description: Column,
                   rules: CandidateRules) -> Column:
    text = F.lower(F.concat(F.coalesce(name, F.lit("")), F.lit(" "),
                            F.coalesce(description, F.lit(""))))
    return is_known(asn, rules) | matches_keyword(text, rules)


def _upstreams(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("upstream_asn").alias("asn")).distinct()


def _with_profile(asns: DataFrame, lookups: DataFrame) -> DataFrame:
    p = profiles(lookups).select("asn", F.col("name").alias("_p_name"),
                                 F.col("description").alias("_p_desc"),
                                 F.col("country").alias("_p_country"))
    return asns.join(p, "asn", "left")


def flag_candidates(edges: DataFrame, lookups: DataFrame,
                    rules: CandidateRules = DISCOVERY_RULES) -> DataFrame:
    """Each distinct upstream ASN with whether it looks like a protection provider."""
    df = _with_profile(_upstreams(edges), lookups)
    return df.select("asn", candidate_flag(F.col("asn"), F.col("_p_name"), F.col("_p_desc"),
                                           rules).alias("is_candidate"))


def display_name(asn: Column, name: Column, description: Column) -> Column:
    """First non-empty of the short description, the name, and ``AS<n>``."""
    return (F.when(F.coalesce(description, F.lit("")) != "", description)
            .when(F.coalesce(name, F.lit("")) != "", name)
            .otherwise(F.concat(F.lit("AS"), asn.cast("string"))))


def display_country(country: Column, default: str = DEFAULT_COUNTRY) -> Column:
    return F.when(F.coalesce(country, F.lit("")) != "", country).otherwise(F.lit(default))


def _named(df: DataFrame) -> DataFrame:
    return df.select("asn",
                     display_name(F.col("asn"), F.col("_p_name"), F.col("_p_desc")).alias("name"),
                     display_country(F.col("_p_country")).alias("country"))


def candidates_among(asns: DataFrame, lookups: DataFrame,
                     rules: CandidateRules = DISCOVERY_RULES) -> DataFrame:
    """Display name and country of those ``asn`` values that look like protection providers."""
    df = _with_profile(asns, lookups)
    df = df.filter(candidate_flag(F.col("asn"), F.col("_p_name"), F.col("_p_desc"), rules))
    return _named(df)


def name_candidates(edges: DataFrame, lookups: DataFrame,
                    rules: CandidateRules = DISCOVERY_RULES) -> DataFrame:
    """Display name and country of every candidate upstream."""
    return candidates_among(_upstreams(edges), lookups, rules)


def _owner_asns(registry: DataFrame) -> DataFrame:
    return registry.filter(F.col("type") == "owner").select("asn")


def discover_mitigators(edges: DataFrame, lookups: DataFrame, registry: DataFrame,
                        rules: CandidateRules = DISCOVERY_RULES,
                        owners: DataFrame | None = None) -> DataFrame:
    """Distinct candidate upstreams of the searched owners that are not owners themselves.

    ``owners`` defaults to every registered owner.
    """
    owners = _owner_asns(registry) if owners is None else owners.select("asn")
    searched = edges.join(owners.withColumnRenamed("asn", "owner_asn"), "owner_asn", "left_semi")
    return candidates_among(_upstreams(searched).join(owners, "asn", "left_anti"), lookups, rules)


def mitigators_per_owner(edges: DataFrame, lookups: DataFrame,
                         rules: CandidateRules = DISCOVERY_RULES) -> DataFrame:
    """Candidate upstreams edge by edge: no owner exclusion, no de-duplication."""
    cands = name_candidates(edges, lookups, rules)
    return (edges.join(cands, edges["upstream_asn"] == cands["asn"], "inner")
            .select("owner_asn", "asn", "name", "country"))


def enrich_candidates(edges: DataFrame, lookups: DataFrame,
                      rules: CandidateRules = DISCOVERY_RULES) -> DataFrame:
    """Fill empty descriptions of unlisted upstreams from overview lookups.

    Name and description start as the profile's; for an ASN off the known
    list whose description is empty, a non-empty overview holder replaces
    both.  A failed or empty lookup changes nothing.
    """
    df = _with_profile(_upstreams(edges), lookups)
    ov = overviews(lookups).filter(F.col("holder") != "").select("asn", F.col("holder").alias("_holder"))
    df = df.join(ov, "asn", "left")
    name = F.coalesce(F.col("_p_name"), F.lit(""))
    desc = F.coalesce(F.col("_p_desc"), F.lit(""))
    fill = (~is_known(F.col("asn"), rules)) & (desc == "") & F.col("_holder").isNotNull()
    return df.select("asn", F.when(fill, F.col("_holder")).otherwise(name).alias("name"),
                     F.when(fill, F.col("_holder")).otherwise(desc).alias("description"))


def rank_candidates(edges: DataFrame, lookups: DataFrame, registry: DataFrame,
                    rules: CandidateRules = RESEARCH_RULES) -> DataFrame:
    """Candidate upstreams of owners ranked by how many owner edges reach them.

    Edges run from a registered owner to a non-owner; repeated edges count.
    The edge table is reduced to one count per upstream before it meets the
    profiles.
    """
    owners = _owner_asns(registry)
    e = (edges.join(owners.withColumnRenamed("asn", "owner_asn"), "owner_asn", "left_semi")
         .join(owners.withColumnRenamed("asn", "upstream_asn"), "upstream_asn", "left_anti"))
    freq = e.groupBy(F.col("upstream_asn").alias("asn")).agg(F.count(F.lit(1)).alias("freq"))
    df = _with_profile(freq, lookups)
    df = df.filter(candidate_flag(F.col("asn"), F.col("_p_name"), F.col("_p_desc"), rules))
    name = (F.when(F.coalesce(F.col("_p_name"), F.lit("")) != "", F.col("_p_name"))
            .when(F.coalesce(F.col("_p_desc"), F.lit("")) != "", F.col("_p_desc"))
            .otherwise(F.lit("?")))
    return df.select("asn", "freq", display_country(F.col("_p_country")).alias("country"),
                     name.alias("name"), is_known(F.col("asn"), rules).alias("is_known"))
