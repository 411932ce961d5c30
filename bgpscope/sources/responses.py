"""Turn saved API responses and routing-table dumps into tables.

The collectors store every HTTP answer as ``(resource, collected_at,
http_status, body)``.  A response *counts* when its status is 200 and its
body parses as JSON; anything else is treated as absent.  An explicit JSON
``null`` is a missing value.  All parsing happens on the executors with
``try_parse_json``; nothing is fetched or decoded on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bgpscope.functions.json import (array_field, counts, field_type, is_empty_object,
                                     number_field, parse_body, resource_asn, string_field)
from bgpscope.functions.computed import with_computed
from bgpscope.functions.paths import strip_text


def _owners(registry: DataFrame) -> DataFrame:
    return registry.filter(F.col("type") == "owner").select(F.col("asn").alias("_owner"))


def _counted(responses: DataFrame) -> DataFrame:
    """Counted responses with their parsed body as column ``_v``.

    The status test reaches the scan; the body is parsed once, behind
    ``with_computed``, and the test on the parsed value stays above it.
    """
    df = with_computed(responses.filter(F.col("http_status") == 200),
                       _v=parse_body(F.col("body")))
    return df.filter(counts(F.col("http_status"), F.col("_v")))


# Prefix lists --------------------------------------------------------------

def announced_prefixes(prefix_lists: DataFrame, registry: DataFrame) -> DataFrame:
    """Prefixes each monitored owner announces, one row per list element.

    Keeps non-empty string prefixes that contain ``/24`` anywhere; no trimming
    and no de-duplication.  Owners are matched with a semi-join.
    """
    df = _counted(prefix_lists).select(
        resource_asn(F.col("resource")).alias("origin_asn"), "collected_at",
        F.explode(array_field(F.col("_v"), "$.data.prefixes")).alias("_e"))
    df = df.select("origin_asn", "collected_at",
                   string_field(F.col("_e"), "$.prefix").alias("prefix"))
    df = df.filter((F.col("prefix") != "") & F.col("prefix").contains("/24"))
    df = df.join(_owners(registry), F.col("origin_asn") == F.col("_owner"), "left_semi")
    return df.select("origin_asn", "prefix", "collected_at")


# Routing-table dumps ------------------------------------------------------

def classify_dump_lines(table_dump: DataFrame, registry: DataFrame) -> DataFrame:
    """Every dump line with its outcome and, for kept lines, ASN and prefix.

    Outcomes, first that applies: ``blank``, ``malformed`` (not a JSON
    object), ``no_asn`` (ASN missing or not a number), ``not_owner``,
    ``not_24`` (CIDR not a string ending with ``/24``), ``kept``.  The owner
    test is a left join against the owner set, so each dump is scanned once
    for all owners.
    """
    # Each line is parsed once; filters on the outcome (which test the parsed
    # fields) stay above the parse instead of repeating it in the scan.
    df = with_computed(table_dump.select("collected_at", "line_no", "line"),
                       _v=parse_body(F.col("line")))
    df = with_computed(df, _asn=number_field(F.col("_v"), "$.ASN"),
                       _cidr=string_field(F.col("_v"), "$.CIDR"))
    owners = _owners(registry).select(F.col("_owner").cast("decimal(38,10)").alias("_owner"))
    df = df.join(owners, F.col("_asn") == F.col("_owner"), "left")
    is_object = F.coalesce(F.schema_of_variant(F.col("_v")).startswith("OBJECT"), F.lit(False))
    outcome = (F.when(strip_text(F.col("line")) == "", F.lit("blank"))
               .when(~is_object, F.lit("malformed"))
               .when(F.col("_asn").isNull(), F.lit("no_asn"))
               .when(F.col("_owner").isNull(), F.lit("not_owner"))
               .when(~F.coalesce(F.col("_cidr").endswith("/24"), F.lit(False)), F.lit("not_24"))
               .otherwise(F.lit("kept")))
    return df.select("collected_at", "line_no", outcome.alias("outcome"),
                     F.col("_asn").cast("long").alias("origin_asn"),
                     F.col("_cidr").alias("prefix"))


def routing_table_prefixes(table_dump: DataFrame, registry: DataFrame) -> DataFrame:
    """Owners' /24 prefixes from the dumps, as written; repeats kept."""
    lines = classify_dump_lines(table_dump, registry)
    return lines.filter(F.col("outcome") == "kept").select("origin_asn", "prefix", "collected_at")


def dump_line_outcomes(table_dump: DataFrame, registry: DataFrame) -> DataFrame:
    return (classify_dump_lines(table_dump, registry)
            .groupBy("collected_at", "outcome").agg(F.count(F.lit(1)).alias("lines")))


# Routing status -> raw routes ----------------------------------------------

def _announcer_text(elem: Column, origin_text: Column) -> Column:
    """The announcing ASN as text; a missing, NULL or zero ASN means the origin."""
    t = field_type(elem, "$.asn")
    num = F.try_variant_get(elem, "$.asn", "decimal(38,0)")
    as_number = F.when((t.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | t.startswith("DECIMAL"))
                       & (num != 0), num.cast("string"))
    as_text = F.when((t == "STRING") & (F.try_variant_get(elem, "$.asn", "string") != ""),
                     F.try_variant_get(elem, "$.asn", "string"))
    return F.coalesce(as_number, as_text, origin_text)


def _announcers(parsed: Column) -> Column:
    """The announcer list of a parsed status response (empty when absent)."""
    return F.coalesce(array_field(parsed, "$.data.announcing_asns"),
                      F.array().cast("array<variant>"))


def _status_routes(matched: DataFrame, source: str) -> DataFrame:
    """Explode matched status responses into raw routes (one per announcer).

    ``matched`` has ``prefix``, ``origin_asn``, ``collected_at`` and the
    parsed body ``_v``.  An absent or empty announcer list gives one
    origin-only route.
    """
    anns = _announcers(F.col("_v"))
    df = matched.select("prefix", "origin_asn", "collected_at", "_v", "body",
                        F.posexplode_outer(anns).alias("_pos", "_e"))
    origin_text = F.col("origin_asn").cast("string")
    ann = F.when(F.col("_e").isNotNull(), _announcer_text(F.col("_e"), origin_text))
    # The payload is kept verbatim: the response body (valid JSON, as it
    # parsed) wrapped with the announcer it produced.
    ann_json = F.to_json(F.struct(ann.alias("a")))
    raw = F.when(F.col("_e").isNull(),
                 F.concat(F.lit('{"response":'), F.col("body"), F.lit("}"))
                 ).otherwise(F.concat(F.lit('{"announcing_asn":'),
                                      F.regexp_extract(ann_json, r'^\{"a":(.*)\}\z', 1),
                                      F.lit(',"response":'),
                                      F.col("body"), F.lit("}")))
    path = F.when(F.col("_e").isNull() | (ann == origin_text), origin_text).otherwise(
        F.concat(ann, F.lit(" "), origin_text))
    return df.select(
        "prefix", "origin_asn", path.alias("as_path"), F.lit(source).alias("source"),
        "collected_at", F.array().cast("array<string>").alias("communities"),
        raw.alias("raw_data"), F.coalesce(F.col("_pos"), F.lit(0)).alias("_pos"),
        F.col("_v").isNotNull().alias("_matched"))


def _status_table(prefix_status: DataFrame) -> DataFrame:
    """Counted, non-empty status responses keyed by prefix and collection."""
    st = _counted(prefix_status).filter(~is_empty_object(F.col("_v")))
    return st.select(F.col("resource").alias("_resource"),
                     F.col("collected_at").alias("_collected_at"), "_v", "body")


def _match_status(prefixes: DataFrame, prefix_status: DataFrame, how: str) -> DataFrame:
    st = _status_table(prefix_status)
    cond = ((F.col("prefix") == F.col("_resource"))
            & (F.col("collected_at") == F.col("_collected_at")))
    return prefixes.join(st, cond, how).drop("_resource", "_collected_at")


def routes_from_status(announced: DataFrame, prefix_status: DataFrame) -> DataFrame:
    """Raw ``ripe`` routes: announced prefixes matched to their status lookups.

    A prefix without a counted, non-empty status response gives no route.
    """
    matched = _match_status(announced, prefix_status, "inner")
    return _status_routes(matched, "ripe").drop("_pos", "_matched")


# Why an origin-only fallback route has no payload.
FALLBACK_RAW_DATA = '{"fallback":"no usable routing status, so the path is the origin alone"}'


def routes_with_fallback(dump_prefixes: DataFrame, prefix_status: DataFrame) -> DataFrame:
    """Raw ``bgpview`` routes from dump prefixes, origin-only when unmatched.

    Matched prefixes give routes as :func:`routes_from_status` does
    (``is_fallback`` false); an unmatched prefix gives one route whose path is
    the origin alone (``is_fallback`` true).

    One left join feeds both kinds, so the dump is read and parsed once: an
    unmatched prefix meets an empty announcer list, which already yields a
    single origin-only route, and only its payload and flag differ.
    """
    joined = _match_status(dump_prefixes, prefix_status, "left")
    routes = _status_routes(joined, "bgpview")
    unmatched = ~F.col("_matched")
    return routes.select(
        "prefix", "origin_asn", "as_path", "source", "collected_at", "communities",
        F.when(unmatched, F.lit(FALLBACK_RAW_DATA)).otherwise(F.col("raw_data")).alias("raw_data"),
        unmatched.alias("is_fallback"))


# Neighbour lists ------------------------------------------------------------

def upstream_edges(neighbour_lists: DataFrame) -> DataFrame:
    """Owner-to-upstream edges: ``left`` neighbours with a non-zero ASN; repeats kept."""
    df = _counted(neighbour_lists).select(
        resource_asn(F.col("resource")).alias("owner_asn"), "collected_at",
        F.explode(array_field(F.col("_v"), "$.data.neighbours")).alias("_e"))
    df = df.select("owner_asn", "collected_at",
                   string_field(F.col("_e"), "$.type").alias("_type"),
                   number_field(F.col("_e"), "$.asn", "decimal(38,0)").alias("_asn"))
    df = df.filter((F.col("_type") == "left") & F.col("_asn").isNotNull() & (F.col("_asn") != 0))
    return df.select("owner_asn", F.col("_asn").try_cast("long").alias("upstream_asn"),
                     "collected_at")


# ASN lookups ------------------------------------------------------------------

def lookup_rows(asn_lookups: DataFrame, endpoint: str) -> DataFrame:
    """Counted lookups of one endpoint, one per resource (copies dropped)."""
    answered = (F.col("endpoint") == endpoint) & (F.col("http_status") == 200)
    df = asn_lookups.filter(answered).dropDuplicates(["endpoint", "resource"])
    return _counted(df).withColumn("asn", resource_asn(F.col("resource")))


def parse_address(lines: Column, country: Column) -> tuple[Column, Column]:
    """City and state from postal address lines.

    Lines are stripped; blanks and lines equal to the country code (ignoring
    case) are dropped.  A last line of one to three letters of any script is
    the state, upper-cased; the last line left after it is the city.
    """
    cc = F.upper(F.coalesce(country, F.lit("")))
    cleaned = F.filter(F.transform(F.coalesce(lines, F.array().cast("array<string>")), strip_text),
                       lambda x: (x != "") & (F.upper(x) != cc))
    last = F.try_element_at(cleaned, F.lit(-1))
    has_state = F.coalesce(last.rlike(r"^\p{L}{1,3}\z"), F.lit(False))
    state = F.when(has_state, F.upper(last)).otherwise(F.lit(""))
    city = F.when(has_state, F.try_element_at(cleaned, F.lit(-2))).otherwise(last)
    return F.coalesce(city, F.lit("")), state


def _profile_fields(v: Column) -> dict[str, Column]:
    lines = F.try_variant_get(v, "$.data.owner_address", "array<string>")
    country = F.coalesce(F.try_variant_get(v, "$.data.country_code", "string"), F.lit(""))
    city, state = parse_address(lines, country)
    name = F.coalesce(F.try_variant_get(v, "$.data.name", "string"), F.lit(""))
    desc = F.coalesce(F.try_variant_get(v, "$.data.description_short", "string"), F.lit(""))
    return {"name": name, "description": desc, "country": country, "city": city,
            "state": state}


def profiles(asn_lookups: DataFrame) -> DataFrame:
    """Counted profile lookups with their raw fields (missing as empty)."""
    df = lookup_rows(asn_lookups, "profile")
    f = _profile_fields(F.col("_v"))
    return df.select("asn", *[c.alias(k) for k, c in f.items()])


def parse_addresses(asn_lookups: DataFrame) -> DataFrame:
    return profiles(asn_lookups).select("asn", "city", "state")


def asn_profiles(asn_lookups: DataFrame) -> DataFrame:
    """Name, country, city and state per profile lookup; no field is NULL."""
    p = profiles(asn_lookups)
    name = F.when(F.col("description") != "", F.col("description")).when(
        F.col("name") != "", F.col("name")).otherwise(F.lit(""))
    return p.select("asn", name.alias("name"), "country", "city", "state")


def overviews(asn_lookups: DataFrame) -> DataFrame:
    """Counted overview lookups with their holder name (missing as empty)."""
    df = lookup_rows(asn_lookups, "overview")
    holder = F.coalesce(F.try_variant_get(F.col("_v"), "$.data.holder", "string"), F.lit(""))
    return df.select("asn", holder.alias("holder"))


# Health ----------------------------------------------------------------------

def response_health(kinds: dict[str, DataFrame]) -> DataFrame:
    """Responses per kind, status and whether the body parses.

    ``kinds`` maps a kind label to a response table; a table with an
    ``endpoint`` column is split into ``<label>:<endpoint>`` kinds.
    """
    parts = []
    for label, df in kinds.items():
        kind = (F.concat(F.lit(label + ":"), F.col("endpoint")) if "endpoint" in df.columns
                else F.lit(label))
        parts.append(df.select(kind.alias("kind"), "http_status", "body"))
    allr = parts[0]
    for p in parts[1:]:
        allr = allr.unionByName(p)
    v = parse_body(F.col("body"))
    return (allr.select("kind", "http_status", v.isNotNull().alias("parses"),
                        is_empty_object(v).alias("_empty"))
            .groupBy("kind", "http_status", "parses")
            .agg(F.count(F.lit(1)).alias("responses"), F.count_if("_empty").alias("empty")))


def collection_coverage(announced: DataFrame, prefix_status: DataFrame) -> DataFrame:
    """Per collection: prefixes listed, with a usable status answer, routes built.

    One aggregate over the left join.  An answered prefix builds one route per
    announcer, or one origin-only route when its list is empty, so the route
    count is summed from the list sizes without exploding the responses.
    """
    matched = _match_status(announced, prefix_status, "left")
    answered = F.col("_v").isNotNull()
    routes = F.when(answered, F.greatest(F.size(_announcers(F.col("_v"))), F.lit(1)))
    return matched.groupBy("collected_at").agg(
        F.count(F.lit(1)).alias("listed"), F.count_if(answered).alias("answered"),
        F.coalesce(F.sum(routes), F.lit(0)).cast("long").alias("routes"))
