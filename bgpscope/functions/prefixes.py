"""Column expressions that parse and classify IP prefixes.

A prefix is accepted when it reads as an IPv4 network: four decimal octets
0-255 without leading zeros or blanks, optionally followed by ``/`` and a
prefix length (decimal, leading zeros allowed), a netmask or a host mask.
Host bits may be set; a bare address is a ``/32``.  Everything is built
from native string and bit expressions so that it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One IPv4 octet: 0-255 written without leading zeros.
OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
IPV4 = rf"{OCTET}\.{OCTET}\.{OCTET}\.{OCTET}"
IPV4_ADDRESS_RE = rf"^{IPV4}\z"
PREFIX_LENGTH_RE = r"^[0-9]+\z"
SHORT_LENGTH_RE = r"^0*([0-9]{1,2})\z"

# Reserved IPv4 space that a route may not announce: unspecified, private,
# loopback, link-local, IETF protocol assignments, documentation, benchmarking
# and the former class E.  Shared space 100.64.0.0/10 and multicast are allowed.
RESERVED_NETWORKS = [
    "0.0.0.0/8",
    "10.0.0.0/8",
    "127.0.0.0/8",
    "169.254.0.0/16",
    "172.16.0.0/12",
    "192.0.0.0/24",
    "192.0.2.0/24",
    "192.168.0.0/16",
    "198.18.0.0/15",
    "198.51.100.0/24",
    "203.0.113.0/24",
    "240.0.0.0/4",
]


def _ipv4_int(text: str) -> int:
    a, b, c, d = (int(x) for x in text.split("."))
    return (a << 24) | (b << 16) | (c << 8) | d


def reserved_ranges() -> list[tuple[int, int]]:
    """The reserved networks as inclusive ``(first, last)`` address ranges."""
    out = []
    for net in RESERVED_NETWORKS:
        addr, length = net.split("/")
        first = _ipv4_int(addr)
        out.append((first, first + (1 << (32 - int(length))) - 1))
    return out


def _ipv6_pattern() -> str:
    """Regular expression for the textual IPv6 address forms.

    Covers the full eight-group form, every ``::`` compression that leaves at
    least one group out, and a trailing dotted IPv4 part counting as two
    groups.  An optional ``%zone`` suffix is allowed.
    """
    h = "[0-9A-Fa-f]{1,4}"
    alts = [":".join([h] * 8), ":".join([h] * 6) + ":" + IPV4]
    for groups, tail in ((8, ""), (6, IPV4)):
        for left in range(groups):
            for right in range(groups - left):
                if left + right > groups - 1:
                    continue
                left_part = ":".join([h] * left)
                right_items = [h] * right + ([tail] if tail else [])
                right_part = ":".join(right_items)
                alts.append(f"{left_part}::{right_part}")
    return "(?:" + "|".join(f"(?:{a})" for a in alts) + ")(?:%[^%/]+)?"


IPV6_ADDRESS = _ipv6_pattern()
IPV6_NETWORK_RE = rf"^{IPV6_ADDRESS}(?:/[0-9]+)?\z"
IPV6_LENGTH_RE = r"^0*(?:[0-9]{1,2}|1[01][0-9]|12[0-8])\z"


def prefix_stages(prefix_col: str = "prefix") -> list[dict[str, Column]]:
    """The parsing steps of an IPv4 network text, one projection per step.

    Each step only reads columns made by earlier steps, so the text is split
    once and every later expression reads the stored parts.  Callers apply
    the steps in order (and may merge independent steps of other parsers into
    the same projections).  The columns made:

    ``_pparts``/``_paddr``/``_pmask``  the text split at ``/``
    ``_poct``       the four address octets (NULL unless a dotted IPv4 address)
    ``_pmoct``      the four octets of a dotted mask
    ``_pmask_int``  that mask as a 32-bit integer
    ``_plen``       prefix length of a well-formed network text, else NULL
    ``_pbase``      first address of the /24 as an integer (only for /24)
    """
    parts, addr, mask = F.col("_pparts"), F.col("_paddr"), F.col("_pmask")
    o, mo = F.col("_poct"), F.col("_pmoct")
    digits_len = F.regexp_extract(mask, SHORT_LENGTH_RE, 1).try_cast("int")
    length = (
        F.when(F.size(parts) == 1, F.lit(32))
        .when(F.size(parts) > 2, F.lit(None))
        .when(mask.rlike(PREFIX_LENGTH_RE), F.when(digits_len <= 32, digits_len))
        .when(F.col("_pmask_int").isNotNull(), _mask_length(F.col("_pmask_int"))))
    return [
        {"_pparts": F.split(F.col(prefix_col), "/")},
        {"_paddr": F.get(parts, 0), "_pmask": F.get(parts, 1)},
        {"_poct": F.when(addr.rlike(IPV4_ADDRESS_RE), _octets(addr)),
         "_pmoct": F.when(mask.rlike(IPV4_ADDRESS_RE), _octets(mask))},
        {"_pmask_int": F.get(mo, 0) * 16777216 + F.get(mo, 1) * 65536
                       + F.get(mo, 2) * 256 + F.get(mo, 3)},
        {"_plen": F.when(o.isNotNull(), length).cast("int")},
        {"_pbase": F.when(F.col("_plen") == 24,
                          F.get(o, 0) * 16777216 + F.get(o, 1) * 65536 + F.get(o, 2) * 256)},
    ]


def _octets(dotted: Column) -> Column:
    """The octets of a text already known to be a dotted IPv4 address, as longs."""
    return F.split(dotted, r"\.").try_cast("array<bigint>")


def with_prefix_analysis(df: DataFrame, prefix_col: str = "prefix") -> DataFrame:
    """Add the parsed parts of an IPv4 network text as columns (see ``prefix_stages``)."""
    for stage in prefix_stages(prefix_col):
        df = df.withColumns(stage)
    return df


def canonical_slash24(octets: Column) -> Column:
    """``a.b.c.0/24`` from the parsed octets of a well-formed /24 (host bits cleared)."""
    return F.concat_ws(".", F.get(octets, 0).cast("string"), F.get(octets, 1).cast("string"),
                       F.get(octets, 2).cast("string"), F.lit("0/24"))


def _mask_length(m: Column) -> Column:
    """Prefix length of a netmask, else of a host mask, else NULL."""
    ones = F.lit(0xFFFFFFFF)
    inv = m.bitwiseXOR(ones)
    is_netmask = inv.bitwiseAND(inv + 1) == 0
    is_hostmask = m.bitwiseAND(m + 1) == 0
    return (F.when(is_netmask, 32 - F.bit_count(inv))
            .when(is_hostmask, 32 - F.bit_count(m))).cast("int")


def is_ipv6_network(prefix: Column) -> Column:
    """True when the text is a valid IPv6 network (length 0-128 if given)."""
    length = F.split_part(prefix, F.lit("/"), F.lit(2))
    ok_len = ~prefix.contains("/") | length.rlike(IPV6_LENGTH_RE)
    return F.coalesce(prefix.rlike(IPV6_NETWORK_RE) & ok_len, F.lit(False))


def in_reserved_space(base: Column) -> Column:
    """True when a /24 starting at ``base`` lies inside a reserved network."""
    cond = F.lit(False)
    for first, last in reserved_ranges():
        cond = cond | base.between(F.lit(first), F.lit(last))
    return cond
