"""Prefix validation agrees with the standard library's ipaddress module."""

import ipaddress

from hypothesis import given, settings
from hypothesis import strategies as st

from bgpscope.operators import cleaning
from bgpscope.functions.prefixes import RESERVED_NETWORKS
from rows import feed

_RESERVED = [ipaddress.ip_network(n) for n in RESERVED_NETWORKS]


def expected(prefix: str):
    try:
        net = ipaddress.ip_network(prefix, strict=False)
    except ValueError:
        return "bad_cidr"
    if net.version == 6:
        return "ipv6"
    if net.prefixlen != 24:
        return "not_24"
    if any(net.subnet_of(r) for r in _RESERVED):
        return "reserved"
    return None


octet = st.one_of(st.integers(0, 255).map(str), st.sampled_from(["256", "01", "", "a", " 1"]))
mask = st.one_of(st.integers(0, 40).map(str), st.sampled_from(
    ["024", "0024", "255.255.255.0", "0.0.0.255", "255.255.0.0", "255.0.255.0", "", "x"]))
ipv4_text = st.builds(lambda a, b, c, d, m: f"{a}.{b}.{c}.{d}" + ("" if m is None else f"/{m}"),
                      octet, octet, octet, octet, st.one_of(st.none(), mask))
ipv6_text = st.sampled_from(["2001:db8::/32", "::/0", "::1", "fe80::1%eth0/64", "1:2:3:4:5:6:7:8",
                             "1:2:3:4:5:6:7::", "1::2::3", "::ffff:1.2.3.4/128", "2a00::/24",
                             "12345::/24", "1:2:3:4:5:6:7:8:9", "::/129", "2001:db8::/048"])


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(ipv4_text, ipv6_text), min_size=1, max_size=40))
def test_reasons_match_ipaddress(spark, prefixes):
    df = feed(spark, [{"prefix": p} for p in prefixes])
    got = {r["id"]: r["reject_reason"] for r in cleaning.validate_routes(df).collect()}
    for i, p in enumerate(prefixes, start=1):
        assert got[i] == expected(p), p
