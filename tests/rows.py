"""Small hand-made inputs for the tests."""

from __future__ import annotations

import datetime as dt

from bgpscope.schemas import ASN_REGISTRY, ROUTE_FEED

T0 = dt.datetime(2026, 10, 1, 0, 0, 0)


def ts(hour: int, minute: int = 0, second: int = 0, micro: int = 0) -> dt.datetime:
    return T0 + dt.timedelta(hours=hour, minutes=minute, seconds=second, microseconds=micro)


def feed(spark, rows: list[dict]):
    """Route feed rows; missing fields take usual values."""
    base = {"id": 1, "source": "ripe", "collected_at": ts(0), "received_at": ts(0, 5),
            "prefix": "8.8.8.0/24", "origin_asn": None, "as_path": "64500 15169",
            "communities": None, "raw_data": '{"peer":"x"}'}
    out = []
    for i, r in enumerate(rows):
        row = dict(base, id=i + 1)
        row.update(r)
        out.append(tuple(row[f.name] for f in ROUTE_FEED.fields))
    return spark.createDataFrame(out, ROUTE_FEED)


def registry(spark, mitigators=(13335, 20940), owners=(), extra=()):
    rows = [(a, f"Provider {a}", "mitigator", "US", None, None, T0) for a in mitigators]
    rows += [(a, f"Owner {a}", "owner", "BR", "City", "ST", T0) for a in owners]
    rows += list(extra)
    return spark.createDataFrame(rows, ASN_REGISTRY)
