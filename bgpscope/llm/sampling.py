"""Bounded samples of labelled rows for models that learn on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def about(rows: DataFrame, number: int) -> DataFrame:
    """Some ``number`` of the rows, chosen by a hash of ``doc_id`` alone; all if there are fewer.

    Only the chosen rows leave their tasks, however many rows there are.
    """
    share = min(1.0, number / max(rows.count(), 1))
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
