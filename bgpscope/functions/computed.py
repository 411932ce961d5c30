"""Derived columns that filters must not be pushed beneath."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add derived columns that later filters must not be pushed beneath.

    Catalyst pushes a filter below the projection that defines the columns
    it tests, inlining their expressions.  For an expensive expression (a
    parsed prefix or path, a parsed JSON body) the filter then evaluates it
    a second time, in the scan.  Columns produced by a one-row generator are
    not inlined: filters on them stay above it, while filters on the input's
    own columns still reach the Parquet scan.  The generator is not pruned
    when its columns go unused, so only columns that are always needed
    belong here.
    """
    fields = [col.alias(name) for name, col in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))
