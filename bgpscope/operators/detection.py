"""Per-collection mitigation snapshots and the attack events inferred from them.

A *snapshot* summarises one collection (an exact ``collected_at`` value) for
one source, prefix and origin: how many paths were seen and how many passed
through a mitigator.  An *attack event* is a maximal run of consecutive
snapshots of one key in which every path was mitigated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bgpscope.functions.numeric import ratio_half_up, whole_seconds
from bgpscope.schemas import EVENT_COLUMNS, EVENT_KEY, SNAPSHOT_KEY


def mitigation_snapshots(routes: DataFrame) -> DataFrame:
    """One row per source, collection, prefix and origin.

    ``mitigation_ratio`` is rounded half up to 4 decimals; the full-mitigation
    flag comes from ``bool_and`` over the rows, never from the rounded ratio.
    The smallest mitigator ASN of the group is kept.  This is a single
    hash aggregate with map-side partial aggregation, so a hot key costs one
    partial row per task before the shuffle.
    """
    agg = (routes
           .groupBy("source", F.col("collected_at").alias("collection_ts"), "prefix",
                    "origin_asn")
           .agg(F.count(F.lit(1)).alias("total_paths"),
                F.count_if(F.col("is_mitigated")).alias("mitigated_paths"),
                F.bool_and(F.col("is_mitigated")).alias("is_fully_mitigated"),
                F.min("mitigator_asn").alias("mitigator_asn")))
    ratio = ratio_half_up(F.col("mitigated_paths"), F.col("total_paths"), 4)
    return agg.select(
        *SNAPSHOT_KEY, "total_paths", "mitigated_paths",
        ratio.cast("decimal(6,4)").alias("mitigation_ratio"),
        "is_fully_mitigated", "mitigator_asn")


def attack_events(snapshots: DataFrame) -> DataFrame:
    """Maximal runs of fully mitigated snapshots per source, prefix and origin.

    Over each key in time order, keep the snapshots whose flag differs from
    the previous one (the first counts as following a ``False``).  What is
    left alternates opening (true) and closing (false) snapshots, so an
    event ends at the next kept row, or is still open when there is none.
    The mitigator is the opening snapshot's.  Both windows share one
    partitioning and ordering: one exchange and one sort in total.
    """
    w = Window.partitionBy(*EVENT_KEY).orderBy("collection_ts")
    flips = (snapshots
             .select(*EVENT_KEY, "collection_ts", "is_fully_mitigated", "mitigator_asn")
             .withColumn("_prev", F.lag("is_fully_mitigated", 1, False).over(w))
             .filter(F.col("is_fully_mitigated") != F.col("_prev")))
    events = (flips
              .withColumn("ended_at", F.lead("collection_ts").over(w))
              .filter(F.col("is_fully_mitigated")))
    duration = whole_seconds(F.col("ended_at"), F.col("collection_ts"))
    return events.select(
        *EVENT_KEY, "mitigator_asn",
        F.col("collection_ts").alias("started_at"), "ended_at",
        duration.cast("long").alias("duration_seconds"))


def events_from_routes(routes: DataFrame) -> DataFrame:
    return attack_events(mitigation_snapshots(routes)).select(*EVENT_COLUMNS)


# One more collection ------------------------------------------------------------------

def events_before(events: DataFrame, at: Column) -> DataFrame:
    """Events of one source as they stood before the collection at ``at`` was known."""
    ended = F.col("ended_at") < at
    return (events.filter(F.col("started_at") < at)
            .withColumns({"duration_seconds": F.when(ended, F.col("duration_seconds")),
                          "ended_at": F.when(ended, F.col("ended_at"))}))


def event_changes(before: DataFrame, snapshots: DataFrame) -> DataFrame:
    """What the snapshots of one more collection do to the events before it.

    Adds ``change`` (``opened``, ``closed``, ``ongoing`` or ``none``) and
    ``started_at`` of the event concerned.  A key is under attack exactly when
    it has an event without an end, so no earlier snapshot is read.
    """
    under_attack = before.filter(F.col("ended_at").isNull()).select(*EVENT_KEY, F.col("started_at").alias("_since"))
    full, since = F.col("is_fully_mitigated"), F.col("_since")
    change = (F.when(full & since.isNull(), "opened").when(full, "ongoing")
              .when(since.isNotNull(), "closed").otherwise("none"))
    return (snapshots.join(under_attack, EVENT_KEY, "left")
            .withColumns({"change": change, "started_at": F.coalesce(since, F.when(full, F.col("collection_ts")))})
            .drop("_since"))


def events_after(before: DataFrame, changes: DataFrame) -> DataFrame:
    """Events of one source once the changes of a collection are applied."""
    closed = changes.filter(F.col("change") == "closed").select(*EVENT_KEY, "started_at", F.col("collection_ts").alias("_end"))
    duration = F.coalesce("duration_seconds", whole_seconds(F.col("_end"), F.col("started_at")))
    kept = (before.join(closed, [*EVENT_KEY, "started_at"], "left")
            .withColumns({"duration_seconds": duration, "ended_at": F.coalesce("ended_at", "_end")}))
    opened = changes.filter(F.col("change") == "opened").select(
        *EVENT_KEY, "mitigator_asn", "started_at", F.lit(None).cast("timestamp").alias("ended_at"),
        F.lit(None).cast("long").alias("duration_seconds"))
    return kept.select(*EVENT_COLUMNS).unionByName(opened)
