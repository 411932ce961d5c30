"""Networks that take over every route to a prefix, and prefixes that vanish from the routing data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bgpscope.functions.numeric import whole_seconds
from bgpscope.operators.reports import run_status
from bgpscope.schemas import EVENT_KEY


def path_takeovers(routes: DataFrame, registry: DataFrame) -> DataFrame:
    """Networks that at times carry every route to a prefix, registered or not.

    A snapshot's carriers are the networks on all its paths, its origin left
    out.  Comparing neighbouring snapshots of a key gives the moments when a
    network takes over and when it leaves.  Networks that were there from the
    key's first snapshot on have no such beginning, so they don't count until
    they leave and come back.
    """
    # Repeated routes don't matter, so one collection keeps each path once.
    paths = routes.groupBy(*EVENT_KEY, F.col("collected_at").alias("at")).agg(F.collect_set("as_path_list").alias("paths"))
    common = F.aggregate("paths", F.get("paths", F.lit(0)), F.array_intersect)
    carriers = paths.select(*EVENT_KEY, "at", F.array_except(common, F.array("origin_asn")).alias("carriers"))
    by_time = Window.partitionBy(*EVENT_KEY).orderBy("at")
    before = carriers.withColumn("before", F.coalesce(F.lag("carriers").over(by_time), "carriers"))

    def moves(now: str, then: str, begins: bool):
        return F.transform(F.array_except(now, then), lambda asn: F.struct(asn.alias("asn"), F.lit(begins).alias("begins")))

    changes = before.select(*EVENT_KEY, "at", F.inline(F.concat(moves("carriers", "before", True), moves("before", "carriers", False))))
    # A network leaves before it can take over again, so its next change is the end.
    ended = F.lead("at").over(Window.partitionBy(*EVENT_KEY, "asn").orderBy("at"))
    takeovers = changes.withColumn("ended", ended).filter("begins")
    found = takeovers.groupBy("asn").agg(
        F.count(F.lit(1)).alias("takeovers"), F.count_if(F.col("ended").isNull()).alias("open_takeovers"),
        F.count_distinct("prefix").alias("prefixes"), F.count_distinct("origin_asn").alias("origins"),
        F.coalesce(F.sum(whole_seconds(F.col("ended"), F.col("at"))), F.lit(0)).alias("seconds"))
    return found.join(registry.select("asn", "type"), "asn", "left").select(
        "asn", "type", "takeovers", "open_takeovers", "prefixes", "origins", "seconds")


def prefix_outages(snapshots: DataFrame, log: DataFrame, registry: DataFrame) -> DataFrame:
    """Stretches of a source's collections in which an owner's prefix was missing.

    The source's successful collections with routes are numbered.  A jump
    between the numbers of neighbouring snapshots of a prefix is an outage, and
    so is a last snapshot before the source's last collection.  ``snapshots``
    are read twice, so pass stored ones.
    """
    done = log.filter(run_status(F.col("finished_at"), F.col("error_msg")) == "done")
    seen = snapshots.select("source", F.col("collection_ts").alias("collected_at")).distinct()
    runs = seen.join(done, ["source", "collected_at"], "left_semi")
    # One row per collection run and source.
    in_order = Window.partitionBy("source").orderBy("collected_at")
    numbered = runs.select("source", F.col("collected_at").alias("collection_ts"), F.row_number().over(in_order).alias("n"),
                           F.lead("collected_at").over(in_order).alias("missing_from"),
                           F.count(F.lit(1)).over(Window.partitionBy("source")).alias("runs"))
    owners = registry.filter(F.col("type") == "owner").select(F.col("asn").alias("origin_asn"))
    by_time = Window.partitionBy(*EVENT_KEY).orderBy("n")
    present = (snapshots.join(owners, "origin_asn", "left_semi").join(numbered, ["source", "collection_ts"])
               .withColumns({"returned_at": F.lead("collection_ts").over(by_time),
                             "missed": F.coalesce(F.lead("n").over(by_time), F.col("runs") + 1) - F.col("n") - 1}))
    return present.filter("missed > 0").select(
        *EVENT_KEY, "missing_from", F.col("collection_ts").alias("last_seen"), "returned_at",
        F.col("missed").cast("long").alias("missed"), F.col("is_fully_mitigated").alias("was_fully_mitigated"))
