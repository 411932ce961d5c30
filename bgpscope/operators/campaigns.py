"""What lies behind attack events: campaigns against a network, and the evidence of each event."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bgpscope.functions.numeric import whole_seconds
from bgpscope.schemas import EVENT_KEY


def _running(changes: DataFrame, key: list[str]) -> DataFrame:
    """Sum the changes of each moment and add how many are active ``before`` and ``after`` it.

    The sums leave one row per key and moment, and moments are collection
    times, so no window grows with the number of events.
    """
    moments = changes.groupBy(*key, "at").agg(F.sum("change").alias("change"))
    after = F.sum("change").over(Window.partitionBy(*key).orderBy("at"))
    return moments.withColumn("after", after).withColumn("before", F.col("after") - F.col("change"))


def attack_campaigns(events: DataFrame) -> DataFrame:
    """Merge a network's overlapping or touching attack events into campaigns.

    A sweep over the moments when events start and end counts the active
    sources of each prefix, then the active prefixes of each network.  A
    campaign lasts as long as that number stays above zero; its peak is
    ``peak_prefixes``.  Since the changes of one moment are summed first,
    events that touch keep a campaign going but never coincide.  Events find
    their campaign by the moment they start.

    ``events`` is read twice, so pass stored ones.
    """
    ends = F.array(F.struct(F.col("started_at").alias("at"), F.lit(1).alias("change")),
                   F.struct(F.col("ended_at").alias("at"), F.lit(-1).alias("change")))
    changes = events.select("origin_asn", "prefix", F.inline(ends)).filter(F.col("at").isNotNull())
    prefixes = _running(changes, ["origin_asn", "prefix"])
    # A prefix counts once, however many sources saw the attack.
    attacked = (F.col("after") > 0).cast("int") - (F.col("before") > 0).cast("int")
    network = _running(prefixes.select("origin_asn", "at", attacked.alias("change")), ["origin_asn"])
    begins = F.when((F.col("before") == 0) & (F.col("after") > 0), F.col("at"))
    since = F.last(begins, ignorenulls=True).over(Window.partitionBy("origin_asn").orderBy("at"))
    moments = network.withColumn("campaign", since)

    spans = moments.groupBy("origin_asn", "campaign").agg(
        F.max(F.when(F.col("after") == 0, F.col("at"))).alias("ended_at"), F.max("after").alias("peak_prefixes"))
    members = events.join(moments.select("origin_asn", F.col("at").alias("started_at"), "campaign"), ["origin_asn", "started_at"])
    counts = members.groupBy("origin_asn", "campaign").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("prefix").alias("prefixes"),
        F.size(F.collect_set("source")).cast("long").alias("sources"),
        F.size(F.collect_set("mitigator_asn")).cast("long").alias("mitigators"))
    return counts.join(spans, ["origin_asn", "campaign"]).select(
        "origin_asn", F.col("campaign").alias("started_at"), "ended_at",
        whole_seconds(F.col("ended_at"), F.col("campaign")).alias("duration_seconds"),
        "events", "prefixes", "sources", "mitigators", "peak_prefixes")


def attack_dossiers(routes: DataFrame) -> DataFrame:
    """Each attack event with the routes, providers and communities seen while it lasted.

    Routes are summarised per collection first.  A window over the summaries
    of a key then marks which event each fully mitigated one belongs to, so
    routes and events are never joined and no route serves two events.  Only
    mitigated routes can be evidence; of the others no communities are kept.
    """
    mitigated = F.col("is_mitigated")
    seen = routes.groupBy(*EVENT_KEY, F.col("collected_at").alias("at")).agg(
        F.count(F.lit(1)).alias("routes"), F.bool_and(mitigated).alias("full"), F.min("mitigator_asn").alias("mitigator"),
        F.collect_set("mitigator_asn").alias("providers"),
        F.array_distinct(F.flatten(F.collect_set(F.when(mitigated, F.col("communities"))))).alias("communities"))
    by_time = Window.partitionBy(*EVENT_KEY).orderBy("at")
    continues = F.lag("full", 1, False).over(by_time)
    marked = (seen.withColumns({
        "continues": continues,
        "switched": ~F.lag("mitigator").over(by_time).eqNullSafe(F.col("mitigator")),
        # The collection after an event is the one that ends it.
        "ended": F.when(~F.lead("full").over(by_time), F.lead("at").over(by_time))})
        .withColumn("started_at", F.last(F.when(F.col("full") & ~F.col("continues"), F.col("at")), ignorenulls=True).over(by_time))
        .filter("full"))

    def union(column: str):
        return F.sort_array(F.array_distinct(F.flatten(F.collect_list(column))))

    return marked.groupBy(*EVENT_KEY, "started_at").agg(
        F.max("ended").alias("ended_at"), F.sum("routes").alias("routes"), F.count(F.lit(1)).alias("collections"),
        F.max("at").alias("last_seen"), union("providers").alias("providers"),
        F.count_if(F.col("continues") & F.col("switched")).alias("provider_switches"),
        F.array_compact(union("communities")).alias("communities"))


def attack_confirmations(snapshots: DataFrame, events: DataFrame) -> DataFrame:
    """Each attack event with what the other sources saw of the same prefix while it lasted.

    A snapshot meets a source's events of its prefix by time, not in pairs:
    both are put in one order, and each snapshot looks back to the event that
    started last.  It is repeated only for the few other sources with events of
    that prefix.  ``snapshots`` are read beside ``events``, so pass stored ones.
    """
    place = ["prefix", "origin_asn"]
    event = F.struct("started_at", "ended_at", "mitigator_asn")
    starts = events.select(*place, "source", F.col("started_at").alias("at"), F.lit(False).alias("is_witness"),
                           event.alias("event"))
    watched = events.select(*place, F.col("source").alias("of")).distinct()
    witnesses = snapshots.join(watched, place).filter(F.col("source") != F.col("of")).select(
        *place, F.col("of").alias("source"), F.col("collection_ts").alias("at"), F.lit(True).alias("is_witness"),
        F.col("is_fully_mitigated").alias("full"), F.col("mitigator_asn").alias("seen"))
    # An event comes before the snapshots of the moment it starts.
    by_time = Window.partitionBy("source", *place).orderBy("at", "is_witness")
    looked_back = (starts.unionByName(witnesses, allowMissingColumns=True)
                   .withColumn("event", F.last("event", ignorenulls=True).over(by_time)).filter(F.col("event").isNotNull())
                   .select("source", *place, "event.*", "at", "full", "seen", "is_witness"))
    inside = F.col("is_witness") & (F.col("ended_at").isNull() | (F.col("at") < F.col("ended_at")))
    agrees = inside & F.col("full")
    return looked_back.groupBy("source", *place, "started_at", "ended_at").agg(
        F.count_if(agrees).alias("agreeing"), F.count_if(inside & ~F.col("full")).alias("disagreeing"),
        F.count_if(agrees & (F.col("seen") == F.col("mitigator_asn"))).alias("same_provider"),
        F.min(F.when(agrees, F.col("at"))).alias("first_confirmed_at"))
