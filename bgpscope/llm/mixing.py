"""Mix sources to target weights by capped water-filling.

Every source gets a share of the budget in proportion to its weight, but never
more than ``max_epochs`` times its size; what a capped source can't take is
shared again among the others.  The share is then met by whole repetitions of
the source and, for the rest, by documents in a seeded random order.

A document's place in that order is its *ticket*, a hash.  The last ticket
that is still taken is found in two steps: from the sizes of 4,096 ranges of
tickets, and from the documents of the one range where the share ends.  So no
task ever holds a source, and choosing needs only a comparison per document.

NULL texts have size 0.  A NULL source is a source of its own.  Documents with
equal id and text share a ticket and are taken or left together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
TICKET_BITS = 63
RANGE_BITS = 12


def size_of(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def ticket_of(doc_id: Column, text: Column, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, text), 64 - TICKET_BITS)


def measured(documents: DataFrame, seed: int = 0) -> DataFrame:
    """``doc_id, source, size, ticket`` of every document."""
    return documents.select("doc_id", "source", size_of(F.col("text")).alias("size"),
                            ticket_of(F.col("doc_id"), F.col("text"), seed).alias("ticket"))


def source_sizes(documents: DataFrame) -> DataFrame:
    """``source, source_size`` from measured documents."""
    return documents.groupBy("source").agg(F.sum("size").alias("source_size"))


def share_out(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``source, source_size, weight``: the words to take of each source.

    ``budget`` is the total as a multiple of all sizes.  In the order in which
    sources reach their caps, assume for each that all before it are capped and
    none after: the highest level so found is the true one.  Sources without a
    positive weight get nothing.  The windows sort one row per source.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    full_at = F.try_divide(cap, weight)
    everything = Window.partitionBy()
    earlier = Window.orderBy(full_at.asc_nulls_last(), F.col("source").asc_nulls_last())
    later = Window.orderBy(full_at.desc_nulls_first(), F.col("source").desc_nulls_first())
    capped = F.coalesce(F.sum(cap).over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights = F.sum(weight).over(later.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("source_size").over(everything) * F.lit(float(budget))
    return (sources.withColumn("_level", F.try_divide(total - capped, weights))
            .withColumn("_level", F.max("_level").over(everything))
            .withColumn("target", F.coalesce(F.least(cap, F.col("_level") * weight), F.lit(0.0))).drop("_level"))


def same_source(left: str, right: str) -> Column:
    return F.col(f"{left}.source").eqNullSafe(F.col(f"{right}.source"))


def range_of(ticket: Column) -> Column:
    return F.shiftright(ticket, TICKET_BITS - RANGE_BITS)


def plan_mixture(documents: DataFrame, targets: DataFrame) -> DataFrame:
    """How to meet each source's target: ``source, range, source_size, target, copies, last_ticket``.

    Every document is taken ``copies`` times, and once more if its ticket is
    not above ``last_ticket``.  A source misses its target by at most half of
    the document at the border.  There is one row for each range of tickets
    that a source has, so that documents find their row by source and range
    and a large source is dealt out to many tasks.
    """
    copies = F.coalesce(F.floor(F.try_divide("target", F.col("source_size").cast("double"))), F.lit(0))
    plan = (targets.select("source", "source_size", "target", copies.alias("copies"))
            .withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size")))

    ranges = documents.groupBy("source", range_of(F.col("ticket")).alias("range")).agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("range"))
    borders = (ranges.withColumn("upto", upto).alias("r").join(plan.alias("p"), same_source("r", "p"))
               .where("upto - size < rest and rest <= upto")
               .select("r.source", "range", "rest", (F.col("upto") - F.col("size")).alias("before")))

    at_border = (documents.withColumn("range", range_of(F.col("ticket"))).alias("d")
                 .join(borders.alias("b"), same_source("d", "b") & (F.col("d.range") == F.col("b.range")))
                 .groupBy("d.source", "ticket", "b.range", "rest", "before").agg(F.sum("size").alias("size")))
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("ticket"))
    nearer = F.when(F.col("upto") * 2 - F.col("size") < F.col("rest") * 2, F.col("ticket"))
    below = F.shiftleft("range", TICKET_BITS - RANGE_BITS) - 1
    last = (at_border.withColumn("upto", upto).groupBy("source")
            .agg(F.coalesce(F.max(nearer), F.max(below)).alias("last_ticket")))
    whole = (plan.alias("p").join(last.alias("l"), same_source("p", "l"), "left")
             .select("p.source", "source_size", "target", "copies", F.coalesce("last_ticket", F.lit(-1)).alias("last_ticket")))
    return (ranges.alias("r").join(whole.alias("w"), same_source("r", "w"))
            .select("r.source", "range", "source_size", "target", "copies", "last_ticket"))


def planned(documents: DataFrame, ticket: Column, plan: DataFrame) -> DataFrame:
    """Documents with their row of the plan and ``times``, how often they are taken, in a column ``_plan``."""
    return (documents.alias("d").join(plan.alias("p"), same_source("d", "p") & (range_of(ticket) == F.col("p.range")))
            .select("d.*", F.struct("p.*", (F.col("copies") + (ticket <= F.col("last_ticket")).cast("long")).alias("times")).alias("_plan")))


def taken(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` of every measured document."""
    return planned(documents, F.col("d.ticket"), plan).select(
        "doc_id", "size", "_plan.source_size", "_plan.target", (F.col("size") * F.col("_plan.times")).alias("taken"))


def mixture(documents: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """The documents themselves, each row as often as the plan takes it."""
    copies = F.explode(F.array_repeat(F.lit(True), F.col("_plan.times").cast("int")))
    return (planned(documents, ticket_of(F.col("d.doc_id"), F.col("d.text"), seed), plan)
            .withColumn("_copy", copies).drop("_copy", "_plan"))
