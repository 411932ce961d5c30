"""Capped water-filling against repeated resharing, and how near a mixture comes to it."""

import random

import pytest
from pyspark.sql import functions as F

from bgpscope.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string"  # ``size`` clashes with a result's column


def made_up_corpus():
    """One source with a third of all rows, small ones, a NULL one, one without words; odd and repeated rows."""
    rng = random.Random(5)
    rows = [(i, "w " * rng.choice([0, 1, 3, 40, 400]), rng.choice(["hot", "hot", "hot", "b", "c", "d", None, "é", "z"]), "x")
            for i in range(3000)]
    rows += [(3001, None, "empty", "x"), (3002, " \t", "empty", "x"), (None, "w w", "b", "x"), (None, None, None, "x")]
    return rows + [(3003, "same row", "c", "x")] * 3 + [(3004, "w\n" * 50_000, "long", "x")]


def reshared(sizes, weights, budget, epochs):
    """Clamp sources at their caps and share the excess again until none is above."""
    left, targets, free = budget * sum(sizes.values()), {}, {s for s in sizes if weights[s] > 0}
    while free:
        total = sum(weights[s] for s in free)
        full = {s for s in free if left * weights[s] / total >= epochs * sizes[s]}
        if not full:
            targets |= {s: left * weights[s] / total for s in free}
            break
        targets |= {s: epochs * sizes[s] for s in full}
        left -= sum(epochs * sizes[s] for s in full)
        free -= full
    return {s: targets.get(s, 0) for s in sizes}


@pytest.mark.parametrize("budget,epochs", [(0.3, 1), (1.5, 2), (1.9, 2), (3.0, 2)])
def test_targets_and_what_is_taken(spark, budget, epochs):
    rows = made_up_corpus()
    names = sorted({s for _, _, s, _ in rows}, key=lambda s: (s is None, s))
    weights = {s: (3.0, 1.0, 2.0, 0.5)[i % 4] for i, s in enumerate(names)} | {"d": 0.0}
    sizes = {s: sum(len((t or "").split()) for _, t, source, _ in rows if source == s) for s in names}
    documents = spark.createDataFrame(rows, SCHEMA).repartition(7)
    measured = mixing.measured(documents)
    sources = mixing.source_sizes(measured).join(
        spark.createDataFrame(list(weights.items()), "name string, weight double"), F.col("source").eqNullSafe(F.col("name")))
    plan = mixing.plan_mixture(measured, mixing.share_out(sources, budget, epochs)).cache()

    wanted = reshared(sizes, weights, budget, epochs)
    assert {r.source: r.target for r in plan.collect()} == pytest.approx(wanted)
    taken = mixing.taken(measured, plan).collect()
    assert len(taken) == len(rows) and all(r.taken <= epochs * r.size and r.taken % max(r.size, 1) == 0 for r in taken)
    mixed = mixing.mixture(documents, plan)
    assert mixed.columns == documents.columns
    words = {r.source: r.words for r in mixed.groupBy("source").agg(F.sum(mixing.size_of(F.col("text"))).alias("words")).collect()}
    for source in names:
        longest = max(len((t or "").split()) for _, t, s, _ in rows if s == source)
        assert abs(words.get(source, 0) - wanted[source]) <= longest / 2 + 1e-6
    again = mixing.measured(spark.createDataFrame(rows[::-1], SCHEMA).repartition(3))
    assert sorted(map(repr, mixing.taken(again, plan).collect())) == sorted(map(repr, taken))


def test_no_documents(spark):
    measured = mixing.measured(spark.createDataFrame([], SCHEMA))
    sources = mixing.source_sizes(measured).withColumn("weight", F.lit(1))
    assert mixing.taken(measured, mixing.plan_mixture(measured, mixing.share_out(sources, 1.5, 2))).count() == 0
