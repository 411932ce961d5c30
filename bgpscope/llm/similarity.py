"""Near-duplicate join on word-shingle sets: a size-aware heavy-light join.

Two texts link when the Jaccard similarity of their shingle sets reaches a
threshold.  Small sets list their subsets of the size any linked partner must
share, since there are few.  Large sets, and smaller ones that may link to
them, go into inverted lists of shingles: in any fixed order of all shingles,
two linked sets share one among the first few of each, so only those are
listed.  The size at which listing subsets gets dearer than the lists divides
the two.

The order puts shingles last that many documents of a sample have.  Texts that
merely share a common passage then rarely meet.  The sample only decides how
fast the join is, never what it finds.

Every set is first compared with the list head it shares most keys with.
Verified links merge into components, and only members of different components
that still share a list are compared afterwards, if their sizes and sketches
allow a link.  No link between different components can be missed.

NULL texts and texts without words have an empty set and link with nothing.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bgpscope.llm import hashing
from bgpscope.llm.components import connected_components

#: Documents in the sample that tells common shingles, and how many must have a shingle to make it common.
SAMPLED_DOCUMENTS = 2_000
COMMON_IN = 4
#: Sets that an inverted list of a shingle holds, on average, for each one that a list of a subset holds.
LIST_COST = 4
#: Up to so many ids (8 MB) are sent to all tasks, so that other texts needn't move.
BROADCAST_IDS = 1_000_000
#: A set's sketch: these columns of 64 bits tell for 512 classes of shingles whether it has an odd number.
SKETCH = [f"odd_{i}" for i in range(8)]


class Signatures:
    """Keys of a shingle set such that linked sets share at least one.

    The threshold is the fraction ``part / whole``.
    """

    def __init__(self, part: int, whole: int):
        self.part, self.whole = part, whole
        self.boundary = next(n for n in range(1, 1000) if self.subset_cost(n) > LIST_COST * self.listed(n))

    def listed(self, n: int) -> int:
        """How many of its first shingles a set of ``n`` must list to share one with every linked set."""
        return n - -(-n * self.part // self.whole) + 1

    def overlap(self, n: int, m: int) -> int:
        """Shingles that linked sets of ``n`` and ``m`` shingles share at least."""
        return -(-self.part * (n + m) // (self.part + self.whole))

    def partner_sizes(self, n: int) -> range:
        return range(-(-n * self.part // self.whole), n * self.whole // self.part + 1)

    @lru_cache(maxsize=None)
    def subset_sizes(self, n: int) -> tuple[int, ...]:
        sizes = {self.overlap(n, m) for m in self.partner_sizes(n)}
        return tuple(sorted(c for c in sizes if c <= n))

    def subset_cost(self, n: int) -> int:
        return sum(comb(n, c) for c in self.subset_sizes(n))

    def keys(self, shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
        """Keys of a sorted shingle set; ``common`` are the sorted shingles that come last."""
        n = len(shingles)
        out = []
        if 0 < n < self.boundary:
            scattered = hashing.mix(shingles ^ np.uint64(hashing.BASE))
            total = scattered.sum(dtype=np.uint64)
            for c in self.subset_sizes(n):
                left_out = np.array(list(combinations(range(n), n - c)), dtype=np.int64).reshape(comb(n, c), n - c)
                out.append(hashing.mix(total - scattered[left_out].sum(axis=1, dtype=np.uint64) + np.uint64(c)))
        if n * self.whole >= self.boundary * self.part and n:
            last = np.isin(shingles, common, assume_unique=True)
            out.append(np.concatenate([shingles[~last], shingles[last]])[:self.listed(n)])
        return np.concatenate(out) if out else np.zeros(0, dtype=np.uint64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Parity of the number of shingles in each class, as signed 64-bit numbers."""
    odd = np.bincount((shingles & np.uint64(64 * len(SKETCH) - 1)).astype(np.int64), minlength=64 * len(SKETCH)) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _may_link(left: str, right: str, part: int, whole: int) -> F.Column:
    """Whether sizes and sketches allow a link: sets differ in at least as many shingles as their sketches in bits."""
    n, m = F.col(f"{left}.n"), F.col(f"{right}.n")
    bits = sum((F.bit_count(F.col(f"{left}.{c}").bitwiseXOR(F.col(f"{right}.{c}"))) for c in SKETCH), F.lit(0))
    return ((F.least(n, m) * whole >= F.greatest(n, m) * part) & (bits * (part + whole) <= (n + m) * (whole - part)))


def _enough_keys(part: int, whole: int) -> F.Column:
    """Whether sets of ``n`` and ``m`` shingles can link, given the number of ``keys`` they share.

    Of the set whose listed shingles end first, all but ``ceil(n * part / whole) - 1``
    were compared with the other set's; the rest can't make up for more.
    """
    n, m = F.col("n"), F.col("m")
    needed = F.ceil(part * (n + m) / (part + whole) - 1e-6)
    return F.col("keys") >= needed - F.ceil(F.greatest(n, m) * part / whole - 1e-6) + 1


def _common_shingles(texts: DataFrame, width: int) -> np.ndarray:
    """Sorted shingles that several documents of a bounded sample have."""
    @F.pandas_udf("array<long>")
    def shingles(column: pd.Series) -> pd.Series:
        return pd.Series([hashing.shingle_set(text, width).view(np.int64) for text in column])

    share = min(1.0, SAMPLED_DOCUMENTS / max(texts.count(), 1))
    sample = texts.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    found = (sample.select(F.explode(shingles("text")).alias("shingle")).groupBy("shingle").count()
             .where(F.col("count") >= COMMON_IN).select("shingle").toPandas()["shingle"])
    return np.sort(found.to_numpy(dtype=np.int64).view(np.uint64))


def near_duplicates(documents: DataFrame, shingle_words: int = 5, part: int = 8, whole: int = 10,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group texts whose shingle sets have a Jaccard similarity of ``part / whole`` or more.

    Returns one row per document: ``doc_id, n_shingles`` (size of its set) and
    ``component_id``, the smallest id reachable over links, its own included.
    """
    signatures = Signatures(part, whole)

    @F.pandas_udf(f"n long, sum_a long, sum_b long, {', '.join(f'{c} long' for c in SKETCH)}")
    def profile(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            s = hashing.shingle_set(text, shingle_words)
            sums = [hashing.mix(s + np.uint64(i)).sum(dtype=np.uint64).astype(np.int64) for i in (1, 2)]
            rows.append((len(s), *sums, *sketch(s)))
        return pd.DataFrame(rows, columns=["n", "sum_a", "sum_b", *SKETCH])

    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    common = _common_shingles(texts, shingle_words)

    @F.pandas_udf("array<long>")
    def list_keys(column: pd.Series) -> pd.Series:
        return pd.Series([signatures.keys(hashing.shingle_set(text, shingle_words), common).view(np.int64) for text in column])

    @F.pandas_udf("boolean")
    def linked(left: pd.Series, right: pd.Series) -> pd.Series:
        # Neighbouring pairs often have a text in common.
        shingles = lru_cache(maxsize=8)(lambda text: hashing.shingle_set(text, shingle_words))
        out = []
        for x, y in zip(map(shingles, left), map(shingles, right)):
            out.append(len(np.intersect1d(x, y, True)) * (part + whole) >= (len(x) + len(y)) * part)
        return pd.Series(out, dtype="bool")

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs ``a, b`` that link.  Texts travel, as they take less room than their shingles."""
        pairs = pairs.checkpoint()
        ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().checkpoint()
        wanted = texts.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "id", "left_semi")
        return (pairs.join(wanted.select(F.col("id").alias("a"), F.col("text").alias("left")), "a")
                .join(wanted.select(F.col("id").alias("b"), F.col("text").alias("right")), "b")
                .where(linked("left", "right")).select("a", "b").distinct())

    profiles = texts.select("id", profile("text").alias("p")).select("id", "p.*").checkpoint()

    # Equal sets count once from here on.
    same = ["n", "sum_a", "sum_b"]
    classes = (profiles.where("n > 0").groupBy(*same).agg(F.min("id").alias("id"), *[F.first(c).alias(c) for c in SKETCH])
               .checkpoint())
    sketches = classes.select("id", "n", *SKETCH)
    entries = texts.join(classes.select("id"), "id", "left_semi").select("id", F.explode(list_keys("text")).alias("key"))
    # Most keys belong to one set.  Lists are complete within a task, so entries move only once.
    in_list = Window.partitionBy("key")
    members = (entries.withColumns({"head": F.min("id").over(in_list), "last": F.max("id").over(in_list)})
               .where("head < last").select("id", "key", "head").checkpoint())

    def plausible(pairs: DataFrame) -> DataFrame:
        return (pairs.join(sketches.alias("x"), F.col("a") == F.col("x.id")).join(sketches.alias("y"), F.col("b") == F.col("y.id"))
                .where(_may_link("x", "y", part, whole)).select("a", "b"))

    shares = members.where("head <> id").groupBy("id", "head").agg(F.count(F.lit(1)).alias("keys"))
    nearest = shares.groupBy(F.col("id").alias("b")).agg(F.max_by("head", F.struct("keys", -F.col("head"))).alias("a"))
    links = verified(plausible(nearest)).checkpoint()
    found = connected_components(links)

    # Members of different components that share a list are compared, where a link is possible.
    placed = (members.join(found, members["id"] == found["node"], "left")
              .select("key", "id", F.coalesce("component", "id").alias("component")))
    mixed = (placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("key"))
    apart = placed.join(mixed, "key").join(sketches, "id").checkpoint()
    rest = (apart.alias("x").join(apart.alias("y"), (F.col("x.key") == F.col("y.key"))
                                  & (F.col("x.component") < F.col("y.component")) & _may_link("x", "y", part, whole))
            .groupBy(F.col("x.id").alias("a"), F.col("y.id").alias("b"), F.col("x.n").alias("n"), F.col("y.n").alias("m"))
            .agg(F.count(F.lit(1)).alias("keys")).where(_enough_keys(part, whole)).select("a", "b"))
    found = connected_components(links.unionByName(verified(rest)))

    firsts = classes.select(*same, F.col("id").alias("first"))
    grouped = firsts.join(found, firsts["first"] == found["node"], "left").select(
        *same, F.coalesce("component", "first").alias("component"))
    return (profiles.select("id", *same).join(grouped, same, "left")
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id")))
