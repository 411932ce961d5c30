"""Cross-entropy difference between a target and a background language model.

Both are interpolated word bigram models over the vocabulary of the corpus.
Every distinct word and pair of words has its own count, however many there
are (keys are 63-bit hashes).  A document's score is the mean over its words
of the loss under the target model minus the loss under the background model;
the lower it is, the more the document resembles the target.

Documents are handled in chunks of a few megabytes.  Each chunk sends its
distinct keys, with their counts, to the buckets they belong to; each bucket
adds up the counts of its keys and answers every chunk in the order it asked.
More text means more chunks and more buckets, not larger ones, and a frequent
word costs a bucket one entry per chunk.  Chunks and buckets that have no key
in common exchange nothing, so there are never more rows than distinct keys in
the chunks.

NULL texts and texts without words have no losses and score 0.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bgpscope.llm import hashing

CHUNK_BYTES = 1 << 22
#: Weights of the pair, the word and the uniform estimate.
WEIGHTS = (0.6, 0.39, 0.01)
#: Key of the start of a text.  Keys of words are even, those of pairs odd.
START = np.uint64(1)


def pack(numbers: np.ndarray) -> bytes:
    """Compress 64-bit numbers, their first bytes together, then their second ones, and so on."""
    return zlib.compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), dtype=np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


class ChunkKeys:
    """The sorted distinct keys of some texts, and where each word finds its own."""

    def __init__(self, texts: list[str]):
        words = [hashing.word_hashes(t) & ~np.uint64(1) for t in texts]
        self.lengths = np.array([len(w) for w in words], dtype=np.int64)
        self.document = np.repeat(np.arange(len(texts)), self.lengths)
        flat = np.concatenate([np.zeros(0, dtype=np.uint64), *words])
        first = np.flatnonzero(np.diff(self.document, prepend=-1))
        before = np.roll(flat, 1)
        before[first] = START
        pairs = hashing.mix(before * np.uint64(3) + flat) | np.uint64(1)
        self.keys, self.at = np.unique(np.concatenate([flat, pairs, before[first]]), return_inverse=True)
        self.owner = np.concatenate([self.document, self.document, self.document[first]])
        self.word, self.pair = self.at[:len(flat)], self.at[len(flat):2 * len(flat)]
        self.before = np.roll(self.word, 1)
        self.before[first] = self.at[2 * len(flat):]

    def counts(self, chosen: np.ndarray) -> np.ndarray:
        """How often each key occurs in the chosen texts."""
        return np.bincount(self.at[chosen[self.owner]], minlength=len(self.keys))

    def mean_losses(self, counts: np.ndarray, total: int, vocabulary: int) -> np.ndarray:
        """Per text, the mean negative log probability of its words after the ones before them."""
        pair, word, uniform = WEIGHTS
        chance = (pair * counts[self.pair] / np.maximum(counts[self.before], 1)
                  + word * counts[self.word] / max(total, 1) + uniform / max(vocabulary, 1))
        return np.bincount(self.document, weights=-np.log(chance), minlength=len(self.lengths)) / np.maximum(self.lengths, 1)


def cross_entropy_difference(documents: DataFrame, target_ids: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Score every document by how much better the target model predicts it.

    ``target_ids`` (``doc_id``) names the documents of the target.  Returns
    ``doc_id, n_words, target_loss, background_loss, score``.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    number = size // chunk_bytes + 1
    kind = documents.schema["doc_id"].dataType
    # Documents and the ids of the target meet in the chunk of their id; texts without an id are spread.
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.lit(False).alias("listed"))
    listed = target_ids.where("doc_id is not null").select(F.col("doc_id").cast(kind), F.lit("").alias("text"), F.lit(True).alias("listed"))
    spread = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    rows = texts.unionByName(listed).select(
        F.pmod(spread, F.lit(number)).alias("chunk"), F.coalesce("doc_id", F.lit(0).cast(kind)).alias("doc_id"),
        F.col("doc_id").isNotNull().alias("has_id"), "text", "listed")

    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        texts = rows[~rows["listed"]]
        target = (texts["has_id"] & texts["doc_id"].isin(rows["doc_id"][rows["listed"]])).to_numpy(dtype=bool)
        found = ChunkKeys(texts["text"].tolist())
        buckets = (found.keys >> np.uint64(32)) * np.uint64(number) >> np.uint64(32)
        asked, starts = np.unique(buckets, return_index=True)
        columns = {"keys": found.keys, "n": found.counts(np.ones(len(texts), dtype=bool)), "n_target": found.counts(target)}
        return pd.DataFrame({"chunk": rows["chunk"].iloc[0], "bucket": asked.astype(np.int64),
                             **{name: [pack(x) for x in np.split(values, starts)[1:]] for name, values in columns.items()}})

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        asked = [unpack(k) for k in rows["keys"]]
        keys, at = np.unique(np.concatenate(asked), return_inverse=True)
        cuts = np.cumsum([len(k) for k in asked])[:-1]
        out = {"chunk": rows["chunk"], "bucket": rows["bucket"]}
        for name in ("n", "n_target"):
            sums = np.bincount(at, weights=np.concatenate([unpack(c) for c in rows[name]]), minlength=len(keys)).astype(np.int64)
            out[name] = [pack(x) for x in np.split(sums[at], cuts)]
        return pd.DataFrame(out)

    def count_words(rows: pd.DataFrame) -> pd.DataFrame:
        keys, n, n_target = (np.concatenate([unpack(x) for x in rows[name]]) for name in ("keys", "n", "n_target"))
        words = keys % np.uint64(2) == 0
        return pd.DataFrame({"vocabulary": [len(np.unique(keys[words]))], "n": [int(n[words].sum())], "n_target": [int(n_target[words].sum())]})

    def score(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        texts, answers = rows[~rows["listed"]], answers.sort_values("bucket")
        found = ChunkKeys(texts["text"].tolist())
        counts = {name: np.concatenate([np.zeros(0, dtype=np.uint64), *map(unpack, answers[name])]).astype(np.int64)
                  for name in ("n_target", "n")}
        totals = answers["totals"].iloc[0] if len(answers) else {"n": 0, "n_target": 0, "vocabulary": 0}
        target, background = (found.mean_losses(counts[name], totals[name], totals["vocabulary"]) for name in counts)
        return pd.DataFrame({"doc_id": texts["doc_id"], "has_id": texts["has_id"], "n_words": found.lengths,
                             "target_loss": target, "background_loss": background})

    asked = rows.groupBy("chunk").applyInPandas(ask, "chunk long, bucket long, keys binary, n binary, n_target binary").groupBy("bucket")
    # A subquery of the same plan, so that Spark moves texts and keys only once.
    totals = (asked.applyInPandas(count_words, "vocabulary long, n long, n_target long")
              .agg(F.struct(*[F.sum(c).alias(c) for c in ("vocabulary", "n", "n_target")])))
    answers = (asked.applyInPandas(answer, "chunk long, bucket long, n binary, n_target binary")
               .withColumn("totals", totals.scalar()))
    scored = rows.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(
        score, f"doc_id {kind.simpleString()}, has_id boolean, n_words long, target_loss double, background_loss double")
    return scored.select(F.when(F.col("has_id"), F.col("doc_id")).alias("doc_id"), "n_words", "target_loss", "background_loss",
                         (F.col("target_loss") - F.col("background_loss")).alias("score"))
