"""Exact deduplication with composable polynomial fingerprints.

Each text is hashed in chunks; chunk hashes combine by length-shifted
arithmetic (``h(ab) = h(a) + h(b) * BASE**len(a)``), so memory stays bounded
however long a text is.  Texts with equal fingerprints are then compared chunk
by chunk, as an aggregation that needs neither a pair of texts in one place
nor a group in one task.

Rows with a NULL text count as empty texts.  Rows that repeat an id are each
reported.  Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bgpscope.llm import hashing

CHUNK_BYTES = 1 << 16
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def fingerprint(text: bytes, chunk_bytes: int = CHUNK_BYTES) -> int:
    """Polynomial hash of a byte string, combined from its chunks' hashes."""
    total, shift = 0, 1
    for at in range(0, len(text), chunk_bytes):
        chunk = np.frombuffer(text, dtype=np.uint8, count=min(chunk_bytes, len(text) - at), offset=at)
        terms = hashing.BYTE_VALUES[chunk] * hashing.powers(hashing.BASE, len(chunk))
        total = (total + int(terms.sum(dtype=np.uint64)) * shift) % 2**64
        shift = shift * pow(hashing.BASE, len(chunk), 2**64) % 2**64
    return total


def normalised(text) -> F.Column:
    """The text with every run of white space made one space; NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def exact_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     chunk_bytes: int = CHUNK_BYTES, fingerprint_bits: int = 64) -> DataFrame:
    """For each document, the document that stays of those with the same normalised text.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``: the smallest
    id of the group, the number of its rows, whether this row's id is that
    smallest id, and the digest of the normalised text.  ``fingerprint_bits``
    shortens fingerprints, which only tests of colliding ones need.
    """
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        top = 64 - fingerprint_bits
        return pd.Series([(fingerprint(t.encode(), chunk_bytes) >> top) - (1 << 63 >> top)
                          for t in texts], dtype="int64")

    texts = documents.select(F.col(id_column).alias("doc_id"), normalised(F.col(text_column)).alias("text"))
    prints = texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"),
                          F.octet_length("text").alias("n_bytes"),
                          fingerprints("text").alias("fingerprint")).checkpoint()
    key = ["fingerprint", "n_bytes"]
    shared = prints.groupBy(*key).count().where("count > 1").select(*key)
    suspects = prints.join(shared, key).select("doc_id", *key).distinct()

    # Texts behind one fingerprint are equal when each chunk has one value.
    start = F.explode(F.sequence(F.lit(0), F.greatest(F.col("n_bytes") - 1, F.lit(0)), F.lit(chunk_bytes)))
    chunks = (texts.join(suspects, "doc_id").select(*key, F.encode("text", "UTF-8").alias("text"), start.alias("start"))
              .select(*key, "start", F.substring("text", F.col("start") + 1, F.lit(chunk_bytes)).alias("chunk")))
    collided = (chunks.groupBy(*key, "start").agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
                .where("low <> high").select(*key).distinct().withColumn("collided", F.lit(True)))

    # Only colliding fingerprints need a finer key.
    classes = (prints.join(collided, key, "left")
               .withColumn("part", F.when(F.col("collided"), F.col("text_sha256")).otherwise("")).drop("collided"))
    keepers = classes.groupBy(*key, "part").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return (classes.join(keepers, [*key, "part"])
            .select("doc_id", "keep_id", "group_size",
                    F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(True)).alias("kept"), "text_sha256"))
