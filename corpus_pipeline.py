"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and works on all documents the
stage before it kept.  All but the last return the columns of ``docs``;
``run`` writes every stage as Parquet in the shared folder and reads it back.

Rows with a NULL id stay in every filter, since no decision can name them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bgpscope.llm import decontaminate, exact, packing, quality, similarity
from bgpscope.llm.jobs import table
from bgpscope.session import checkpoint_root

MIN_QUALITY = 0.3


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def unused(docs: DataFrame, name: str) -> str:
    """The name, or a longer one where the documents have such a column."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the compression classifier doesn't reject."""
    model = quality.fit_quality(docs, table(spark, sf_dir, "labels"))
    score = unused(docs, "quality_score")
    return quality.score_quality(docs, model, into=score).where(F.col(score) >= MIN_QUALITY).select(docs.columns)


def first_of_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that is equal but for white space."""
    return without(docs, exact.exact_duplicates(docs).where("not kept"))


def first_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by a five-word shingle similarity of 0.8 or more."""
    return without(docs, similarity.near_duplicates(docs).where("component_id <> doc_id"))


def free_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    hits = unused(docs, "benchmark_hits")
    found = decontaminate.benchmark_hits(docs, table(spark, sf_dir, "benchmark"), into=hits)
    return found.where(F.col(hits)["n_hit"] == 0).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences with the tokens of every document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = f"{checkpoint_root(spark)}/pieces-{uuid.uuid4().hex}"
    # Document ids may be NULL or repeated, so tokens find their places by a number of their own.
    numbered = packing.token_pieces(docs, tokenizer).withColumn("number", F.monotonically_increasing_id())
    numbered.write.parquet(path, compression="zstd")
    pieces = spark.read.parquet(path)
    placed = packing.pack_pieces(pieces.drop("ids"))
    return packing.packed_sequences(placed.join(pieces.select("number", "ids"), "number"))


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", first_of_equal),
    ("n-gram Jaccard join", first_of_similar),
    ("benchmark decontamination", free_of_benchmark),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return what the last one made."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
