"""One job per operator: ``fn(spark, tables_dir) -> DataFrame`` over its whole table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bgpscope.llm import (decontaminate, exact, fill_middle, language, language_model, mixing, packing, passages, privacy,
                          quality, similarity)
from bgpscope.session import checkpoint_root


def held_out() -> Column:
    """Whether a document falls into the fifth kept out of learning, to measure on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(table(spark, tables_dir, "documents"), tokenizer)
    return packing.pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that are equal but for white space."""
    return exact.exact_duplicates(table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return similarity.near_duplicates(table(spark, tables_dir, "documents"), shingle_words=3, part=9, whole=10)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages inside documents."""
    found = decontaminate.benchmark_hits(table(spark, tables_dir, "documents").select("doc_id", "text"),
                                         table(spark, tables_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("hits.items", lambda x: x.cast("string"))), ",")
    return found.select("doc_id", "hits.n_words", "hits.n_hit", F.size("hits.items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.col("hits.n_hit") > 0).alias("contaminated"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from labels outside the held-out fifth."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality(documents, table(spark, tables_dir, "labels").where(~held_out()))
    return quality.score_quality(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def score_by_language_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more each document resembles those labelled good than the whole corpus."""
    good = table(spark, tables_dir, "labels").where("quality = 1")
    return language_model.cross_entropy_difference(table(spark, tables_dir, "documents"), good)


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every web page."""
    return language.identify_languages(table(spark, tables_dir, "pages"), table(spark, tables_dir, "documents"))


def private_data_replaced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with surrogates for personal data; ``SURROGATE_KEY`` holds the secret key."""
    return privacy.replace_private_data(table(spark, tables_dir, "documents"), os.environ.get("SURROGATE_KEY", "example key"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte strings of earlier ones."""
    cut = passages.remove_repeated_passages(table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all sources to half as many words again as there are, by the weights 3, 1, 2 in turn.

    Texts are read once; the words and tickets of documents are stored for the steps after that.
    """
    path = f"{checkpoint_root(spark)}/mixing-{uuid.uuid4().hex}"
    mixing.measured(table(spark, tables_dir, "documents")).write.parquet(path)
    documents = spark.read.parquet(path)
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weights = F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), (place - 1) % 3 + 1)
    sources = mixing.source_sizes(documents).withColumn("weight", weights)
    plan = mixing.plan_mixture(documents, mixing.share_out(sources, budget=1.5, max_epochs=2))
    return mixing.taken(documents, plan)


def fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents rearranged for learning to fill gaps, with digests of the output and of the text read back."""
    cut = fill_middle.fill_in_middle(table(spark, tables_dir, "documents"))
    restored = fill_middle.original_text(F.col("output"), F.col("form"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored, 256).alias("restored_sha256"))
