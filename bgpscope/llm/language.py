"""Language identification of web pages by fusing several kinds of evidence.

The posterior of a language is proportional to the likelihood of the page's
text, the likelihood of the language its markup declares, and a prior for its
host.  Host priors are counts of what the texts of other pages say, smoothed
towards the host's domain, that towards the address suffix, and that towards
all pages.  All counts come from grouped aggregation over every page.

A page without text, declared language or address is judged by what is left.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Number of labelled documents, on average, that the text model learns from, shared evenly by the languages.
MAX_LABELLED = 4000
#: Every language has this many on average, or all it has, however many languages there are.
LEAST_LABELLED = 30
CELLS = 1 << 16
#: However long a text is, it weighs less than this many independent trigrams.
TEXT_WEIGHT = 40.0
SMOOTHING = 5.0


def trigram_cells(text: str) -> np.ndarray:
    """Hashed character trigrams, lower-cased."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    if len(codes) < 3:
        return np.zeros(0, dtype=np.int64)
    mixed = (codes[:-2] * np.uint64(0x9E3779B97F4A7C15) + codes[1:-1]) * np.uint64(0xBF58476D1CE4E5B9) + codes[2:]
    return ((mixed * np.uint64(0x94D049BB133111EB)) >> np.uint64(48)).astype(np.int64) % CELLS


def fit_text_model(documents: DataFrame, max_labelled: int = MAX_LABELLED) -> tuple[list[str], np.ndarray]:
    """All languages of the documents, and the log probability of each trigram cell in each of them."""
    draws = 1 << 30
    labelled = documents.where("lang is not null and text <> ''").select("lang", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(draws)).alias("draw"))
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    each = max(max_labelled // max(len(sizes), 1), LEAST_LABELLED)
    limits = [F.lit(x) for lang, n in sizes.items() for x in (lang, int(min(1.0, each / n) * draws))]
    rows = labelled.where(F.col("draw") < F.create_map(*limits)[F.col("lang")]).select("lang", "text").collect() if sizes else []
    languages = sorted(sizes) or ["und"]
    counts = np.full((len(languages), CELLS), 0.1)
    for r in rows:
        counts[languages.index(r["lang"])] += np.bincount(trigram_cells(r["text"]), minlength=CELLS)
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def visible_text(html) -> F.Column:
    """Text of a page without scripts, styles, comments and tags."""
    hidden = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"
    return F.regexp_replace(F.coalesce(html, F.lit("")), hidden, " ")


def identify_languages(pages: DataFrame, documents: DataFrame) -> DataFrame:
    """Language of each page of ``page_id, url, html``.

    ``documents`` (``doc_id, lang, text``) teaches the text model.  Returns
    ``page_id, host, declared, text_lang, lang, confidence``.
    """
    languages, model = fit_text_model(documents)
    number = len(languages)

    @F.pandas_udf("array<double>")
    def text_evidence(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            cells, times = np.unique(trigram_cells(text), return_counts=True)  # bounded, however long the page is
            total = model[:, cells] @ times.astype(np.float64) / (1 + times.sum() / TEXT_WEIGHT)
            chance = np.exp(total - total.max())
            out.append(chance / chance.sum())
        return pd.Series(out)

    names = F.array(*map(F.lit, languages))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})", 1))
    evidence = (pages.select("page_id", host.alias("host"), declared.alias("declared"), text_evidence(visible_text(F.col("html"))).alias("text"))
                .withColumn("domain", F.substring_index("host", ".", -2)).withColumn("suffix", F.substring_index("host", ".", -1))
                .checkpoint())

    def sums(rows: DataFrame, key: str, column: str) -> DataFrame:
        return rows.groupBy(key).agg(F.array(*[F.sum(F.col(column)[i]) for i in range(number)]).alias(f"of_{key}"))

    def smoothed(counts: F.Column, prior: F.Column) -> F.Column:
        total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
        return F.transform(F.arrays_zip(counts.alias("c"), prior.alias("p")),
                           lambda z: (F.greatest(z["c"], F.lit(0.0)) + SMOOTHING * z["p"]) / (total + SMOOTHING))

    hosts = evidence.groupBy("host", "domain", "suffix").agg(F.array(*[F.sum(F.col("text")[i]) for i in range(number)]).alias("of_host"))
    everything = hosts.agg(*[F.sum(F.col("of_host")[i]) for i in range(number)]).first()
    whole = np.array([x or 0.0 for x in everything]) + 1.0
    suffixes = sums(hosts, "suffix", "of_host")
    domains = sums(hosts, "domain", "of_host")
    root = F.array(*[F.lit(float(x)) for x in whole / whole.sum()])
    priors = (hosts.join(suffixes, "suffix").withColumn("suffix_prior", smoothed(F.col("of_suffix"), root))
              .join(domains, "domain").withColumn("domain_prior", smoothed(F.col("of_domain"), F.col("suffix_prior")))
              .select("host", "of_host", "domain_prior"))

    # How often pages whose text is in one language declare each language.
    declarations = (evidence.where("declared <> ''").groupBy("declared")
                    .agg(F.array(*[F.sum(F.col("text")[i]) for i in range(number)]).alias("of_declared")))
    others = F.transform(F.arrays_zip(F.col("of_host").alias("a"), F.col("text").alias("b")), lambda z: z["a"] - z["b"])
    by_markup = F.transform(F.arrays_zip(F.coalesce("of_declared", root).alias("d"), root.alias("r")),
                            lambda z: (z["d"] + 0.1) / (z["r"] + 0.01))
    joint = F.transform(F.arrays_zip(F.col("text").alias("t"), F.col("prior").alias("p"), F.col("markup").alias("m")),
                        lambda z: (z["t"] + 1e-12) * z["p"] * z["m"])
    fused = (evidence.join(priors, "host").join(declarations, "declared", "left")
             .withColumn("prior", smoothed(others, F.col("domain_prior"))).withColumn("markup", by_markup)
             .withColumn("joint", joint))
    best = F.array_max("joint")
    return fused.select(
        "page_id", "host", "declared", names[F.array_position("text", F.array_max("text")) - 1].alias("text_lang"),
        names[F.array_position("joint", best) - 1].alias("lang"),
        (best / F.aggregate("joint", F.lit(0.0), lambda a, x: a + x)).alias("confidence"))
