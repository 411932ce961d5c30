"""Compression classifier: which of two zstandard dictionaries suits a text better.

One dictionary is trained on text labelled good, the other on text labelled bad.  A text
is compressed with both, in blocks so that long texts don't outgrow the
dictionary; the difference of the compressed sizes, divided by the text's
size, and the size with the good dictionary are turned into a probability by
a logistic curve fitted on further labelled texts.

Empty and NULL texts get the score of a text of size zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bgpscope.llm.sampling import about

#: Labelled documents that are learnt from, half for dictionaries and half for the curve.
MAX_LABELLED = 4000
DICTIONARY_BYTES = 112_640
#: Passages per text that a dictionary is trained from, drawn from all over the text, and their characters.
PASSAGES = 4
PASSAGE_CHARS = 500
BLOCK_BYTES = 1000
LEVEL = 3


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    weights: tuple[float, float, float]

    def features(self, texts) -> np.ndarray:
        """Normalised size difference and normalised size with the good dictionary."""
        packers = []
        for content in (self.good, self.bad):
            held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            held.precompute_compress(level=LEVEL)
            packers.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=held, write_content_size=False,
                                                    write_checksum=False, write_dict_id=False))
        rows = []
        for text in texts:
            data = text.encode()
            blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
            good, bad = (sum(len(p.compress(b)) for b in blocks) for p in packers)
            rows.append(((bad - good) / (len(data) + 1), good / (len(data) + 1)))
        return np.array(rows, dtype=float).reshape(-1, 2)

    def scores(self, texts) -> np.ndarray:
        """Probability that each text is good."""
        bias, difference, size = self.weights
        x = self.features(texts)
        return 1 / (1 + np.exp(-np.clip(bias + x[:, 0] * difference + x[:, 1] * size, -500, 500)))


def logistic_weights(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Logistic regression with a slight ridge, by Newton steps on scaled columns."""
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    rows = np.column_stack([np.ones(len(x)), (x - mean) / scale])
    w = np.zeros(rows.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -500, 500)))
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + 0.01 * np.eye(len(w))
        w -= np.linalg.solve(curve, rows.T @ (p - y) + 0.01 * w)
    slopes = w[1:] / scale
    return (float(w[0] - slopes @ mean), *map(float, slopes))


def passages() -> Column:
    """Some passages of ``text``, at places drawn by a hash of its id; fewer for short texts."""
    length = F.length("text")
    places = F.sequence(F.lit(1), F.least(F.lit(PASSAGES), F.ceil(length / PASSAGE_CHARS).cast("int")))
    room = F.greatest(length - PASSAGE_CHARS + 1, F.lit(1))
    return F.transform(places, lambda i: F.substring("text", F.pmod(F.xxhash64("doc_id", i), room).cast("int") + 1, F.lit(PASSAGE_CHARS)))


def dictionary(samples: list[bytes]) -> bytes:
    """The passages that help most to compress the samples; all of them if there are too few to choose from."""
    if sum(map(len, samples)) > 2 * DICTIONARY_BYTES:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=200, d=8).as_bytes()
    return b"".join(samples)[:DICTIONARY_BYTES].ljust(8, b" ")


def fit_quality(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Learn from some ``max_labelled`` labelled documents, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad; rows
    without either and documents without text teach nothing.  One half trains
    the dictionaries, with passages from all over each text; the other half,
    compressed whole by the executors, fits the curve.
    """
    chosen = about(labels.where("quality in (0, 1) and doc_id is not null"), max_labelled).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text <> ''")
    second = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)) == 1
    samples = rows.where(~second).select("doc_id", "quality", passages().alias("passages")).collect()
    samples.sort(key=lambda r: (r["doc_id"], r["passages"]))
    model = QualityModel(*(dictionary([x.encode() for r in samples if r["quality"] == q for x in r["passages"]]) for q in (1, 0)),
                         (0.0, 0.0, 0.0))

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series(list(model.features(texts)))

    measured = sorted((*r["x"], r["quality"]) for r in rows.where(second).select("quality", features("text").alias("x")).collect())
    if measured:
        table = np.array(measured, dtype=float)
        model.weights = logistic_weights(table[:, :2], table[:, 2])
    return model


def score_quality(documents: DataFrame, model: QualityModel, text_column: str = "text", into: str = "score") -> DataFrame:
    """Add the probability that each text is good, in place of any column named ``into``."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts), dtype="float64")

    return documents.withColumn(into, score(F.coalesce(F.col(text_column), F.lit(""))))
