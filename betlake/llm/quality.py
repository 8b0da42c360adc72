"""A quality classifier that compares how well a text compresses.

Two zstandard dictionaries are trained, one on good and one on bad labelled
text.  A text that compresses better with the good one is likelier to be good.
The difference of the two sizes, relative to their sum, becomes a probability
by a logistic curve fitted on labelled texts the dictionaries have not seen.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from betlake.llm.storage import map_batches

# Labelled texts of each class that a model is fitted on, and the bytes beyond
# which a text is not taken for fitting.
FIT_TEXTS = 3_000
FIT_BYTES = 30_000

DICTIONARY_BYTES = 112_640
LEVEL = 3


def _compressors(dictionary: bytes) -> zstandard.ZstdCompressor:
    loaded = zstandard.ZstdCompressionDict(dictionary)
    loaded.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=loaded, write_checksum=False, write_content_size=False)


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    weights: np.ndarray

    def scorer(self) -> QualityScorer:
        return QualityScorer(self)


class QualityScorer:
    def __init__(self, model: QualityModel):
        self.good, self.bad, self.weights = _compressors(model.good), _compressors(model.bad), model.weights

    def features(self, text: bytes) -> np.ndarray:
        good, bad = len(self.good.compress(text)), len(self.bad.compress(text))
        return _features(good, bad, len(text))

    def score(self, text: bytes) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.features(text) @ self.weights, -30, 30))))


def _features(good: int, bad: int, size: int) -> np.ndarray:
    """The normalised difference, and how compressible the text is at all."""
    difference, ratio = (bad - good) / (bad + good), min(2.0, (good + bad) / (2 * size + 32))
    return np.array([1.0, 10 * difference, ratio, ratio * ratio, 10 * difference * ratio])


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary, or the texts themselves where there are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(texts)[-DICTIONARY_BYTES:]


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a lightly penalised logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(w))
        w -= np.linalg.solve(hessian, x.T @ (p - y) + 1e-2 * w)
    return w


def fit(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on at most ``FIT_TEXTS`` labelled texts of each class, chosen by a hash.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad).  Half of the
    texts train the dictionaries and the other half the logistic curve, which
    keeps the classes' shares among all labelled texts.
    """
    wanted = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality").dropDuplicates(["doc_id"])
    shares = {r["quality"]: r["count"] for r in wanted.groupBy("quality").count().collect()}
    # Chosen among the labels alone: few enough to copy to every task, so no text is shuffled.
    first = [wanted.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_TEXTS) for q in (0, 1)]
    rows = (docs.where("text IS NOT NULL AND octet_length(text) BETWEEN 1 AND %d" % FIT_BYTES).select("doc_id", "text")
            .join(F.broadcast(first[0].unionByName(first[1])), "doc_id").select("quality", "text").collect())
    sample = {q: sorted((r["text"].encode() for r in rows if r["quality"] == q), key=lambda t: (zlib.crc32(t), t)) for q in (0, 1)}
    model = QualityModel(_dictionary(sample[1][::2]), _dictionary(sample[0][::2]), np.zeros(5))
    scorer = model.scorer()
    x = [scorer.features(t) for q in (0, 1) for t in sample[q][1::2]]
    y = [q for q in (0, 1) for _ in sample[q][1::2]]
    if len(set(y)) == 2:
        model.weights = _logistic(np.array(x), np.array(y, dtype=float))
        drawn = y.count(1) / y.count(0)
        model.weights[0] += np.log(shares[1] / shares[0] / drawn)
    elif y:
        model.weights[0] = 3.0 if y[0] else -3.0
    return model


def score(docs: DataFrame, model: QualityModel, columns: list[str] | None = None) -> DataFrame:
    """``doc`` (a struct of ``columns``, all by default) and ``score``, the chance that the text is good.

    Every row gets a score from its whole text alone; null counts as empty.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = model.scorer()
        for batch in batches:
            scores = [scorer.score(t.as_py() or b"") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["doc", "score"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns or docs.columns]).alias("doc"), F.col("text").cast("binary"))
    return map_batches(rows, scored, rows.select("doc").schema.add("score", "double"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from fitting, to test the model on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


# Documents scored below this are predicted to be bad.
THRESHOLD = 0.7


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labels of three quarters of them."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = fit(docs, labels.where(~held_out()))
    return score(docs, model, ["doc_id"]).select(
        "doc.doc_id", held_out("doc.doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
