"""Text quality from compression.

A compressor primed with good text packs good text better than one primed
with bad text, and the other way round. Two Zstandard dictionaries are built
from labelled texts; a document's blocks are compressed with each, and the
normalised difference of the sizes, with the sizes themselves, is mapped to a
probability by a small logistic fit on other labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lightplan.llm.cluster import ship_code, slices, tidy

# Short blocks keep the dictionary's share in the result: in a long one the text itself soon primes the compressor.
BLOCK = 1500
LEVEL = 3
DICTIONARY_BYTES = 32 << 10


@dataclass
class QualityModel:
    """Dictionaries of good and bad text and the weights that turn packed sizes into a probability."""

    good: bytes
    bad: bytes
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    constant: float | None = None


class Sizes:
    """Packed sizes of whole texts under both dictionaries, as features."""

    def __init__(self, good: bytes, bad: bytes):
        self.packers = [zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d)) for d in (good, bad)]

    def __call__(self, text: bytes) -> list[float]:
        blocks = [text[i : i + BLOCK] for i in range(0, len(text), BLOCK)] or [b""]
        good, bad = (sum(len(p.compress(b)) for b in blocks) for p in self.packers)
        n = len(text) + 20
        gap = (bad - good) / max(good, bad)
        a, b = good / n, bad / n
        return [gap, a, b, gap * gap, a * a, b * b, gap * a, len(blocks) ** 0.5 / n**0.5]


def excerpt(text: str, chars: int) -> Column:
    """A text of at most ``chars`` characters, or parts of a longer one that lie evenly from its start to its end, together that long."""
    parts = max(2, chars // BLOCK)
    size = chars // parts
    starts = [F.floor((F.length(text) - size) * i / (parts - 1)).cast("int") + 1 for i in range(parts)]
    return F.when(F.length(text) <= chars, F.col(text)).otherwise(F.concat(*(F.substring(text, start, size) for start in starts)))


def fit_quality(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, per_class: int = 3000, text_chars: int = 8000, seed: int = 7) -> QualityModel:
    """Fit on at most ``per_class`` labelled documents of each class, chosen by a seeded hash of their key.

    At most ``text_chars`` characters from all over a sampled text are used. One third of
    the sample builds the dictionaries and the rest the calibration. Without
    good or without bad texts the score is constant: 1 when nothing is labelled bad, else 0.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"), F.xxhash64(key, F.lit(seed)).alias("order"))
    picked = [known.where(F.col("label") == v).orderBy("order", "key").limit(per_class) for v in (1, 0)]
    texts = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), excerpt(text, text_chars).alias("text"))
    # The sample has a bounded size, so it goes to the documents and not the other way round.
    rows = sorted(texts.join(F.broadcast(picked[0].union(picked[1])), "key").collect(), key=lambda r: (r.order, r.text))
    good, bad = ([r.text.encode() for r in rows if r.label == v] for v in (1, 0))
    if not good or not bad:
        none = np.zeros(0)
        return QualityModel(b"", b"", none, none, none, 0.0 if bad and not good else 1.0)
    primers, first = [], lambda texts: max(1, len(texts) // 3)
    for texts in (good, bad):
        samples = [t[i : i + BLOCK] for t in texts[: first(texts)] for i in range(0, len(t), BLOCK)]
        try:
            primers.append(zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes())
        except zstandard.ZstdError:  # too few samples to choose from: prime with the texts themselves
            primers.append(b"".join(samples)[-DICTIONARY_BYTES:])
    sizes = Sizes(*primers)
    rest = [(t, y) for texts, y in ((good, 1.0), (bad, 0.0)) for t in texts[first(texts) :] or texts]
    x, y = np.array([sizes(t) for t, _ in rest]), np.array([y for _, y in rest])
    centre, scale = x.mean(0), x.std(0) + 1e-9
    x = np.c_[(x - centre) / scale, np.ones(len(x))]
    weights, ridge = np.zeros(x.shape[1]), 0.01 * np.eye(x.shape[1])
    for _ in range(50):  # Newton steps of a ridge logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge, x.T @ (p - y) + 0.01 * weights)
    return QualityModel(*primers, centre, scale, weights)


def score_quality(docs: DataFrame, key: str, text: str, model: QualityModel) -> DataFrame:
    """``key`` and ``score``, the probability that a whole text is good; a null text scores as an empty one.

    Repeated rows stay repeated. Other columns are not carried.
    """
    ship_code(docs.sparkSession)

    def run(batches):
        sizes = Sizes(model.good, model.bad) if model.constant is None else None
        for batch in batches:
            for part in slices(batch, 1):
                if sizes is None:
                    score = np.full(part.num_rows, model.constant)
                else:
                    x = np.array([sizes((t or "").encode()) for t in part.column(1).to_pylist()])
                    score = 1 / (1 + np.exp(-np.clip(np.c_[(x - model.centre) / model.scale, np.ones(len(x))] @ model.weights, -30, 30)))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(score)], ["key", "score"])

    kind = docs.schema[key].dataType.simpleString()
    named = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return named.mapInArrow(tidy(run), f"key {kind}, score double").withColumnRenamed("key", key)
