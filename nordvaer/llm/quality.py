"""A quality score from how well text compresses against good and bad examples.

Two zstandard dictionaries are built, one from good and one from bad labelled
text. Text of either kind compresses better with its own dictionary, so the
difference of the compressed sizes, divided by the length, tells the kinds
apart. Logistic regression turns it into a probability.

Texts are compressed in independent pieces. In one go, a long text would soon
be compressed with its own earlier words instead of the dictionary, and only its
beginning would count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nordvaer.llm.labelled import held_out, sample, training_labels, with_text, within_bytes

PIECE_BYTES = 2048
SCORED_BYTES = 4096
LEVEL = 3


def _dictionary(texts: list[str], size: int) -> bytes:
    """A trained dictionary, or the plain text where there is too little to train on."""
    raw = [text.encode() for text in texts]
    pieces = [x[i : i + PIECE_BYTES] for x in raw for i in range(0, len(x), PIECE_BYTES)]
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(raw)[-size:] or b"\n" * 8


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False)


def _compressed_size(compressor: zstandard.ZstdCompressor, data: bytes) -> int:
    """Bytes of all pieces of a text, each compressed with nothing but the dictionary before it."""
    whole = memoryview(data)
    return sum(len(compressor.compress(whole[i : i + SCORED_BYTES])) for i in range(0, max(1, len(data)), SCORED_BYTES))


def _features(sizes: np.ndarray) -> np.ndarray:
    """From (good size, bad size, length): the normalised difference and how repetitive the text is."""
    good, bad, length = sizes.T.astype(float)
    difference = (bad - good) / (length + 32)
    ratio = np.log((good + 8) / (length + 32))
    return np.column_stack([np.ones(len(sizes)), 10 * difference, np.minimum(0, ratio + 1.2),
                            np.abs(10 * difference), 32 / (length + 32)])


def _logistic_fit(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 30) -> np.ndarray:
    """Newton's method for ridge-penalised logistic regression."""
    weights = np.zeros(x.shape[1])
    penalty = np.diag([1e-6] + [ridge] * (x.shape[1] - 1))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (p - y) + penalty @ weights
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, gradient)
    return weights


@dataclass
class QualityModel:
    """Dictionaries of good and bad text, and the weights that calibrate their difference."""

    good: bytes
    bad: bytes
    weights: list[float] | None = None

    def sizes(self, df: DataFrame, columns: list[str]) -> DataFrame:
        """Append ``good``, ``bad`` and ``length`` in bytes to ``columns``; ``df`` has ``text``."""
        good_dictionary, bad_dictionary = self.good, self.bad

        def measure(batches):
            good, bad = _compressor(good_dictionary), _compressor(bad_dictionary)
            for batch in batches:
                rows = []
                for text in batch.column(len(columns)):
                    data = (text.as_py() or "").encode()
                    rows.append((_compressed_size(good, data), _compressed_size(bad, data), len(data)))
                sizes = np.array(rows, np.int64).reshape(-1, 3)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], *(pa.array(x) for x in sizes.T)], names=[*columns, "good", "bad", "length"])

        kept = ", ".join(f"{c} {df.schema[c].dataType.simpleString()}" for c in columns)
        return df.select(*columns, "text").mapInArrow(measure, f"{kept}, good long, bad long, length long")

    def probability(self):
        """The calibrated score as a column over ``good``, ``bad`` and ``length``."""
        weights = self.weights

        @F.pandas_udf("double")
        def score(good, bad, length):
            return good.__class__(1 / (1 + np.exp(-np.clip(
                _features(np.column_stack([good, bad, length])) @ np.array(weights), -30, 30))))

        return score("good", "bad", "length")


def fit_quality(docs: DataFrame, labels: DataFrame, most_per_class: int = 4000, most_text_bytes: int = 16 << 20,
                dictionary_bytes: int = 64 << 10, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality") -> QualityModel:
    """Fit on at most ``most_per_class`` documents of each label, outside the held-out fold.

    Half of them, up to ``most_text_bytes`` for each label, make the
    dictionaries; the other half, which the dictionaries have not seen,
    calibrates the score. Without examples of both labels every score is the
    share of good labels, or one half without any label.
    """
    known = training_labels(labels, label_col, id_col)
    chosen = sample(known.filter("label = 1"), most_per_class).unionByName(
        sample(known.filter("label = 0"), most_per_class)).withColumn("half", F.crc32(F.concat(F.lit("half"), F.col("id").cast("string"))) % 2)
    texts = with_text(docs, chosen, id_col, text_col)
    rows = within_bytes(texts.filter("half = 0"), most_text_bytes).select("label", "text").collect()
    model = QualityModel(*(_dictionary([r.text for r in rows if r.label == label], dictionary_bytes) for label in (1, 0)))
    measured = model.sizes(texts.filter("half = 1"), ["label"]).toPandas()
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    sizes, y = measured[["good", "bad", "length"]].to_numpy(), measured["label"].to_numpy(float)
    good, bad = counts.get(1, 0), counts.get(0, 0)
    if not (0 < y.sum() < len(y)):
        share = (good + 0.5) / (good + bad + 1)
        model.weights = [float(np.log(share / (1 - share))), 0.0, 0.0, 0.0, 0.0]
        return model
    weights = _logistic_fit(_features(sizes), y)
    # The sample holds both labels in other proportions than the collection: shift the odds back.
    weights[0] += np.log(good / bad) - np.log(y.sum() / (len(y) - y.sum()))
    model.weights = weights.tolist()
    return model


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id and ``score``, the probability that the whole text is good.

    Null and empty texts are scored as texts of length 0, repeated rows get
    equal scores, an empty table gives no rows, other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return model.sizes(texts, ["id"]).select(F.col("id").alias(id_col), model.probability().alias("score"))
