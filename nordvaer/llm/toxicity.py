"""Toxicity scores from confirmed toxic examples and unlabelled text.

Only toxic labels are trusted; everything else may or may not be toxic. The
classifiers minimise the non-negative positive-unlabelled risk: the share of
toxic text expected among the unlabelled is taken out of the negative part of
the loss, which is kept from falling below zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nordvaer.llm.labelled import held_out, sample, training_labels, with_text
from nordvaer.llm.words import PUNCTUATION, split_words, text_slices
from nordvaer.session import run_dir

FEATURES = 1 << 20
#: Whole words, and word beginnings of so many bytes, which inflected forms share.
BEGINNINGS = (None, 4, 6)


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed features of each text, as (text number, feature) pairs in order."""
    keys = []
    for number, most_bytes in enumerate(BEGINNINGS):
        words = split_words(texts, PUNCTUATION, fold_case=True, most_bytes=most_bytes)
        feature = ((words.hashes + np.uint64(number)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)
        keys.append(words.text_of_word().astype(np.int64) * FEATURES + feature.astype(np.int64))
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    return keys // FEATURES, keys % FEATURES


def _feature_rows(batches):
    for batch in batches:
        for low, high in text_slices(batch.column(1)):
            text, feature = _features(batch.column(1).slice(low, high - low))
            edges = np.searchsorted(text, np.arange(high - low + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(low, high - low), pa.ListArray.from_arrays(edges, pa.array(feature.astype(np.int32)))],
                names=["toxic", "features"])


def _only(features: np.ndarray):
    """Rows of :func:`_feature_rows` with no features but these."""
    def select(batches):
        for batch in batches:
            lists = batch.column(1)
            values, owner = lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            kept = np.isin(values, features)
            edges = np.searchsorted(owner[kept], np.arange(len(lists) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(edges, pa.array(values[kept]))], names=["toxic", "features"])

    return select


@dataclass
class ToxicityModel:
    """Averaged linear classifiers: an intercept and weights of the telling features."""

    intercept: float
    features: np.ndarray
    weights: np.ndarray


def _telling(rows: DataFrame, positive: int, unlabelled: int, most: int) -> np.ndarray:
    """Features clearly more frequent in toxic than in unlabelled text, at most ``most``, in order."""
    counts = (rows.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
              .agg(F.count_if("toxic").alias("p"), F.count_if(~F.col("toxic")).alias("u")))
    expected = positive * (F.col("u") + 0.5) / (unlabelled + 1)
    surprise = (F.col("p") - expected) / F.sqrt(expected + 1)
    best = counts.filter((surprise > 3) & (F.col("p") >= 3)).orderBy(surprise.desc(), "feature").limit(most)
    return np.sort(np.array([r["feature"] for r in best.select("feature").collect()], np.int64))


def _matrix(rows: list[np.ndarray], features: np.ndarray) -> np.ndarray:
    out = np.zeros((len(rows), len(features)), np.float32)
    for i, row in enumerate(rows):
        out[i, np.searchsorted(features, row)] = 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _train(positive: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int,
           steps: int = 150, rate: float = 0.1, decay: float = 1e-4) -> tuple[float, np.ndarray]:
    """Adam on the non-negative risk with the logistic loss, over a random four fifths of the rows."""
    rng = np.random.default_rng(seed)
    p = positive[rng.permutation(len(positive))[: max(1, len(positive) * 4 // 5)]]
    u = unlabelled[rng.permutation(len(unlabelled))[: max(1, len(unlabelled) * 4 // 5)]]
    weights = np.zeros(p.shape[1] + 1, np.float32)
    weights[0] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        at_p, at_u = p @ weights[1:] + weights[0], u @ weights[1:] + weights[0]
        negative_risk = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        if negative_risk >= 0:
            on_p, on_u = np.full(len(p), -prior, np.float32), _sigmoid(at_u)
        else:  # undo the overfitting instead of following it
            on_p, on_u = prior * _sigmoid(at_p), -_sigmoid(at_u)
        on_p, on_u = on_p / len(p), on_u / len(u)
        gradient = np.append(on_p.sum() + on_u.sum(), on_p @ p + on_u @ u + decay * weights[1:]).astype(np.float32)
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return float(weights[0]), weights[1:]


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_positive: int = 4000, most_unlabelled: int = 8000,
                 most_features: int = 1000, classifiers: int = 3, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic") -> ToxicityModel:
    """Fit on bounded samples of toxic and of unlabelled documents outside the held-out fold.

    The class prior is the share of toxic labels among training labels.
    Without a toxic example every score is that share.
    """
    known = training_labels(labels, label_col, id_col)
    shares = known.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    prior = (shares[1] + 0.5) / (shares[0] + 1)
    toxic = sample(known.filter("label = 1").select("id"), most_positive).withColumn("toxic", F.lit(True))
    others = sample(docs.filter(~held_out(id_col) & F.col(id_col).isNotNull())
                    .select(F.col(id_col).alias("id")), most_unlabelled).withColumn("toxic", F.lit(False))
    texts = with_text(docs, toxic.unionByName(others), id_col, text_col).select("toxic", "text")
    path = run_dir(docs.sparkSession, "toxicity-features")
    texts.mapInArrow(_feature_rows, "toxic boolean, features array<int>").write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    none = ToxicityModel(float(np.log(prior / (1 - prior))), np.empty(0, np.int64), np.empty(0))
    if len(sizes) < 2:
        return none
    chosen = _telling(rows, sizes[True], sizes[False], most_features)
    if not len(chosen):
        return none
    # Only chosen features leave the tasks, so that what arrives here does not grow with the texts.
    kept = rows.mapInArrow(_only(chosen), rows.schema).repartition(1).sortWithinPartitions("toxic", "features").toArrow()
    lists = [x.values.to_numpy() for x in kept["features"]]
    unlabelled, positive = lists[: sizes[False]], lists[sizes[False] :]
    p, u = _matrix(positive, chosen), _matrix(unlabelled, chosen)
    trained = [_train(p, u, prior, seed) for seed in range(classifiers)]
    return ToxicityModel(float(np.mean([t[0] for t in trained])), chosen, np.mean([t[1] for t in trained], axis=0))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id and ``score``, the probability that the whole text is toxic.

    Null and empty texts have no features and get the score of the intercept,
    repeated rows get equal scores, an empty table gives no rows, other columns
    are ignored.
    """
    weights = np.zeros(FEATURES, np.float32)
    weights[model.features] = model.weights
    shared, intercept = docs.sparkSession.sparkContext.broadcast(weights), model.intercept

    def score(batches):
        for batch in batches:
            for low, high in text_slices(batch.column(1)):
                text, feature = _features(batch.column(1).slice(low, high - low))
                total = np.bincount(text, shared.value[feature], minlength=high - low)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array(_sigmoid(total + intercept))], names=["id", "score"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(score, f"id {texts.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)
