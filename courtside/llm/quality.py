"""Document quality by a small network over pooled random-indexing word vectors.

Random indexing gives every word a fixed sparse random vector. A word's vector adds up
those of the words it stands next to in the training texts, so words of like use get
like vectors, without any matrix to factor. A document is pooled from its words'
vectors; a two-layer network turns that into a probability, calibrated
by a temperature fitted on rows that the network didn't learn from.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.languages import held_out_fold
from courtside.llm.samples import labelled_sample
from courtside.llm.tables import read_table
from courtside.llm.words import WHITE_SPACE, byte_classes, slices_by_bytes, text_bytes, word_spans

#: Labelled documents taken of each label at most.
TRAINING_DOCUMENTS = 2000
#: Words share this many vectors by hash.
VECTORS = 1 << 15
DIMENSIONS = 32
HIDDEN = 32
WINDOW = 2
EPOCHS = 60
#: Documents below this score are rejected.
ACCEPT_FROM = 0.3

_PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_CLASSES = byte_classes(WHITE_SPACE, second=_PUNCTUATION)


def word_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The vector number of every word and run of punctuation, and each text's first."""
    data, offsets = text_bytes(texts)
    _, _, hashes, first = word_spans(data, offsets, _CLASSES)
    return (hashes % np.uint64(VECTORS)).astype(np.int32), first


def word_vectors(slots: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Unit vectors learned from the neighbours of each word; unseen words keep their own random one."""
    rng = np.random.default_rng(5)
    index = rng.choice([-1.0, 0.0, 1.0], (VECTORS, DIMENSIONS), p=[0.125, 0.75, 0.125]).astype(np.float32)
    vectors, text = index.copy(), np.repeat(np.arange(len(first) - 1), np.diff(first))
    for gap in range(1, WINDOW + 1):
        near = text[gap:] == text[:-gap]
        left, right = slots[:-gap][near], slots[gap:][near]
        for d in range(DIMENSIONS):
            vectors[:, d] += np.bincount(left, index[right, d], VECTORS) + np.bincount(right, index[left, d], VECTORS)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """One row per text, pooled over its words.

    It holds the mean vector, the mean of the vectors' absolute values, the mean's length,
    the mean likeness of neighbouring words and the logarithm of the number of words.
    """
    rows, chunk = [], 1 << 16
    for part in slices_by_bytes(texts, 1 << 20):
        slots, first = word_slots(part)
        count, last = np.diff(first), np.zeros(len(slots) + 1, bool)
        last[first[1:] - 1] = True
        total = np.zeros((len(part), 2 * DIMENSIONS + 1), np.float32)
        for at in range(0, len(slots), chunk):
            words = vectors[slots[at : at + chunk + 1]]
            like = np.einsum("ij,ij->i", words[:-1], words[1:])
            words = words[:chunk]
            like = np.append(like, 0)[: len(words)] * ~last[at : at + len(words)]
            edges = np.clip(first - at, 0, len(words))
            full = np.flatnonzero(np.diff(edges))
            for column, values in (
                (slice(0, DIMENSIONS), words),
                (slice(DIMENSIONS, -1), np.abs(words)),
                (slice(-1, None), like[:, None]),
            ):
                total[full, column] += np.add.reduceat(values, edges[full])
        mean = total / np.maximum(count, 1)[:, None]
        length = np.linalg.norm(mean[:, :DIMENSIONS], axis=1, keepdims=True)
        rows.append(np.hstack([mean, length, np.log1p(count)[:, None] / 10]))
    return np.concatenate(rows)


def _scaled(x: np.ndarray, net: dict) -> np.ndarray:
    """Standardized columns, cut at three deviations so that a text of few words can't swamp the network."""
    return np.clip((x - net["center"]) / net["scale"], -3, 3)


def _logits(x: np.ndarray, net: dict) -> np.ndarray:
    return np.maximum(_scaled(x, net) @ net["w1"] + net["b1"], 0) @ net["w2"] + net["b2"]


def _probability(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def train_network(x: np.ndarray, y: np.ndarray) -> dict:
    """Fit the two layers by Adam on four fifths of the rows, then the temperature on the rest."""
    rng = np.random.default_rng(9)
    order = rng.permutation(len(x))
    x, y = x[order], y[order]
    cut = max(1, len(x) * 4 // 5)
    net = {"center": x.mean(axis=0), "scale": x.std(axis=0) + 1e-3}
    weights = {
        "w1": rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)),
        "b1": np.zeros(HIDDEN),
        "w2": rng.normal(0, (1 / HIDDEN) ** 0.5, HIDDEN),
        "b2": np.zeros(1),
    }
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}
    scaled, step = _scaled(x, net), 0
    for _ in range(EPOCHS):
        for batch in np.array_split(rng.permutation(cut), -(-cut // 64)):
            inner = np.maximum(scaled[batch] @ weights["w1"] + weights["b1"], 0)
            error = (_probability(inner @ weights["w2"] + weights["b2"]) - y[batch]) / len(batch)
            back = np.outer(error, weights["w2"]) * (inner > 0)
            slopes = {"w1": scaled[batch].T @ back, "b1": back.sum(axis=0), "w2": inner.T @ error, "b2": error.sum(keepdims=True)}
            step += 1
            for k, g in slopes.items():
                g = g + 3e-3 * weights[k]
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                weights[k] -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    net |= weights
    z, target = _logits(x[cut:], net), y[cut:]
    grid = np.geomspace(0.25, 16, 49)
    loss = [-np.log(np.maximum(_probability(np.where(target == 1, z, -z) / t), 1e-12)).sum() for t in grid]
    return net | {"temperature": grid[int(np.argmin(loss))] if len(target) else np.array(1.0)}


def fit_quality(documents: DataFrame, labels: DataFrame) -> dict | None:
    """The model learned from a bounded sample of ``labels`` (doc_id, label 0 or 1), else None.

    None stands for a sample without both labels. One task fits the sample, which holds the
    rarer label more often than ``labels`` do; ``shift`` restores the balance of all labels.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if rows is None or len(set(rows.column("label").to_pylist())) < 2:
            return
        texts = rows.column("text").combine_chunks()
        vectors = word_vectors(*word_slots(texts))
        good = rows.column("label").to_numpy().astype(float)
        net = train_network(pooled(texts, vectors), good) | {"sampled_odds": good.mean() / (1 - good.mean())}
        np.savez(file := io.BytesIO(), vectors=vectors.astype(np.float16), **net)
        yield pa.RecordBatch.from_arrays([pa.array([file.getvalue()])], ["model"])

    sample = labelled_sample(documents, labels, TRAINING_DOCUMENTS)
    found = sample.repartition(1).sortWithinPartitions(F.xxhash64("text")).mapInArrow(fit, "model binary").collect()
    if not found:
        return None
    good, bad = labels.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    model = dict(np.load(io.BytesIO(found[0].model)))
    return model | {"shift": np.log(good / bad / model["sampled_odds"])}


def quality(text: Column, model: dict | None) -> Column:
    """Probability that a whole text is of good quality; null counts as empty. Without a model it is 0.5."""
    if model is None:
        return F.lit(0.5)
    vectors = model["vectors"].astype(np.float32)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        logits = _logits(pooled(texts, vectors), model) / model["temperature"] + model["shift"]
        return pa.array(_probability(logits).astype(float))

    return score(text)


def trained_quality(documents: DataFrame, labels: DataFrame) -> dict | None:
    """Fit on the rows of ``labels`` (doc_id, quality) outside the held-out fifth."""
    known = labels.filter(~held_out_fold(5, 0)).select("doc_id", F.col("quality").alias("label"))
    return fit_quality(documents.select("doc_id", "text"), known.filter("label IN (0, 1)"))


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (score of at least ACCEPT_FROM) of every row."""
    scored = documents.select(
        "doc_id", held_out_fold(5, 0).alias("held_out"), quality(F.col("text"), trained_quality(documents, labels)).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT_FROM).cast("int"))


def score_quality_query(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every whole document, learned from the labels table."""
    return score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
