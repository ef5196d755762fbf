"""A byte-level convolutional network that scores the quality of whole documents.

The UTF-8 bytes of a text are cut into overlapping chunks that cover all of it.
Learned filters slide over every chunk, each filter keeps its strongest response
in a chunk, and the mean of these maxima over the chunks passes one hidden layer
to become a probability.  The network is plain numpy: a filter is a table of
weights by position and byte, so a response is a sum of table rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuerec.llm.worker_memory import keep

CHUNK_BYTES, CHUNK_STEP = 256, 250  # neighbours share as many bytes as a filter is wide
FILTERS, WIDTH, HIDDEN = 16, 6, 12
TRAINING_DOCUMENTS = 4_000  # the most labelled rows that the network is fitted on
CHUNKS_AT_ONCE = 64
EPOCHS = 7
ACCEPT_SCORE = 0.7


@dataclass
class QualityNetwork:
    """Weights: filters (WIDTH, 256, FILTERS) and the layers after pooling."""

    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """Response of each filter at each position of each chunk."""
        steps = CHUNK_BYTES - WIDTH + 1
        response = self.filters[0].take(chunks[:, :steps], axis=0)
        for i in range(1, WIDTH):
            response += self.filters[i].take(chunks[:, i:i + steps], axis=0)
        return response

    def strongest(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of each filter in each chunk, and its position there."""
        best, places = [], []
        for at in range(0, len(chunks), CHUNKS_AT_ONCE):
            response = self.responses(chunks[at:at + CHUNKS_AT_ONCE])
            places.append(response.argmax(axis=1))
            best.append(np.take_along_axis(response, places[-1][:, None, :], axis=1)[:, 0, :])
        return np.maximum(np.concatenate(best) + self.filter_bias, 0), np.concatenate(places)

    def pool(self, chunks: np.ndarray) -> np.ndarray:
        """Strongest response of each filter in each chunk."""
        return np.maximum(self.responses(chunks).max(axis=1) + self.filter_bias, 0)

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        """Probability of good quality from the mean pooled responses of documents."""
        hidden = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        return 1 / (1 + np.exp(-np.clip(hidden @ self.out + self.out_bias, -30, 30)))

    def score(self, text: str | None) -> float:
        """Score of a whole text; a null text scores as an empty one."""
        chunks = text_chunks(text)
        total = np.zeros(FILTERS)
        for at in range(0, len(chunks), CHUNKS_AT_ONCE):
            total += self.pool(chunks[at:at + CHUNKS_AT_ONCE]).sum(axis=0)
        return float(self.probability(total / len(chunks)))


def text_chunks(text: str | None) -> np.ndarray:
    """Overlapping chunks over all bytes of a text, the last one padded with zero bytes.

    The filters see the padding, which tells a short text from a poor one.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    count = max(1, -(-(len(data) - (CHUNK_BYTES - CHUNK_STEP)) // CHUNK_STEP))
    padded = np.pad(data, (0, count * CHUNK_STEP + CHUNK_BYTES - CHUNK_STEP - len(data)))
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK_BYTES)[::CHUNK_STEP]


def _untrained(draw: np.random.Generator) -> QualityNetwork:
    return QualityNetwork(draw.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS),
                          draw.normal(0, 0.4, (FILTERS, HIDDEN)), np.zeros(HIDDEN),
                          draw.normal(0, 0.4, HIDDEN), np.zeros(()))


def train(texts: list[str | None], labels: list[int], epochs: int = EPOCHS, seed: int = 5) -> QualityNetwork:
    """Fit the network by Adam on the cross entropy, both labels weighing the same in total."""
    draw = np.random.default_rng(seed)
    network = _untrained(draw)
    chunks, label = [text_chunks(t) for t in texts], np.asarray(labels, float)
    weight = np.where(label == 1, 0.5 / max(label.mean(), 1e-9), 0.5 / max(1 - label.mean(), 1e-9))
    names = list(vars(network))
    moments = {k: [np.zeros_like(getattr(network, k)) for _ in range(2)] for k in names}
    step = 0
    for epoch in range(epochs):
        rate = 0.01 * (1 - epoch / epochs) + 0.0005
        for batch in np.array_split(draw.permutation(len(chunks)), max(1, len(chunks) // 32)):
            step += 1
            gradients = _gradients(network, [chunks[i] for i in batch], label[batch], weight[batch])
            for k, g in zip(names, gradients):
                first, second = moments[k]
                first += 0.1 * (g - first)
                second += 0.01 * (g * g - second)
                change = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
                setattr(network, k, (getattr(network, k) - change).astype(getattr(network, k).dtype))
    return network


def _gradients(network: QualityNetwork, documents, label, weight) -> list[np.ndarray]:
    """Gradients of the weights, in the order of the network's fields."""
    pooled, seen = np.zeros((len(documents), FILTERS)), []
    for i, chunks in enumerate(documents):
        best, at = network.strongest(chunks)
        pooled[i] = best.mean(axis=0)
        seen.append((chunks, best, at))
    hidden = np.maximum(pooled @ network.hidden + network.hidden_bias, 0)
    error = (network.probability(pooled) - label) * weight / len(label)
    to_hidden = error[:, None] * network.out * (hidden > 0)
    to_pooled = to_hidden @ network.hidden.T
    filters, bias = np.zeros_like(network.filters), np.zeros(FILTERS)
    every = np.arange(FILTERS)
    for (chunks, best, at), g in zip(seen, to_pooled):
        share = (best > 0) * g / len(chunks)
        bias += share.sum(axis=0)
        for i in range(WIDTH):
            np.add.at(filters[i], (np.take_along_axis(chunks, at + i, axis=1), every[None, :]), share)
    return [filters, bias, pooled.T @ to_hidden, to_hidden.sum(axis=0), hidden.T @ error, error.sum()]


def held_out(id_column: Column) -> Column:
    """Whether a document's label is kept from training: a quarter of all ids, by checksum."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_quality_network(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                        text_column: str = "text", label_column: str = "quality") -> QualityNetwork:
    """Train on at most TRAINING_DOCUMENTS labelled rows that are not held out, picked by a hash of the id.

    Rows without an id or a label are left out.  Without any labelled row the
    network stays untrained and its scores mean nothing, so that is an error unless
    there are no documents to score either.
    """
    marked = labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"))
    picked = (marked.where(F.col("label").isin(0, 1) & F.col("id").isNotNull() & ~held_out(F.col("id")))
              .dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(TRAINING_DOCUMENTS))
    rows = (documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .join(F.broadcast(picked), "id").dropDuplicates(["id"]).toPandas().sort_values("id"))
    if rows.empty and documents.isEmpty():
        return _untrained(np.random.default_rng(0))
    if rows.empty:
        raise ValueError("no labelled documents to train on")
    return train(rows["text"].tolist(), rows["label"].tolist())


def quality_score(network: QualityNetwork, text: Column) -> Column:
    """Score from 0 to 1 of a text column; higher means likelier good."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        keep(("quality",), bool)
        return pa.array([network.score(t.as_py()) for t in texts], pa.float64())

    return score(text)
