"""Text quality from a byte-level convolutional network, trained and run in numpy.

A text is read as bytes in overlapping chunks that cover all of it.  Learned
filters slide over the bytes of each chunk; the strongest response of every
filter is the chunk's description.  The mean and the maximum over the chunks
are combined into one probability that the text is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from burstwatch.llm.bytescan import column_bytes, slices
from burstwatch.workspace import passing_tables

#: Bytes in half a chunk; neighbouring chunks share one half.
HALF_CHUNK = 256
WIDTH, STRIDE, EMBEDDING, FILTERS = 8, 2, 4, 24
PADDING = 256
#: At most this many labelled texts, and bytes of them, are used for training, chosen by a hash of the id.
MAX_TRAINING_TEXTS = 6000
MAX_TRAINING_BYTES = 48 << 20


@dataclass
class Network:
    """Weights: byte embedding, filters with biases, and the final combination."""

    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def parts(self) -> list[np.ndarray]:
        return [self.embedding, self.filters, self.bias, self.weights, self.offset]


def new_network(seed: int) -> Network:
    random = np.random.default_rng(seed)
    embedding = random.normal(0, 0.5, (257, EMBEDDING)).astype(np.float32)
    embedding[PADDING] = 0
    return Network(
        embedding,
        random.normal(0, (2 / (WIDTH * EMBEDDING)) ** 0.5, (WIDTH * EMBEDDING, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        random.normal(0, 0.1, 2 * FILTERS).astype(np.float32),
        np.zeros(1, np.float32),
    )


def padded(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts laid out on whole halves of chunks, and where each text's halves start."""
    halves = np.concatenate(([0], np.cumsum((np.diff(bounds) + WIDTH + HALF_CHUNK - 1) // HALF_CHUNK)))
    out = np.full(int(halves[-1]) * HALF_CHUNK + WIDTH, PADDING, np.int16)
    shift = halves[:-1] * HALF_CHUNK - bounds[:-1]
    out[np.arange(len(data)) + np.repeat(shift, np.diff(bounds))] = data
    return out, halves


def windows(codes: np.ndarray, embedding: np.ndarray) -> np.ndarray:
    """One row of WIDTH embedded bytes for every STRIDE-th byte."""
    flat = np.ascontiguousarray(embedding[codes]).reshape(-1)
    count = (len(codes) - WIDTH) // STRIDE
    step = flat.itemsize
    return np.lib.stride_tricks.as_strided(flat, (count, WIDTH * EMBEDDING), (STRIDE * EMBEDDING * step, step))


def responses(network: Network, codes: np.ndarray, block: int = 128) -> Iterator[np.ndarray]:
    """Each filter's response to every window of every half of a chunk, a few halves at a time."""
    count = len(codes) // HALF_CHUNK
    for first in range(0, count, block):
        last = min(count, first + block)
        part = codes[first * HALF_CHUNK : last * HALF_CHUNK + WIDTH]
        yield (windows(part, network.embedding) @ network.filters).reshape(last - first, HALF_CHUNK // STRIDE, FILTERS)


def half_maxima(network: Network, codes: np.ndarray) -> np.ndarray:
    """The strongest response of each filter in every half of a chunk."""
    return np.maximum(np.concatenate([found.max(axis=1) for found in responses(network, codes)]) + network.bias, 0)


def chunk_maxima(halves: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join each half with the next one of its text; also says which of the two was larger."""
    following = np.minimum(np.arange(1, len(halves) + 1), len(halves) - 1)
    last = starts[1:] - 1
    following[last] = last
    later = halves[following] > halves
    return np.where(later, halves[following], halves), np.where(later, following[:, None], np.arange(len(halves))[:, None])


def combined(chunks: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Mean and maximum of each text's chunks."""
    mean = np.add.reduceat(chunks, starts[:-1], axis=0) / np.diff(starts)[:, None]
    return np.concatenate([mean, np.maximum.reduceat(chunks, starts[:-1], axis=0)], axis=1)


def probabilities(network: Network, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    codes, starts = padded(data, bounds)
    chunks, _ = chunk_maxima(half_maxima(network, codes), starts)
    return 1 / (1 + np.exp(-(combined(chunks, starts) @ network.weights + network.offset)))


def train(texts: list[bytes], labels: np.ndarray, seed: int = 7, rounds: int = 8, batch: int = 32) -> Network:
    """Fit the network by stochastic gradient descent (Adam) on log loss."""
    network, random = new_network(seed), np.random.default_rng(seed)
    if not len(texts):
        return network
    moments = [(np.zeros_like(part), np.zeros_like(part)) for part in network.parts()]
    step = 0
    for _ in range(rounds):
        order = random.permutation(len(texts))
        for first in range(0, len(order), batch):
            chosen = order[first : first + batch]
            step += 1
            slopes = gradients(network, [texts[i] for i in chosen], labels[chosen])
            for part, slope, (mean, square) in zip(network.parts(), slopes, moments, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                part -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
            network.embedding[PADDING] = 0
    return network


def gradients(network: Network, texts: list[bytes], labels: np.ndarray) -> list[np.ndarray]:
    """Slopes of the mean log loss for each of the network's parts."""
    bounds = np.concatenate(([0], np.cumsum([len(text) for text in texts])))
    codes, starts = padded(np.frombuffer(b"".join(texts), np.uint8), bounds)
    count, per_half = int(starts[-1]), HALF_CHUNK // STRIDE
    places, strongest = [], []
    for found in responses(network, codes):
        places.append(found.argmax(axis=1))
        strongest.append(np.take_along_axis(found, places[-1][:, None], axis=1)[:, 0])
    best, halves = np.concatenate(places), np.maximum(np.concatenate(strongest) + network.bias, 0)
    chunks, origin = chunk_maxima(halves, starts)
    features = combined(chunks, starts)
    error = (1 / (1 + np.exp(-(features @ network.weights + network.offset))) - labels).astype(np.float32) / len(texts)

    text_of = np.repeat(np.arange(len(texts)), np.diff(starts))
    to_mean, to_max = network.weights[:FILTERS], network.weights[FILTERS:]
    slope = (error / np.diff(starts))[text_of][:, None] * to_mean
    top = chunks == features[text_of, FILTERS:]
    share = top / np.maximum(np.add.reduceat(top.astype(np.float32), starts[:-1], axis=0), 1)[text_of]
    slope = slope + error[text_of][:, None] * to_max * share

    at_half = np.zeros_like(halves)
    columns = np.broadcast_to(np.arange(FILTERS), origin.shape)
    np.add.at(at_half, (origin, columns), slope)
    at_half *= halves > 0
    row = np.arange(count)[:, None] * per_half + best
    filters, embedding = np.zeros_like(network.filters), np.zeros_like(network.embedding)
    for k in range(FILTERS):
        seen = codes[(row[:, k, None] * STRIDE + np.arange(WIDTH)).reshape(-1)]
        filters[:, k] = at_half[:, k] @ network.embedding[seen].reshape(count, -1)
        back = (at_half[:, k, None] * network.filters[:, k]).reshape(-1, EMBEDDING)
        np.add.at(embedding, seen, back)
    return [embedding, filters, at_half.sum(axis=0), features.T @ error, error.sum(keepdims=True)]


def held_out(id_col: Column) -> Column:
    """One text in five, by a checksum of its id, is never used for training."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
        max_texts: int = MAX_TRAINING_TEXTS, max_bytes: int = MAX_TRAINING_BYTES) -> Network:
    """Train on at most `max_texts` labelled texts that aren't held out, each of them whole.

    A text that would bring the sample over `max_bytes` is left out of it.  Rows
    without an id, a label or a text teach nothing.  Without any labelled text
    the network keeps its first weights.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & ~held_out(F.col(id_col))).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
    )
    chosen = known.orderBy(F.xxhash64("id"), "id", "label").limit(max_texts)
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    with passing_tables(docs.sparkSession) as save:
        found = save(texts.join(F.broadcast(chosen), "id").withColumn("place", F.xxhash64("id")), "training-texts")
        total, places = 0, []
        for place, size in found.groupBy("place").agg(F.sum(F.octet_length("text"))).orderBy("place").collect():
            if total + size <= max_bytes:
                total += size
                places.append((place,))
        sample = docs.sparkSession.createDataFrame(places, "place long")
        rows = found.join(F.broadcast(sample), "place", "left_semi").toPandas().sort_values(["id", "label", "text"])
    return train([bytes(text) for text in rows.text], rows.label.to_numpy(np.float32))


def score(docs: DataFrame, network: Network, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add `score_col`, the probability (0 to 1) that the whole text is good.

    Null and empty texts get the score of an empty text.  All other columns
    stay; one that is already named `score_col` is replaced.
    """
    docs = docs.drop(score_col)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = column_bytes(batch.column(text_col))
            found = [np.zeros(0)] + [
                probabilities(network, data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i]) for i, j in slices(bounds)
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(found), pa.float64())], [*batch.schema.names, score_col]
            )

    return docs.mapInArrow(scored, StructType([*docs.schema.fields, StructField(score_col, DoubleType())]))
