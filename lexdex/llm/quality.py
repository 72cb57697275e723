"""Text quality by a small convolutional network over bytes.

The network looks at chunks of 512 bytes that overlap by half and cover the whole
text.  In each chunk, learned filters slide byte by byte over eight at a time, and each
filter's strongest response counts.  A chunk's responses give one value; the mean
and the lowest value of all chunks make the probability, so a bad passage shows
however long the text around it is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .labelled import fit_logistic, labelled_sample
from .words import text_bytes

#: Labelled texts that a model is fitted on, at most, and chunks that are taken from each.
SAMPLE_TEXTS = 6_000
CHUNKS_OF_TEXT = 3

CHUNK, HALF, WIDTH, DEPTH, FILTERS = 512, 256, 8, 8, 32
#: Bytes that pass through the network at once.
BLOCK = 1 << 15


@dataclass
class ByteNetwork:
    """``codes`` of bytes, ``filters`` over WIDTH bytes, and the ``weights`` that sum up a chunk."""

    codes: np.ndarray
    filters: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    constant: float

    def responses(self, data: np.ndarray) -> np.ndarray:
        """The strongest response of every filter in every half chunk; ``data`` has whole halves and WIDTH - 1 bytes more."""
        codes, steps = self.codes[data], WIDTH // 2
        filters = self.filters.reshape(steps, 2 * DEPTH, FILTERS).transpose(1, 0, 2).reshape(2 * DEPTH, -1)
        strongest = []
        # Windows that begin at even places are made of pairs of bytes, and so are those at odd places.
        for pairs in (codes[:-1].reshape(-1, 2 * DEPTH), codes[1:].reshape(-1, 2 * DEPTH)):
            parts = pairs @ filters
            n = len(pairs) - steps + 1
            out = parts[:n, :FILTERS].copy()
            for k in range(1, steps):
                out += parts[k : n + k, k * FILTERS : (k + 1) * FILTERS]
            strongest.append(out.reshape(-1, HALF // 2, FILTERS).max(axis=1))
        return np.maximum(np.maximum(*strongest) + self.offsets, 0)

    def chunk_values(self, data: np.ndarray) -> np.ndarray:
        """The value of every chunk of one text; a short text is one chunk, filled up with blanks."""
        halves = max(2, -(-len(data) // HALF))
        padded = np.full(halves * HALF + WIDTH - 1, 32, np.uint8)
        padded[: len(data)] = data
        found = np.concatenate([self.responses(padded[i : min(i + BLOCK, halves * HALF) + WIDTH - 1]) for i in range(0, halves * HALF, BLOCK)])
        return np.maximum(found[1:], found[:-1]) @ self.weights + self.constant


def train_network(chunks: np.ndarray, labels: np.ndarray, rounds: int = 6, rate: float = 0.01, seed: int = 1) -> ByteNetwork:
    """Fit a network on chunks (one a row, CHUNK bytes) labelled 0 or 1, by Adam on the logistic loss."""
    random = np.random.default_rng(seed)
    shapes = [(256, DEPTH), (WIDTH * DEPTH, FILTERS), (FILTERS,), (FILTERS,), (1,)]
    values = [(random.standard_normal(s) * scale).astype(np.float32) for s, scale in zip(shapes, (0.5, 0.2, 0, 0.1, 0))]
    mean, spread = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    starts = np.arange(CHUNK - WIDTH + 1)
    windows = starts[:, None] + np.arange(WIDTH)
    step = 0
    for _ in range(rounds):
        order = random.permutation(len(labels))
        for at in range(0, len(order), 64):
            rows = order[at : at + 64]
            codes, filters, offsets, weights, constant = values
            seen = chunks[rows]
            inputs = codes[seen[:, windows]].reshape(len(rows), len(starts), -1)
            found = inputs.reshape(-1, WIDTH * DEPTH) @ filters
            found = found.reshape(len(rows), len(starts), FILTERS)
            best = found.argmax(axis=1)
            pooled = np.maximum(np.take_along_axis(found, best[:, None], 1)[:, 0] + offsets, 0)
            error = 1 / (1 + np.exp(-np.clip(pooled @ weights + constant, -30, 30))) - labels[rows]
            error = (error / len(rows)).astype(np.float32)
            back = error[:, None] * weights * (pooled > 0)
            strongest = inputs[np.arange(len(rows))[:, None], best]
            to_codes = np.zeros_like(codes)
            touched = seen[np.arange(len(rows))[:, None, None], windows[best]]
            np.add.at(to_codes, touched, (back[:, :, None] * filters.T).reshape(*touched.shape, DEPTH))
            slopes = [to_codes, np.einsum("bf,bfk->kf", back, strongest), back.sum(0), error @ pooled, error.sum(keepdims=True)]
            step += 1
            for value, slope, m, v in zip(values, slopes, mean, spread):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope * slope - v)
                value -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    codes, filters, offsets, weights, constant = values
    return ByteNetwork(codes, filters, offsets, weights, float(constant[0]))


def _sampled_chunks(text: Column) -> Column:
    """CHUNKS_OF_TEXT chunks of each text, evenly spread from its begin to its end."""

    @F.arrow_udf("array<binary>")
    def cut(texts: pa.Array) -> pa.Array:
        data, starts = text_bytes(texts)
        rows = []
        for i, j in zip(starts[:-1], starts[1:]):
            places = np.unique(np.linspace(i, max(i, j - CHUNK), CHUNKS_OF_TEXT).astype(np.int64))
            rows.append([data[p : min(p + CHUNK, j)].tobytes().ljust(CHUNK) for p in places])
        return pa.array(rows, pa.list_(pa.binary()))

    return cut(text)


@dataclass(frozen=True)
class QualityModel:
    """A network and how the mean and lowest value of a text's chunks make a probability."""

    network: ByteNetwork
    weights: tuple[float, float, float] = (0.0, 1.0, 0.0)

    def chunk_summary(self, text: Column) -> Column:
        """Mean and lowest value of the chunks of each whole text."""

        @F.arrow_udf("struct<mean:double,least:double>")
        def summary(texts: pa.Array) -> pa.Array:
            data, starts = text_bytes(texts)
            values = [self.network.chunk_values(data[i:j]) for i, j in zip(starts[:-1], starts[1:])]
            return pa.StructArray.from_arrays(
                [pa.array([float(v.mean()) for v in values], pa.float64()), pa.array([float(v.min()) for v in values], pa.float64())], ["mean", "least"]
            )

        return summary(text)

    def score(self, text: Column) -> Column:
        """Probability that a text is good; a null text counts as empty, and an empty one as blank."""
        constant, mean, least = self.weights
        values = self.chunk_summary(text)
        return F.transform(F.array(values), lambda v: 1 / (1 + F.exp(-(constant + mean * v["mean"] + least * v["least"]))))[0]


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", id_column: str = "doc_id", text: str = "text") -> QualityModel:
    """Fit a model on documents that ``labels`` marks 0 or 1: two thirds teach the network, the others how to sum up a text.

    At most SAMPLE_TEXTS labelled documents are read, and CHUNKS_OF_TEXT chunks
    of each come to the driver.  Without labels of both kinds every text gets the
    share of good labels.
    """
    sample = labelled_sample(docs, labels, label, SAMPLE_TEXTS, id_column, text)
    rows = sample.where("fold > 0").select(F.explode(_sampled_chunks(F.col("text"))).alias("chunk"), "label").toArrow()
    chunks = np.frombuffer(b"".join(rows.column("chunk").to_pylist()), np.uint8).reshape(-1, CHUNK)
    model = QualityModel(train_network(chunks, rows.column("label").to_numpy()))
    held = sample.where("fold = 0").select(model.chunk_summary(F.col("text")).alias("v"), "label").select("v.*", "label").collect()
    values = np.array([tuple(r) for r in held], float).reshape(-1, 3)
    return QualityModel(model.network, tuple(float(w) for w in fit_logistic(values[:, :2], values[:, 2])))
