"""Document quality from a convolutional network over bytes.

The network reads UTF-8 bytes, so it needs no tokenizer and no language. Each
byte becomes a small learned vector; learned filters of eight bytes slide over
chunks of the text in steps of four, each filter keeps its highest response in
a chunk, and the chunks' verdicts are averaged into one probability. Chunks
overlap by the width that a filter needs, so together they cover the whole
document and no filter position is lost at a seam.

It is fitted with plain numpy on at most TRAINING_ROWS labelled documents. It
sees them as scoring does: whole, with the verdicts of all their chunks
averaged. Scoring then reads every document in tasks that need no shuffle.

Defined cases: a NULL or empty text scores like a text of zero bytes; long
texts are read in blocks of bounded memory; without labelled rows of both
kinds every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactmesh.llm.labels import training_rows

TRAINING_ROWS = 6000

WIDTH, STEP, CHUNK = 8, 4, 512
DIMS, FILTERS, HIDDEN = 8, 48, 16
BLOCK = 512 * CHUNK

#: Chunks that a fitting step holds in memory at once.
STEP_CHUNKS = 1024


def _chunks(data: bytes) -> np.ndarray:
    """Byte chunks, each with the start of the next, padded with zeros."""
    count = max(1, -(-len(data) // CHUNK))
    padded = np.zeros(count * CHUNK + WIDTH - STEP, np.uint8)
    padded[: len(data)] = np.frombuffer(data, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK + WIDTH - STEP)[::CHUNK]


class ByteNetwork:
    """Filters over byte vectors, max-pooled in a chunk, then a small layer that
    also learns from filters which stay silent, as they do where text repeats."""

    def __init__(self, seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        self.weights = {
            "bytes": rng.normal(0, 0.5, (256, DIMS)),
            "filters": rng.normal(0, 0.15, (WIDTH * DIMS, FILTERS)),
            "bias": np.zeros(FILTERS),
            "hidden": rng.normal(0, 0.2, (FILTERS, HIDDEN)),
            "hidden_bias": np.zeros(HIDDEN),
            "out": rng.normal(0, 0.2, HIDDEN),
            "shift": np.zeros(1),
        }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """Each filter's response at each position of each chunk."""
        vectors = self.weights["bytes"][chunks].reshape(len(chunks), -1)
        windows = np.lib.stride_tricks.sliding_window_view(vectors, WIDTH * DIMS, axis=1)[:, :: STEP * DIMS]
        return np.ascontiguousarray(windows).reshape(-1, WIDTH * DIMS) @ self.weights["filters"]

    def layers(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each chunk: the positions at which the filters respond most, how
        active that makes them, and the small layer."""
        found = self.responses(chunks).reshape(len(chunks), -1, FILTERS)
        won = found.argmax(1)
        active = np.maximum(np.take_along_axis(found, won[:, None], 1)[:, 0] + self.weights["bias"], 0)
        return won, active, np.maximum(active @ self.weights["hidden"] + self.weights["hidden_bias"], 0)

    def chunk_logits(self, chunks: np.ndarray) -> np.ndarray:
        return self.layers(chunks)[2] @ self.weights["out"] + self.weights["shift"]

    def gradients(self, texts: list[np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the log loss over whole documents, given by their
        chunks; only the positions that won count. Responses are computed for
        some chunks at a time, since they need most of the memory."""
        w, counts, chunks = self.weights, np.array([len(t) for t in texts]), np.concatenate(texts)
        parts = [self.layers(chunks[at : at + STEP_CHUNKS]) for at in range(0, len(chunks), STEP_CHUNKS)]
        won, active, layer = (np.concatenate(p) for p in zip(*parts))
        means = np.add.reduceat(layer @ w["out"] + w["shift"], np.cumsum([0, *counts[:-1]])) / counts
        error = np.repeat((1 / (1 + np.exp(-means)) - labels) / len(texts) / counts, counts).astype(np.float32)
        into_layer = error[:, None] * w["out"] * (layer > 0)
        into = into_layer @ w["hidden"].T * (active > 0)
        into_bytes, into_filters = np.zeros_like(w["bytes"]), np.zeros_like(w["filters"])
        for at in range(0, len(chunks), STEP_CHUNKS):
            part = slice(at, at + STEP_CHUNKS)
            places = won[part][:, :, None] * STEP + np.arange(WIDTH)
            seen = chunks[part][np.arange(len(places))[:, None, None], places]
            vectors = w["bytes"][seen].reshape(len(places), FILTERS, -1)
            into_filters += np.einsum("cf,cfk->kf", into[part], vectors)
            back = into[part][:, :, None, None] * w["filters"].T.reshape(FILTERS, WIDTH, DIMS)
            for d in range(DIMS):
                into_bytes[:, d] += np.bincount(seen.ravel(), back[..., d].ravel(), 256)
        return {
            "bytes": into_bytes,
            "filters": into_filters,
            "bias": into.sum(0),
            "hidden": active.T @ into_layer,
            "hidden_bias": into_layer.sum(0),
            "out": layer.T @ error,
            "shift": error.sum(keepdims=True),
        }

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, passes: int = 5, batch: int = 32, rate: float = 0.004) -> None:
        """Adam over shuffled batches of documents, the step shrinking to nothing."""
        rng = np.random.default_rng(11)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        steps, total = 0, max(200, passes * -(-len(texts) // batch))
        while steps < total:
            order = rng.permutation(len(texts))
            for at in range(0, len(order), batch):
                steps += 1
                pick = order[at : at + batch]
                for k, g in self.gradients([texts[i] for i in pick], labels[pick]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    step = mean[k] / (1 - 0.9**steps) / (np.sqrt(square[k] / (1 - 0.99**steps)) + 1e-7)
                    self.weights[k] -= np.float32(rate * max(0.02, 1 - steps / total)) * step

    def score(self, text: str | None) -> float:
        """Probability of good quality for a whole text."""
        data = (text or "").encode("utf-8", "surrogatepass")
        logits = [
            self.chunk_logits(_chunks(data[at : at + BLOCK + WIDTH - STEP])[: BLOCK // CHUNK])
            for at in range(0, max(1, len(data)), BLOCK)
        ]
        return float(1 / (1 + np.exp(-np.concatenate(logits).mean())))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ByteNetwork | None:
    """A network fitted on `labels.quality`, or None without rows of both kinds."""
    sample = training_rows(docs, labels, "quality", rows).select("label", "text").toPandas()
    if sample["label"].nunique() < 2:
        return None
    network = ByteNetwork()
    texts = [_chunks(text.encode("utf-8", "surrogatepass")) for text in sample["text"]]
    network.fit(texts, sample["label"].to_numpy(np.float32))
    return network


def quality_score(network: ByteNetwork | None, text: str = "text") -> Column:
    """Column with the probability of good quality."""
    if network is None:
        return F.lit(0.5)
    return _scorer(network.score)(text)


def _scorer(score: Callable[[str | None], float]) -> Callable[[str], Column]:
    @F.pandas_udf(T.DoubleType())
    def scored(texts: pd.Series) -> pd.Series:
        return texts.map(score).astype("float64")

    return scored
