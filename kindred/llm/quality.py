"""Text quality of every document, by a convolutional network over bytes.

A text is cut into overlapping chunks that cover all of it. Learned filters slide
over a chunk's bytes, the strongest response of each filter goes through a hidden
layer, and each chunk gets a score. The mean, lowest and highest score of a text's
chunks are combined into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.llm.adam import Adam
from kindred.llm.words import text_slices

CHUNK = 256
STRIDE = 192
WIDTH = 6
CHANNELS = 4
FILTERS = 24
HIDDEN = 16
STEPS = 500
BATCH = 128
DOCUMENTS_PER_LABEL = 600
LONGEST_TEXT = 1 << 17
CHUNKS_PER_DOCUMENT = 12

Weights = dict[str, np.ndarray]


def cut_chunks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Chunks of all texts as rows, padded with 0 at a text's end, and how many each
    text has. An empty text is one chunk of padding."""
    sizes = np.array([len(t) for t in texts], np.int64)
    counts = 1 + np.maximum(0, -(-(sizes - CHUNK) // STRIDE))
    joined = np.frombuffer(b"".join(texts) + bytes(CHUNK), np.uint8)
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = np.repeat(np.cumsum(sizes) - sizes, counts) + within * STRIDE
    inside = np.arange(CHUNK) < (np.repeat(sizes, counts) - within * STRIDE)[:, None]
    return np.where(inside, joined[np.minimum(begin[:, None] + np.arange(CHUNK), len(joined) - 1)], 0).astype(np.uint8), counts


def _windows(w: Weights, chunks: np.ndarray) -> np.ndarray:
    """The input of the filters at every position: (chunks, positions, inputs)."""
    channels = w["bytes"][chunks].reshape(len(chunks), -1)
    view = np.lib.stride_tricks.sliding_window_view(channels, WIDTH * CHANNELS, axis=1)
    return np.ascontiguousarray(view[:, ::CHANNELS])


def _forward(w: Weights, chunks: np.ndarray) -> tuple[np.ndarray, ...]:
    windows = _windows(w, chunks)
    response = windows @ w["filters"]
    strongest = response.argmax(axis=1) if len(chunks) == BATCH else None
    pooled = response.max(axis=1)
    active = np.maximum(pooled + w["lift"], 0)
    hidden = np.maximum(active @ w["hidden"] + w["hidden_bias"], 0)
    return windows, strongest, active, hidden, hidden @ w["out"] + w["out_bias"]


def chunk_scores(w: Weights, chunks: np.ndarray) -> np.ndarray:
    return np.concatenate([_forward(w, chunks[at : at + 100])[-1] for at in range(0, len(chunks), 100)])


def loss_and_gradients(w: Weights, chunks: np.ndarray, labels: np.ndarray) -> tuple[float, Weights]:
    """The mean cross-entropy of a batch of chunks, and its slope for every weight."""
    windows, strongest, active, hidden, score = _forward(w, chunks)
    loss = float(np.mean(np.logaddexp(0, score) - labels * score))
    d_score = (1 / (1 + np.exp(-score)) - labels).astype(score.dtype) / BATCH
    d_hidden = d_score[:, None] * w["out"] * (hidden > 0)
    d_active = d_hidden @ w["hidden"].T * (active > 0)
    row = np.arange(BATCH)[:, None]
    peak = windows[row, strongest]
    g = {"out": hidden.T @ d_score, "out_bias": d_score.sum(), "hidden": active.T @ d_hidden, "hidden_bias": d_hidden.sum(axis=0), "lift": d_active.sum(axis=0)}
    g["filters"] = np.einsum("bfi,bf->if", peak, d_active)
    d_bytes = (d_active[:, :, None] * w["filters"].T).reshape(BATCH, FILTERS, WIDTH, CHANNELS)
    g["bytes"] = np.zeros_like(w["bytes"])
    np.add.at(g["bytes"], chunks[row[:, :, None], strongest[:, :, None] + np.arange(WIDTH)], d_bytes)
    return loss, g


def _train_chunks(chunks: np.ndarray, labels: np.ndarray, rng: np.random.Generator) -> Weights:
    def random(*shape: int) -> np.ndarray:
        return rng.normal(0, (2 / shape[0]) ** 0.5, shape).astype(np.float32)

    w = {"bytes": rng.normal(0, 1, (256, CHANNELS)).astype(np.float32), "filters": random(WIDTH * CHANNELS, FILTERS), "lift": np.zeros(FILTERS, np.float32)}
    w |= {"hidden": random(FILTERS, HIDDEN), "hidden_bias": np.zeros(HIDDEN, np.float32), "out": random(HIDDEN), "out_bias": np.zeros((), np.float32)}
    adam = Adam(w, 0.01)
    for step in range(STEPS):
        chosen = rng.integers(len(chunks), size=BATCH)
        ends = np.where((labels[chosen] == 1) & (rng.random(BATCH) < 0.3), rng.integers(1, CHUNK, BATCH), CHUNK)
        shown = np.where(np.arange(CHUNK) < ends[:, None], chunks[chosen], 0)  # good text stays good when cut short
        g = loss_and_gradients(w, shown, labels[chosen])[1]
        adam.step(g, step / STEPS)
    return w


def _combine(scores: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Mean, lowest and highest chunk score of each text, and a constant."""
    starts = np.cumsum(counts) - counts
    parts = [np.add.reduceat(scores, starts) / counts, np.minimum.reduceat(scores, starts), np.maximum.reduceat(scores, starts)]
    return np.column_stack([np.clip(np.column_stack(parts), -8, 8), np.ones(len(counts))])


def train(texts: list[bytes], labels: np.ndarray, weight: np.ndarray, seed: int = 0) -> Weights:
    """Fit filters to random chunks, each under its text's label, then the combination
    to whole texts. ``weight`` is how many documents each text stands for."""
    rng = np.random.default_rng(seed)
    chunks, counts = cut_chunks(texts)
    owner = np.repeat(np.arange(len(texts)), counts)
    order = rng.permutation(len(owner))
    place = np.empty(len(owner), np.int64)
    by_owner = order[np.argsort(owner[order], kind="stable")]
    place[by_owner] = np.arange(len(owner)) - np.searchsorted(owner, owner)
    used = place < CHUNKS_PER_DOCUMENT
    w = _train_chunks(chunks[used], labels[owner[used]], rng)
    x, fit = _combine(chunk_scores(w, chunks), counts), np.array([1.0, 0, 0, 0])
    for _ in range(25):  # Newton steps of a weighted logistic regression
        p = 1 / (1 + np.exp(-x @ fit))
        slope = x.T @ (weight * (labels - p)) / weight.sum() - 0.01 * fit
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x / weight.sum() + 0.01 * np.eye(4)
        fit = fit + np.linalg.solve(bend, slope)
    return w | {"combine": fit}


def score_texts(w: Weights, texts: list[bytes]) -> np.ndarray:
    """The probability of label 1 for each text."""
    if "share" in w:
        return np.full(len(texts), float(w["share"]))
    chunks, counts = cut_chunks(texts)
    return 1 / (1 + np.exp(-_combine(chunk_scores(w, chunks), counts) @ w["combine"]))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    documents_per_label: int = DOCUMENTS_PER_LABEL,
    longest_text: int = LONGEST_TEXT,
) -> Weights:
    """Train on up to ``documents_per_label`` random documents of each label (1: good,
    0: not). ``labels`` has the label of each id; of texts longer than ``longest_text``
    characters, a random stretch of that length is read.

    The sample is drawn from ``labels``, so that only its ids travel to the texts. Rows
    without an id, a text or a label are passed over; of rows that repeat an id one
    counts. Unless both labels have texts, nothing can be told apart, and every text
    gets the share of label 1 (with one more row of each label) as its score.
    """
    rows = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).where("label in (0, 1) and id is not null")
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    drawn = F.xxhash64(F.lit(1), "id")
    picked = [rows.where(F.col("label") == k).orderBy(drawn, "id").limit(documents_per_label) for k in (0, 1)]
    picked = picked[0].union(picked[1]).groupBy("id").agg(F.max("label").alias("label"))
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).where("text is not null")
    start = F.pmod(drawn, F.greatest(F.length("text") - longest_text, F.lit(0)) + 1).cast("int") + 1
    texts = texts.join(F.broadcast(picked), "id").select("id", "label", F.substring("text", start, F.lit(longest_text)).alias("text"))
    sample = texts.groupBy("id", "label").agg(F.min("text").alias("text")).orderBy("id").collect()
    found = np.array([r["label"] for r in sample], np.int64)
    if len(np.unique(found)) < 2:
        return {"share": np.array((counts.get(1, 0) + 1) / (sum(counts.values()) + 2))}
    stands_for = np.array([counts[0], counts[1]]) / np.bincount(found)
    return train([r["text"].encode() for r in sample], found, stands_for[found])


def quality_of(text: Column, weights: Weights) -> Column:
    """The probability, from 0 to 1, that a text is of good quality. Null texts are
    scored as empty ones."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in batches:
            texts = pa.RecordBatch.from_arrays([pa.array(series, pa.large_string(), from_pandas=True).fill_null("")], names=["text"])
            parts = [score_texts(weights, part.column(0).cast(pa.large_binary()).to_pylist()) for part in text_slices([texts], 0, 1 << 20)]
            yield pd.Series(np.concatenate(parts) if parts else np.empty(0))

    return score(text.cast("string"))
