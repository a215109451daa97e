"""Language of every document, by a bidirectional recurrent network over bytes.

The network reads a word byte by byte in both directions with gated recurrent units
and gives a probability of each language at every byte. A document's probabilities
are the mean over all its bytes. Words are read on their own, so a batch runs each
distinct word once and counts it as often as it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.llm.adam import Adam
from kindred.llm.words import split_words, text_slices

UNITS = 8
SEGMENT = 24
STEPS = 500
BATCH = 512
SLICE_BYTES = 16 << 20
READ_TOGETHER = 2048
DOCUMENTS_PER_LANGUAGE = 500
WORDS_PER_DOCUMENT = 60
UNDETERMINED = "und"

Weights = dict[str, np.ndarray]


def byte_matrix(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Words of at most ``SEGMENT`` bytes as rows of a matrix, with their lengths."""
    lengths = np.array([len(w) for w in words], np.int64)
    joined = np.frombuffer(b"".join(words), np.uint8)
    out = np.zeros((len(words), int(lengths.max(initial=1))), np.uint8)
    out[np.arange(out.shape[1]) < lengths[:, None]] = joined
    return out, lengths


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(w: Weights, side: str, data: np.ndarray, inside: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
    """Hidden states after each byte, and what training needs to go back. Rows stand
    still outside their word."""
    state = np.zeros((len(data), UNITS), np.float32)
    states, past = np.empty((data.shape[1], len(data), UNITS), np.float32), []
    for t in range(data.shape[1]) if side == "f" else reversed(range(data.shape[1])):
        table = w["x" + side][data[:, t]]
        gates = _sigmoid(table[:, : 2 * UNITS] + state @ w["h" + side][:, : 2 * UNITS])
        update, reset = gates[:, :UNITS], gates[:, UNITS:]
        new = np.tanh(table[:, 2 * UNITS :] + (reset * state) @ w["h" + side][:, 2 * UNITS :])
        if keep:
            past.append((t, state, update, reset, new))
        state = state + inside[:, t, None] * update * (new - state)
        states[t] = state
    return states, past


def _go_back(w: Weights, side: str, data: np.ndarray, inside: np.ndarray, past: list, into: np.ndarray, g: Weights) -> None:
    """Backpropagation through time; ``into`` has the gradient of each state."""
    later = np.zeros((len(data), UNITS), np.float32)
    hidden = w["h" + side]
    for t, state, update, reset, new in reversed(past):
        later = later + into[t]
        moved = inside[:, t, None] * later
        d_new = moved * update * (1 - new**2)
        d_update = moved * (new - state) * update * (1 - update)
        d_mixed = d_new @ hidden[:, 2 * UNITS :].T
        d_reset = d_mixed * state * reset * (1 - reset)
        d_gates = np.concatenate([d_update, d_reset], axis=1)
        g["h" + side][:, : 2 * UNITS] += state.T @ d_gates
        g["h" + side][:, 2 * UNITS :] += (reset * state).T @ d_new
        order = np.argsort(data[:, t])
        value = data[order, t].astype(int)
        first = np.flatnonzero(np.diff(value, prepend=-1))
        g["x" + side][value[first]] += np.add.reduceat(np.concatenate([d_gates, d_new], axis=1)[order], first, axis=0)
        later = later - moved * update + d_mixed * reset + d_gates @ hidden[:, : 2 * UNITS].T


def _label(w: Weights, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    """Language probabilities at every byte: (bytes, words, languages)."""
    scores = forward @ w["of"] + backward @ w["ob"] + w["bias"]
    scores = np.exp(scores - scores.max(axis=2, keepdims=True))
    return scores / scores.sum(axis=2, keepdims=True)


def train(words: list[bytes], labels: np.ndarray, languages: int, seed: int = 0) -> Weights:
    """Fit the network to words labelled with the language of their document."""
    rng = np.random.default_rng(seed)
    w = {k + s: rng.normal(0, 0.2, (n, 3 * UNITS)).astype(np.float32) for s in "fb" for k, n in (("x", 256), ("h", UNITS))}
    w |= {"of": np.zeros((UNITS, languages), np.float32), "ob": np.zeros((UNITS, languages), np.float32), "bias": np.zeros(languages, np.float32)}
    adam = Adam(w, 0.02)
    for step in range(STEPS):
        chosen = rng.integers(len(words), size=BATCH)
        data, lengths = byte_matrix([words[i] for i in chosen])
        inside = (np.arange(data.shape[1]) < lengths[:, None]).astype(np.float32)
        (ahead, past_f), (back, past_b) = _read(w, "f", data, inside, True), _read(w, "b", data, inside, True)
        wrong = _label(w, ahead, back)
        wrong[:, np.arange(BATCH), labels[chosen]] -= 1
        wrong *= inside.T[:, :, None] / inside.sum()
        g = {k: np.zeros_like(v) for k, v in w.items()}
        g["of"], g["ob"], g["bias"] = np.tensordot(ahead, wrong, ((0, 1), (0, 1))), np.tensordot(back, wrong, ((0, 1), (0, 1))), wrong.sum(axis=(0, 1))
        _go_back(w, "f", data, inside, past_f, wrong @ w["of"].T, g)
        _go_back(w, "b", data, inside, past_b, wrong @ w["ob"].T, g)
        adam.step(g, step / STEPS)
    return w


def sum_over_bytes(w: Weights, words: list[bytes]) -> np.ndarray:
    """Each word's language probabilities, summed over its bytes. Longer words are
    read in segments."""
    parts = [(i, word[at : at + SEGMENT]) for i, word in enumerate(words) for at in range(0, len(word), SEGMENT)]
    parts.sort(key=lambda p: len(p[1]))
    out = np.zeros((len(words), len(w["bias"])), np.float32)
    for at in range(0, len(parts), READ_TOGETHER):
        owner, part = zip(*parts[at : at + READ_TOGETHER])
        data, lengths = byte_matrix(list(part))
        inside = (np.arange(data.shape[1]) < lengths[:, None]).astype(np.float32)
        labels = _label(w, _read(w, "f", data, inside)[0], _read(w, "b", data, inside)[0])
        np.add.at(out, np.array(owner), np.einsum("tnl,nt->nl", labels, inside))
    return out


def fit_language_model(
    labelled: DataFrame, text_column: str = "text", language_column: str = "lang", id_column: str = "doc_id",
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE, words_per_document: int = WORDS_PER_DOCUMENT,
) -> tuple[list[str], Weights]:
    """Train on a sample: about ``documents_per_language`` random documents of each
    language and ``words_per_document`` random words of each. Rows without a text or
    a language are passed over. Without any labelled row no language is learned."""
    drawn = F.xxhash64(*[F.col(f"`{c}`") for c in dict.fromkeys((id_column, text_column))])  # copies of a text are drawn each on their own
    rows = labelled.select(F.col(language_column).alias("lang"), F.col(text_column).alias("text"), drawn.alias("drawn")).where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return [], {}
    rates = F.create_map(*[F.lit(x) for k in languages for x in (k, documents_per_language / counts[k])])
    picked = rows.where(F.pmod("drawn", F.lit(1 << 20)) < rates[F.col("lang")] * (1 << 20))
    words = F.filter(F.split(F.lower("text"), r"\s+"), lambda x: x != "")
    sample = picked.select("lang", F.slice(F.shuffle(words, 5), 1, words_per_document).alias("words")).collect()
    pairs = sorted((w.encode()[:SEGMENT], languages.index(r["lang"])) for r in sample for w in r["words"])
    if not pairs:
        return [], {}
    return languages, train([w for w, _ in pairs], np.array([k for _, k in pairs]), len(languages))


def identify_languages(documents: DataFrame, languages: list[str], weights: Weights, text_column: str = "text") -> DataFrame:
    """``documents`` with the struct column ``language``: ``code`` and ``score`` (mean
    probability over the text's bytes). Texts that are null or have no letter are
    ``und`` with score 0, as are all texts if no language was learned."""

    @F.pandas_udf("code string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for series in batches:
            yield _predict(pa.array(series, pa.large_string(), from_pandas=True), languages, weights).to_pandas()

    return documents.withColumn("language", predict(F.col(text_column).cast("string")))


def _predict(texts: pa.Array, languages: list[str], weights: Weights) -> pa.Table:
    codes, scores = [], []
    for part in text_slices([pa.RecordBatch.from_arrays([texts], names=["text"])], 0, SLICE_BYTES):
        texts = part.column(0).take(pa.array(np.arange(part.num_rows)))
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        words, at, starts = split_words(pc.utf8_lower(texts))
        sums = np.zeros((part.num_rows, max(1, len(languages))))
        if languages and len(at):
            per_word = sum_over_bytes(weights, words.cast(pa.binary()).to_pylist())
            filled = np.flatnonzero(np.diff(starts))
            sums[filled] = np.add.reduceat(per_word[at], starts[filled], axis=0)
        share = sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)
        known = lettered & bool(languages)
        codes += [languages[k] if ok else UNDETERMINED for k, ok in zip(share.argmax(axis=1), known)]
        scores += np.where(known, share.max(axis=1), 0.0).clip(0, 1).tolist()
    return pa.table({"code": pa.array(codes, pa.string()), "score": pa.array(scores, pa.float64())})


def crc_remainder(id_column: str, divisor: int) -> Column:
    """A fixed split of documents by the CRC-32 of their id as text."""
    return F.crc32(F.col(id_column).cast("string")) % divisor
