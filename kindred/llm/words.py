"""Helpers for tasks that read whole texts in Arrow batches.

A word is a run of bytes other than the six ASCII blanks (space, tab, line feed,
vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20


def text_slices(
    batches: Iterable[pa.RecordBatch], text_column: int | str, most_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that a slice holds at most ``most_bytes`` of
    text, or one row. Keeps the memory of a task independent of batch sizes."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text_column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array, lower: bool = True) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of ``texts``, the index of each word of each text in
    them, and where each text's words start (one more entry than texts).
    Null texts have no words. ``lower`` lower-cases A-Z only."""
    if texts.offset:  # some Arrow string functions misread arrays that start within a buffer
        texts = texts.take(pa.array(np.arange(len(texts))))
    texts = pc.fill_null(texts.cast(pa.string()), "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    offsets = lists.offsets.to_numpy()
    words = lists.flatten()
    offsets = offsets - offsets[0]
    filled = pc.not_equal(pc.binary_length(words), 0)
    kept_before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False), dtype=np.int64)])
    coded = words.filter(filled).dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), kept_before[offsets]


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every task."""
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the ``n`` words that start at each position; ``n - 1`` fewer
    values than words."""
    out = words[: len(words) - n + 1].copy()
    for k in range(1, n):
        out = mix(out + np.uint64(k)) + words[k : len(words) - n + 1 + k]
    return mix(out)
