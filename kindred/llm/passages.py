"""Remove passages that stand more than once in a collection of texts.

A window is a fixed number of consecutive words. To find windows that occur twice
without sending each one on its own, neighbouring windows travel together: the
minimiser of a window is its run of a few words with the smallest hash, and
consecutive windows with the same minimiser form one stretch of text. Equal windows
have equal minimisers, so the stretches are dealt out by minimiser, and each task
counts the windows of complete buckets by sorting.

1. Every task cuts its texts into stretches and sends each different one once, with
   its number of occurrences.
2. The windows of a bucket are sorted; a stretch is returned with a bit for each of
   its windows that occurs elsewhere. Stretches of a bucket that is too large for one
   task are taken apart, and their windows are counted across the cluster.
3. Texts are cut again to find where the returned stretches stand, and lose the words
   under marked windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from kindred.llm.words import hash_words, mix, ngram_hashes, split_words, text_slices
from kindred.workspace import materialize

MINIMISER_WORDS = 5
BUCKET_BYTES = 64 << 20
CHUNK_BYTES = 8 << 20
_PASSAGES = StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept", StringType())])
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    held = 1
    while held < width:
        step = min(held, width - held)
        values = np.minimum(values[:-step], values[step:])
        held += step
    return values


def _window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive words, by joining shorter runs."""
    out, held = mix(words), 1
    while held < width:
        step = min(held, width - held)
        out = mix(out[:-step] * np.uint64(3) + mix(out[step:]))
        held += step
    return out


class Stretches:
    """The stretches of a slice of texts: ``text`` (bytes), ``row`` (of which text),
    ``at`` (first word) and ``bucket``."""

    def __init__(self, texts: pa.Array, words: int):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        vocabulary, codes, starts = split_words(texts, lower=False)
        self.text, self.row, self.at, self.bucket = [], *np.zeros((2, 0), np.int64), np.zeros(0, np.uint64)
        if len(codes) < words:
            return
        data = b"\n".join(texts.cast(pa.large_binary()).to_pylist())
        blank = _BLANK[np.frombuffer(b"\n" + data + b"\n", np.uint8)]
        begin, end = np.flatnonzero(blank[:-1] & ~blank[1:]), np.flatnonzero(~blank[:-1] & blank[1:])
        grams = ngram_hashes(hash_words(vocabulary)[codes], MINIMISER_WORDS)
        ranked = grams >> np.uint64(32) << np.uint64(32) | np.arange(len(grams), dtype=np.uint64)  # ties: the first
        chosen = (_smallest(ranked, words - MINIMISER_WORDS + 1) & np.uint64(2**32 - 1)).astype(np.int64)
        row = np.repeat(np.arange(len(texts)), np.diff(starts))
        window = np.flatnonzero(row[: len(row) - words + 1] == row[words - 1 :])
        if not len(window):
            return
        first = np.flatnonzero(np.diff(chosen[window], prepend=-1))
        last = window[np.append(first[1:], len(window)) - 1] + words - 1
        first = window[first]
        self.text = [data[a:b] for a, b in zip(begin[first].tolist(), end[last].tolist())]
        self.row, self.at, self.bucket = row[first], first - starts[row[first]], grams[chosen[first]]


def _sent(documents: DataFrame, words: int) -> DataFrame:
    """Different stretches of each slice of texts, with their number there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found = Stretches(part.column("text"), words)
            table = pa.table({"bucket": found.bucket.view(np.int64), "stretch": pa.array(found.text, pa.binary())})
            yield from table.group_by(["bucket", "stretch"]).aggregate([([], "count_all")]).rename_columns(["bucket", "stretch", "held"]).to_batches()

    return documents.select("text").mapInArrow(run, "bucket long, stretch binary, held long")


def repeated_windows(stretches: pa.Array, held: np.ndarray, words: int) -> np.ndarray:
    """For each of the different ``stretches``, a bit for each of its windows that
    occurs elsewhere among them or because the stretch itself occurs more than once."""
    vocabulary, codes, starts = split_words(stretches.cast(pa.large_string()), lower=False)
    row = np.repeat(np.arange(len(stretches)), np.diff(starts))
    window = np.flatnonzero(row[: len(row) - words + 1] == row[words - 1 :])
    hashes = _window_hashes(hash_words(vocabulary)[codes], words)[window]
    order = np.argsort(hashes, kind="stable")
    window, hashes = window[order], hashes[order]
    like_last = np.append(False, hashes[1:] == hashes[:-1])
    span = np.arange(words)
    for at in range(0, len(window), 1 << 16):  # an equal hash is a guess until the words are equal
        pair = at + np.flatnonzero(like_last[at : at + (1 << 16)])
        equal = (codes[window[pair][:, None] + span] == codes[window[pair - 1][:, None] + span]).all(axis=1)
        if not equal.all():
            return _repeated_by_words(codes, row, starts, np.sort(window), held, words)
    repeated = like_last | np.append(like_last[1:], False) | (held[row[window]] > 1)
    return _as_bits(window[repeated], row, starts)


def _repeated_by_words(codes: np.ndarray, row: np.ndarray, starts: np.ndarray, window: np.ndarray, held: np.ndarray, words: int) -> np.ndarray:
    """The same for the rare case that different windows have one hash."""
    seen: dict[bytes, int] = {}
    for w in window:
        key = codes[w : w + words].tobytes()
        seen[key] = seen.get(key, 0) + int(held[row[w]])
    repeated = np.array([seen[codes[w : w + words].tobytes()] > 1 for w in window], bool)
    return _as_bits(window[repeated], row, starts)


def _as_bits(window: np.ndarray, row: np.ndarray, starts: np.ndarray) -> np.ndarray:
    bits = np.zeros(len(starts) - 1, np.int64)
    np.bitwise_or.at(bits, row[window], np.int64(1) << (window - starts[row[window]]))
    return bits


def _complete_buckets(batches: Iterator[pa.RecordBatch], most_bytes: int) -> Iterator[tuple[pa.Table, bool]]:
    """Join rows that are sorted by bucket into tables of different stretches, each with
    all stretches of its buckets. A bucket with more than ``most_bytes`` of different
    text comes in pieces, which are marked with True."""
    waiting, size, large = [], 0, None
    for batch in batches:
        if large is not None:
            own = int(np.searchsorted(batch.column("bucket").to_numpy(), large, side="right"))
            yield _different([batch.slice(0, own)]), True
            batch = batch.slice(own)
        if batch.num_rows:
            large = None
            waiting.append(batch)
            size += batch.nbytes
        if size >= min(CHUNK_BYTES, most_bytes):
            last = waiting[-1].column("bucket")[-1]
            table = _different(waiting)
            open_bucket = pc.equal(table.column("bucket"), last)
            yield table.filter(pc.invert(open_bucket)), False
            table = table.filter(open_bucket)
            if table.nbytes > most_bytes:
                yield table, True
                table, large = table.slice(0, 0), last.as_py()
            waiting, size = table.to_batches(), 0
    if waiting:
        yield _different(waiting), False


def _different(batches: list[pa.RecordBatch]) -> pa.Table:
    table = pa.Table.from_batches(batches).group_by(["bucket", "stretch"]).aggregate([("held", "sum")])
    return table.rename_columns(["bucket", "stretch", "held"]).combine_chunks()


def _windows_apart(stretch: bytes, words: int) -> list[bytes]:
    """A 128-bit digest of each window of a stretch."""
    held = stretch.split()
    return [hashlib.blake2b(b" ".join(held[i : i + words]), digest_size=16).digest() for i in range(len(held) - words + 1)]


def _mark_windows(sent: DataFrame, words: int, bucket_bytes: int) -> DataFrame:
    """Stretches with repeated windows: ``bucket``, ``stretch`` (a hash) and ``marks``,
    a bit for each window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, apart in _complete_buckets(batches, bucket_bytes):
            if not table.num_rows:
                continue
            stretches, held = table.column("stretch").chunk(0), table.column("held").to_numpy()
            marks = np.zeros(len(held), np.int64) if apart else repeated_windows(stretches, held, words)
            windows = [_windows_apart(s, words) for s in stretches.to_pylist()] if apart else [None] * len(held)
            columns = {"bucket": table.column("bucket"), "stretch": hash_words(stretches).view(np.int64), "marks": marks, "held": held, "windows": pa.array(windows, pa.list_(pa.binary()))}
            yield from pa.table(columns).filter((marks != 0) | apart).to_batches()

    in_order = sent.repartition("bucket").sortWithinPartitions("bucket")
    marked = materialize(in_order.mapInArrow(run, "bucket long, stretch long, marks long, held long, windows array<binary>"))
    apart = marked.where("windows is not null").select("bucket", "stretch", "held", F.posexplode("windows").alias("at", "window"))
    repeated = apart.groupBy("window").agg(F.sum("held").alias("held")).where("held > 1").select("window")
    apart = apart.join(repeated, "window").groupBy("bucket", "stretch").agg(F.bit_or(F.expr("shiftleft(1L, at)")).alias("marks"))
    return marked.where("windows is null").select("bucket", "stretch", "marks").union(apart)


def _places(texts: DataFrame, words: int) -> DataFrame:
    """Where each stretch stands: ``key`` of its text, and its first word ``at``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found = Stretches(part.column("text"), words)
            key = part.column("key").take(pa.array(found.row))
            stretch = hash_words(pa.array(found.text, pa.binary())).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found.bucket.view(np.int64)), pa.array(stretch), key, pa.array(found.at, pa.int32())], names=["bucket", "stretch", "key", "at"])

    return texts.select("key", "text").mapInArrow(run, "bucket long, stretch long, key struct<a:long,b:long>, at int")


def remove_marked(texts: pa.Array, marks: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Number of words, number of words under marked windows, and the others joined by
    blanks, for each text. ``marks`` lists ``at`` and ``marks`` of its stretches."""
    vocabulary, codes, starts = split_words(texts, lower=False)
    flat = marks.flatten()
    row = np.repeat(np.arange(len(texts)), pc.fill_null(pc.list_value_length(marks), 0).to_numpy(zero_copy_only=False))
    at, bits = (pc.struct_field(flat, name).to_numpy(zero_copy_only=False) for name in ("at", "marks"))
    stretch, bit = np.nonzero(bits.astype(np.int64)[:, None] >> np.arange(63) & 1)
    window = starts[row[stretch]] + at[stretch] + bit
    depth = np.zeros(len(codes) + 1, np.int64)
    np.add.at(depth, window, 1)
    np.add.at(depth, window + words, -1)
    kept = np.cumsum(depth[:-1]) == 0
    ends = np.append(0, np.cumsum(kept))[starts]
    left = pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), vocabulary.take(pa.array(codes[kept])))
    return np.diff(starts), np.diff(starts) - np.diff(ends), pc.binary_join(left, " ")


def drop_repeated_passages(documents: DataFrame, text_column: str = "text", words: int = 35, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Find the words of each text that lie in a window of ``words`` consecutive words
    (5 to 67) which starts anywhere else too, in this or another text.

    Words are separated by ASCII blanks and compared as they are. All windows are
    judged on the texts as given, so no copy of a repeated passage stays. Returns
    ``documents`` and a struct column ``passages`` with ``n_words``, ``n_removed`` and
    ``kept``, the words that stay, joined by single blanks. Null texts have no words;
    texts shorter than a window lose nothing; repeated rows count as repeated texts;
    an empty table stays empty. Stretches with one minimiser that take more than
    ``bucket_bytes`` are not compared in one task.
    """
    if not MINIMISER_WORDS <= words <= MINIMISER_WORDS + 62:
        raise ValueError(f"windows have {MINIMISER_WORDS} to {MINIMISER_WORDS + 62} words")
    text = F.col(f"`{text_column}`").cast("string")
    key = F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b")).alias("key")
    texts = documents.select(text.alias("text"), key)
    marks = materialize(_mark_windows(_sent(texts, words), words, bucket_bytes))
    places = _places(texts, words).join(marks.hint("merge"), ["bucket", "stretch"])
    places = materialize(places.groupBy("key").agg(F.collect_set(F.struct("at", "marks")).alias("marks")))
    whole = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")
    rows = documents.select(whole, text.alias("text"), key).join(places.hint("merge"), "key", "left").select("row", "text", "marks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found = remove_marked(part.column("text"), part.column("marks"), words)
            passages = pa.StructArray.from_arrays([pa.array(x) for x in found], names=["n_words", "n_removed", "kept"])
            yield pa.RecordBatch.from_arrays([part.column("row"), passages], names=["row", "passages"])

    schema = StructType([rows.schema["row"], StructField("passages", _PASSAGES)])
    return rows.mapInArrow(run, schema).select(*[F.col(f"row.`{c}`").alias(c) for c in documents.columns if c != "passages"], "passages")
