"""Log-probability of every document under an n-gram model of the corpus.

Counts of words and word pairs are kept in a log-frequency Bloom filter: a count of
level q is stored as the q elements (n-gram, 1) ... (n-gram, q), and read back by
probing one level after the other until one is missing. The filter goes to all
workers, in portions of bounded size if it is large: each pass over the texts then
notes the levels that its portion holds, and the scores follow from all of them. The
probability of a word mixes the share of its pair in the counts of the
word before it with its own share; words that the corpus lacks share the mass of
the words seen once.

Counting is split by n-gram hash into parts that grow in number with the corpus. Each
part is counted exactly and turned into its own segment of the filter.

A unigram score from exact counts stands beside the model's. Its table is sent to the
workers in shards of bounded size, one pass over the texts for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.llm.words import hash_words, mix, split_words, text_slices
from kindred.workspace import materialize

PART_CHARACTERS = 16_000_000
# Text that a task works on at a time; its arrays take many times as much.
COUNT_BYTES = 8 << 20
SCORE_BYTES = 2 << 20
PROBES = 6
PROBE_STEP = np.uint64(0x9E3779B97F4A7C15)
LEVEL = 2**0.5
PORTION_BYTES = 512 << 20
SHARD_WORDS = 8_000_000
PAIR_TRUST = 2.0
TEXT_END = np.uint64(0x2545F4914F6CDD1D)


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts in a row, and where each text starts. A
    text's tokens are its words, with A-Z in lower case, and one end."""
    words, codes, starts = split_words(texts)
    starts = starts + np.arange(len(starts))
    out = np.full(starts[-1], TEXT_END)
    inside = np.ones(len(out), bool)
    inside[starts[1:] - 1] = False
    out[inside] = hash_words(words)[codes]
    return out, starts


def pair_hashes(tokens: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it; texts begin after an end."""
    before = np.concatenate([[TEXT_END], tokens[:-1]])
    return mix(mix(before) + tokens)


def level_of(counts: np.ndarray) -> np.ndarray:
    """Levels from 1 for counts from 1."""
    return 1 + np.floor(np.log(counts) / np.log(LEVEL) + 1e-9).astype(np.int64)


def count_at(levels: np.ndarray) -> np.ndarray:
    """A count for each level; 0 for level 0."""
    return np.where(levels > 0, LEVEL ** (levels - 1.0), 0.0)


def _before_level(hashes: np.ndarray, level: np.ndarray | int) -> np.ndarray:
    """Where the probes of a level start: each is ``PROBE_STEP`` after the one before it,
    and those of the next level follow."""
    return hashes + np.atleast_1d(level * PROBES).astype(np.uint64) * PROBE_STEP


def _bits(probes: np.ndarray, size: np.ndarray | np.uint64) -> np.ndarray:
    return (mix(probes) % size).astype(np.int64)


def build_segment(hashes: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """A Bloom filter, as packed bits, of each hash at all levels up to its own."""
    size = max(64, int(levels.sum() * PROBES / np.log(2)))
    bits = np.zeros(size + -size % 8, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        probes = _before_level(hashes[levels >= level], level)
        for _ in range(PROBES):
            probes += PROBE_STEP
            bits[_bits(probes, np.uint64(len(bits)))] = True
    return np.packbits(bits, bitorder="little")


class CountFilter(NamedTuple):
    """All segments in a row: ``starts`` (in bytes) has one more entry than parts."""

    data: np.ndarray
    starts: np.ndarray

    def levels(self, hashes: np.ndarray, held: np.ndarray | int = 0) -> np.ndarray:
        """The level of each n-gram: probe until a level is missing. The filter never
        lacks a level that was stored, so those up to ``held`` need no probe."""
        out = np.zeros(len(hashes), np.int64) + held
        part = (hashes % np.uint64(len(self.starts) - 1)).astype(np.int64)
        start, size = self.starts[part], (8 * np.diff(self.starts)).astype(np.uint64)[part]
        left, probes = np.arange(len(hashes)), _before_level(hashes, out + 1)
        while len(left):
            for _ in range(PROBES):
                probes += PROBE_STEP
                bit = _bits(probes, size)
                found = self.data[start + (bit >> 3)] >> (bit & 7).astype(np.uint8) & 1 == 1
                left, probes, start, size = left[found], probes[found], start[found], size[found]
            out[left] += 1
        return out


class Totals(NamedTuple):
    tokens: int
    words: int
    once: int
    mass: float  # of all words, counted as the filter gives them back


def _count(rows: DataFrame, parts: int) -> DataFrame:
    """Occurrences per part and kind (1: words, 2: pairs), added up within each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches, 1, COUNT_BYTES):
            tokens, _ = token_hashes(texts.column(1))
            for kind, hashes in ((1, tokens), (2, pair_hashes(tokens))):
                part = (hashes % np.uint64(parts)).astype(np.int32)
                hashes = hashes[np.argsort(part, kind="stable")]
                cuts = np.concatenate([[0], np.cumsum(np.bincount(part, minlength=parts))])
                found = []
                for a, b in zip(cuts[:-1], cuts[1:]):
                    held, counts = np.unique(hashes[a:b], return_counts=True)
                    found.append((pack_hashes(held // np.uint64(parts), kind), counts.astype("<u4" if kind == 1 else "<u2" if counts.max(initial=0) < 65536 else "<u4").tobytes(), len(held)))
                packed, counts, sizes = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(parts)), pa.array([kind] * parts, pa.int32()), pa.array(packed, pa.binary()), pa.array(counts, pa.binary()), pa.array(sizes, pa.int64())],
                    names=["part", "kind", "hashes", "counts", "size"],
                )

    return rows.mapInArrow(run, "part long, kind int, hashes binary, counts binary, size long")


def pack_hashes(hashes: np.ndarray, kind: int) -> bytes:
    """Hashes as bytes: whole for words, the low 40 bits for pairs, where the filter is
    approximate anyway."""
    return hashes.tobytes() if kind == 1 else hashes.view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def unpack_hashes(data: bytes, kind: int) -> np.ndarray:
    if kind == 1:
        return np.frombuffer(data, np.uint64)
    out = np.zeros((len(data) // 5, 8), np.uint8)
    out[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return out.view(np.uint64).ravel()


def filter_key(hashes: np.ndarray, kind: int, parts: int) -> np.ndarray:
    """What the filter stores for an n-gram: the remainder is its part, as before, and
    the rest has its kind and 40 bits of its hash."""
    return (hashes // np.uint64(parts) & np.uint64((1 << 40) - 1)) * np.uint64(2 * parts) + np.uint64((kind - 1) * parts) + hashes % np.uint64(parts)


def _merge_part(parts: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        part, out, kept = int(rows["part"].iloc[0]), {}, []
        for kind in (1, 2):
            own = rows[rows["kind"] == kind]
            hashes = np.concatenate([np.empty(0, np.uint64), *(unpack_hashes(x, kind) for x in own["hashes"])])
            counts = np.concatenate([np.empty(0, np.int64), *(np.frombuffer(c, f"<u{len(c) // n}").astype(np.int64) for c, n in zip(own["counts"], own["size"]) if n)])
            order = np.argsort(hashes)
            hashes, counts = hashes[order], counts[order]
            first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.empty(0, int)
            hashes, counts = hashes[first], np.add.reduceat(counts, first) if len(first) else counts
            whole = hashes * np.uint64(parts) + np.uint64(part)
            levels = level_of(counts)
            if kind == 1:
                out = {"part": part, "words": whole.tobytes(), "counts": counts.tobytes(), "size": len(counts), "tokens": counts.sum(), "once": (counts == 1).sum(), "mass": count_at(levels).sum()}
            kept.append((filter_key(whole, kind, parts), levels))
        keys, levels = map(np.concatenate, zip(*kept))
        out["filter"] = build_segment(keys, levels).tobytes()
        return pd.DataFrame([out])

    return run


def _read_filter(model: DataFrame, parts: int) -> CountFilter:
    """The segments of some parts; they arrive one task's rows at a time, so that the
    driver holds the filter once."""
    sizes = dict(model.select("part", F.length("filter")).collect())
    starts = np.cumsum([0, *(sizes.get(p, 8) for p in range(parts))])
    data = np.zeros(starts[-1], np.uint8)
    for part, segment in model.select("part", "filter").toLocalIterator():
        data[starts[part] : starts[part + 1]] = np.frombuffer(segment, np.uint8)
    return CountFilter(data, starts)


def _read_words(model: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes in order, and their counts; read as the filter is."""
    size = model.agg(F.sum("size")).first()[0] or 0
    words, known, end = np.empty(size, np.uint64), np.empty(size, np.int64), 0
    for held, counts, n in model.select("words", "counts", "size").toLocalIterator():
        words[end : end + n], known[end : end + n] = np.frombuffer(held, np.uint64), np.frombuffer(counts, np.int64)
        end += n
    if known.max(initial=0) < 1 << 32:
        known = known.astype(np.uint32)
    order = np.argsort(words)
    return words[order], known[order]


def score_documents(
    documents: DataFrame, training: DataFrame, id_column: str = "doc_id", text_column: str = "text", portion_bytes: int = PORTION_BYTES
) -> DataFrame:
    """Score all ``documents`` by what the texts of ``training`` contain.

    Returns ``id``, ``n_tokens`` (words and one end), ``n_known`` (tokens that
    ``training`` holds), ``train_tokens``, ``base_score`` (log10 probability from exact
    word counts with 0.5 added to each) and ``score`` (the model's). Null texts are
    empty: their one token is the end. Rows equal in id and text give one row. Without
    training texts both scores are 0.

    The filter grows with the corpus and holds every word and pair. Workers get about
    ``portion_bytes`` of it at a time, with one pass over the texts for each portion;
    the scores do not depend on that size.
    """
    spark = documents.sparkSession
    rows = training.select(F.lit(0).alias("id"), F.col(text_column).cast("string").alias("text"))
    parts = 8 + int((rows.agg(F.sum(F.length("text"))).first()[0] or 0) // PART_CHARACTERS)
    schema = "part long, words binary, counts binary, size long, tokens long, once long, mass double, filter binary"
    model = materialize(_count(rows, parts).groupBy("part").applyInPandas(_merge_part(parts), schema))
    sums = model.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("tokens", "size", "once", "mass")]).first()
    totals = Totals(*sums)
    portions = -(-(model.agg(F.sum(F.length("filter"))).first()[0] or 0) // portion_bytes) or 1

    def portion(k: int) -> Broadcast:
        return spark.sparkContext.broadcast(_read_filter(model.where(F.col("part") % portions == k), parts))

    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    counts = portion(0) if portions == 1 else None
    shards, passes = -(-totals.words // SHARD_WORDS) or 1, []
    for shard in range(shards):
        table = spark.sparkContext.broadcast(_read_words(model.where(F.col("part") % shards == shard)))
        passes.append(_score_pass(texts, table, counts if shard == 0 else None, totals, parts, shards, shard))
    scored = passes[0]
    for more in passes[1:]:
        scored = scored.union(more)
    whole = [(F.sum(c) * shards / F.count("*")).cast(t).alias(c) for c, t in (("n_tokens", "long"), ("n_known", "long"), ("base_score", "double"), ("score", "double"))]
    scored = scored.groupBy("id", "text_key").agg(*whole)
    if portions > 1:
        levels = []
        for k in range(portions):
            counts = portion(k)
            levels.append(materialize(_level_pass(texts, counts, parts)))
            counts.destroy()
        scored = scored.union(_score_levels(reduce(DataFrame.union, levels), totals))
        scored = scored.groupBy("id", "text_key").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")])
    return scored.select("id", "n_tokens", "n_known", F.lit(totals.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def _score_pass(texts: DataFrame, table, counts, totals: Totals, parts: int, shards: int, shard: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, known = table.value
        for part in text_slices(batches, 1, SCORE_BYTES):
            tokens, starts = token_hashes(part.column(1))
            distinct, at = np.unique(tokens, return_inverse=True)
            own = (distinct % np.uint64(parts)).astype(np.int64) % shards == shard
            place = np.minimum(np.searchsorted(words, distinct), max(0, len(words) - 1))
            held = np.where(words[place] == distinct, known[place], 0) if len(words) else np.zeros(len(distinct))
            base = np.where(own, np.log10((held + 0.5) / (totals.tokens + 0.5 * (totals.words + 1))), 0.0)
            score = token_scores(*token_levels(tokens, distinct, at, held, counts.value, parts), totals) if counts and totals.tokens else np.zeros(len(tokens))
            columns = [np.diff(starts) * (shard == 0), *(np.add.reduceat(x, starts[:-1]) for x in ((held > 0)[at].astype(np.int64), base[at] * (totals.tokens > 0), score))]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), *map(pa.array, columns)], names=["id", "text_key", "n_tokens", "n_known", "base_score", "score"])

    rows = texts.withColumn("text_key", F.xxhash64("text"))
    return rows.mapInArrow(run, "id long, text_key long, n_tokens long, n_known long, base_score double, score double")


def _level_pass(texts: DataFrame, counts: Broadcast, parts: int) -> DataFrame:
    """The levels that one portion of the filter holds: for each text a byte for every
    token, then one for every pair."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 1, SCORE_BYTES):
            tokens, starts = token_hashes(part.column(1))
            distinct, at = np.unique(tokens, return_inverse=True)
            words = counts.value.levels(filter_key(distinct, 1, parts))[at].astype(np.uint8)
            different, same = np.unique(pair_hashes(tokens), return_inverse=True)
            pairs = counts.value.levels(filter_key(different, 2, parts))[same].astype(np.uint8)
            levels = [words[a:b].tobytes() + pairs[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(levels, pa.binary())], names=["id", "text_key", "levels"])

    return texts.withColumn("text_key", F.xxhash64("text")).mapInArrow(run, "id long, text_key long, levels binary")


def _score_levels(levels: DataFrame, totals: Totals) -> DataFrame:
    """Scores from the levels of all portions. Each n-gram is in one of them, so the
    highest level is its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for held in batch.column(2):
                both = np.max([np.frombuffer(x.as_buffer(), np.uint8) for x in held.values], axis=0)
                scores.append(token_scores(*both.astype(np.int64).reshape(2, -1), totals).sum())
            none = np.zeros(len(scores), np.int64)
            columns = [none, none, none.astype(float), np.array(scores, float)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, columns)], names=["id", "text_key", "n_tokens", "n_known", "base_score", "score"])

    rows = levels.groupBy("id", "text_key").agg(F.collect_set("levels").alias("levels"))
    return rows.mapInArrow(run, "id long, text_key long, n_tokens long, n_known long, base_score double, score double")


def token_levels(
    tokens: np.ndarray, distinct: np.ndarray, at: np.ndarray, known: np.ndarray, counts: CountFilter, parts: int
) -> tuple[np.ndarray, np.ndarray]:
    """The levels of each token and of its pair with the one before it. ``known`` has the
    exact counts of the ``distinct`` tokens, or 0. Pairs with an unknown word are not looked
    up, repeated ones only once."""
    stored = np.where(known > 0, level_of(np.maximum(known, 1)), 0)
    words = counts.levels(filter_key(distinct, 1, parts), stored)[at]
    pairs = np.zeros(len(tokens), np.int64)
    likely = np.flatnonzero((np.roll(words, 1) > 0) & (words > 0))
    different, same = np.unique(pair_hashes(tokens)[likely], return_inverse=True)
    pairs[likely] = counts.levels(filter_key(different, 2, parts))[same]
    return words, pairs


def token_scores(words: np.ndarray, pairs: np.ndarray, totals: Totals) -> np.ndarray:
    """The model's log10 probability of each token after the one before it, from their
    levels. The last token is an end, which also stands before the first."""
    alone = count_at(words)
    unseen = (totals.once + 0.5) / (totals.tokens + 1)
    share = np.where(alone > 0, (1 - unseen) * alone / totals.mass, unseen)
    before = np.roll(alone, 1)
    pair = np.where((before > 0) & (alone > 0), count_at(pairs), 0.0)
    trust = before / (before + PAIR_TRUST) * 0.5
    return np.log10(trust * np.minimum(1, pair / np.maximum(before * LEVEL, 1)) + (1 - trust) * share)
