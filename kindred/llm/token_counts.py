"""Tokens per document under a unigram vocabulary, without tokenizing each text.

The distinct words of a batch, in sorted order, are a walk through their trie. The
best segmentation of a prefix (highest sum of piece scores) depends on the prefix
alone, so it is computed once and kept on the path to the current node for all
words that share it. The number of pieces at a word's last node is its count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.llm.words import split_words, text_slices

WORD_START = "▁"


def piece_scores(model_path: str) -> dict[str, float]:
    """Log-probabilities for the pieces of a ``sentencepiece`` file that orders them
    by frequency: by Zipf's law the piece of rank r has a share near 1 / r."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    pieces = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces.sort(key=lambda i: -model.get_score(i))
    total = math.log(sum(1 / r for r in range(1, len(pieces) + 1)))
    return {model.id_to_piece(i): -math.log(rank) - total for rank, i in enumerate(pieces, 1)}


def count_pieces(words: list[str], scores: dict[str, float]) -> np.ndarray:
    """Pieces in the best segmentation of each word. Characters outside the
    vocabulary take one piece per UTF-8 byte."""
    longest = max(map(len, scores), default=1)
    unknown = 2 * min(scores.values(), default=-1.0)
    counts = np.zeros(len(words), np.int64)
    best, pieces, before = [0.0], [0], ""
    for at in sorted(range(len(words)), key=words.__getitem__):
        word = words[at]
        shared = len(commonprefix((before, word)))
        del best[shared + 1 :], pieces[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            size = len(word[end - 1].encode())
            top, n = best[end - 1] + unknown * size, pieces[end - 1] + size
            for start in range(max(0, end - longest), end):
                score = scores.get(word[start:end])
                if score is not None and best[start] + score > top:
                    top, n = best[start] + score, pieces[start] + 1
            best.append(top)
            pieces.append(n)
        counts[at], before = pieces[-1], word
    return counts


def count_tokens(documents: DataFrame, scores: dict[str, float], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``documents``: the id column, ``n_words`` and ``n_tokens``.
    Null, empty and blank texts have 0 of both; ids may be null or repeat."""
    vocabulary = documents.sparkSession.sparkContext.broadcast(scores)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 1):
            words, codes, starts = split_words(part.column(1), lower=False)
            counts = count_pieces([WORD_START + w for w in words.to_pylist()], vocabulary.value)
            before = np.concatenate([[0], np.cumsum(counts[codes], dtype=np.int64)])[starts]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(np.diff(starts)), pa.array(np.diff(before))], names=["id", "n_words", "n_tokens"]
            )

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_words long, n_tokens long").withColumnRenamed("id", id_column)
