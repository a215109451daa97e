"""Pack documents into token sequences of one length, with next to no padding.

Documents are dealt out at random and packed in groups of a few million tokens, so
a task's memory does not depend on the table. In a group, the part of a document
that fills whole sequences gets sequences of its own; the rests are packed
first-fit decreasing. A tournament tree over the free room of all bins finds the
first bin that fits in logarithmic time. The emptiest bins are then poured into the
gaps of the others, which cuts at most one document per gap, and the last bin is
cut at powers of two, lengths that need no padding.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.llm.words import SLICE_BYTES, split_words, text_slices

GROUP_TOKENS = 1 << 22
CACHED_WORDS = 1_600_000
MARKS = ".,;:!?*$#%&|"
PIECES = "start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"

_encoders: dict[int, WordEncoder] = {}  # of this worker, by vocabulary


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Indices of ``sizes`` by bin. Larger items come first, and each goes to the
    first bin with room for it."""
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    room = [capacity] * (2 * leaves)  # room[i]: most room in the bins below node i
    bins: list[list[int]] = []
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[item]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        if node - leaves == len(bins):
            bins.append([])
        bins[node - leaves].append(item)
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins


def plan_group(lengths: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the tokens of a group's documents go: (document, start, length,
    sequence, offset) for each piece."""
    whole = lengths // capacity
    pieces = [(d, k * capacity, capacity) for d in np.flatnonzero(whole).tolist() for k in range(int(whole[d]))]
    out = [(d, start, size, s, 0) for s, (d, start, size) in enumerate(pieces)]
    rest = np.flatnonzero(lengths % capacity)
    sizes = lengths[rest] % capacity
    if not len(rest):
        return out
    bins = [[(int(rest[i]), int(whole[rest[i]]) * capacity, int(sizes[i])) for i in b] for b in first_fit_decreasing(sizes, capacity)]
    bins.sort(key=lambda b: -sum(p[2] for p in b))
    full, tail = divmod(int(sizes.sum()), capacity)
    room = [capacity] * full + [1 << k for k in reversed(range(tail.bit_length())) if tail >> k & 1]
    sequence, loose = len(out), []
    free = []
    for target, content in enumerate(bins):
        used = 0
        for d, start, size in content:
            if target < full:
                out.append((d, start, size, sequence + target, used))
                used += size
            else:
                loose.append((d, start, size))
        if target < full and used < capacity:
            free.append((target, used))
    free += [(target, 0) for target in range(full, len(room))]
    gaps = iter(free)
    target, used = next(gaps, (0, 0))
    for d, start, size in loose:
        while size:
            if used == room[target]:
                target, used = next(gaps)
            part = min(size, room[target] - used)
            out.append((d, start, part, sequence + target, used))
            start, size, used = start + part, size - part, used + part
    return out


class WordEncoder:
    """Token ids of words, as bytes, each worked out once per worker.

    The ids of ``word...`` are those of ``word`` and ``...``, as the vocabulary parts
    letters from marks; lower-case ASCII letters need none of its text clean-up.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_str(tokenizer_json)
        self.letters = Tokenizer(self.whole.model)
        self.kind = "H" if self.whole.get_vocab_size() <= 1 << 16 else "I"
        self.known: dict[str, bytes] = {"": b""}

    def _learn(self, tokenizer, words: set[str]) -> None:
        words = [w for w in words if w not in self.known]
        for word, found in zip(words, tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self.known[word] = array(self.kind, found.ids).tobytes()

    def encode(self, words: list[str]) -> list[bytes]:
        if len(self.known) > CACHED_WORDS:
            self.known = {"": b""}
        known, parts, others = self.known, [], set()
        for word in words:
            if word not in known:
                stem = word.rstrip(MARKS)
                if stem.isascii() and stem.isalpha() and stem.islower():
                    parts.append((word, stem, word[len(stem) :]))
                else:
                    others.add(word)
        self._learn(self.letters, {stem for _, stem, _ in parts})
        self._learn(self.whole, others | {marks for _, _, marks in parts})
        for word, stem, marks in parts:
            known[word] = known[stem] + known[marks]
        return [known[word] for word in words]


def _encode(texts: pa.Array, encoder: WordEncoder, end_id: int) -> list[bytes]:
    """Token ids of each text and ``end_id``. Blanks always part tokens, so each
    distinct word is encoded once."""
    lower = not pc.any(pc.match_substring(texts, "<|")).as_py()  # special tokens keep their case
    words, codes, starts = split_words(texts, lower)
    ids = np.array([*encoder.encode(words.to_pylist()), b""], object)[codes]
    end = array(encoder.kind, [end_id]).tobytes()
    return [b"".join(ids[a:b]) + end for a, b in zip(starts[:-1], starts[1:])]


def pack_documents(
    documents: DataFrame,
    tokenizer_json: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = 2048,
) -> DataFrame:
    """Tokenize all texts and pack them into sequences of ``capacity`` tokens.

    ``tokenizer_json`` is the content of a ``tokenizers`` file whose vocabulary drops
    white space, ignores the case of A-Z and parts letters from marks. Each document ends with ``end_id``.
    ``capacity`` must be a power of two.

    Returns one row per piece: the id column, ``start`` (tokens of the document
    before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (in the
    sequence) and ``tokens`` (little-endian unsigned 32-bit ids). Every token lies in
    one piece. Null and empty texts are a lone ``end_id``; repeated rows are packed
    each, in groups of their own, so that copies do not share a sequence; ids may be
    null.
    """
    spark = documents.sparkSession
    vocabulary = spark.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(vocabulary.value)
        if key not in _encoders:
            _encoders[key] = WordEncoder(vocabulary.value)
        encoder = _encoders[key]
        width = array(encoder.kind).itemsize
        for part in text_slices(batches, 1, 2 * SLICE_BYTES):
            ids = _encode(part.column(1).fill_null(""), encoder, end_id)
            copy = pd.DataFrame({"id": part.column(0).to_pandas(), "ids": ids}).groupby(["id", "ids"], dropna=False).cumcount()
            columns = [part.column(0), pa.array(ids, pa.binary()), pa.array([width] * len(ids), pa.int32()), pa.array(copy, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "ids", "width", "copy"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 32
        held, tokens, last = [], 0, 0
        for part in text_slices(_by_copy(batches), 1):
            copy = part.column("copy")[0].as_py()
            if held and (copy != last or tokens >= GROUP_TOKENS):
                yield (rows := _pack_group(held, capacity, sequence))
                sequence, held, tokens = rows.column(4)[-1].as_py() + 1, [], 0
            held.append(part)
            tokens += part.column(1).nbytes // part.column(2)[0].as_py()
            last = copy
        if held:
            yield _pack_group(held, capacity, sequence)

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    encoded = rows.mapInArrow(encode, f"id {kind}, ids binary, width int, copy long")
    dealt = encoded.withColumn("deal", F.xxhash64("id", "ids"))
    dealt = dealt.repartition("deal").sortWithinPartitions("copy", "deal", "id").select("id", "ids", "width", "copy")
    return dealt.mapInArrow(pack, f"id {kind}, {PIECES}").withColumnRenamed("id", id_column)


def _by_copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches where the copy number changes."""
    for batch in batches:
        cuts = np.flatnonzero(np.diff(batch.column("copy").to_numpy())) + 1
        for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            yield batch.slice(start, stop - start)


def _pack_group(held: list[pa.RecordBatch], capacity: int, first_sequence: int) -> pa.RecordBatch:
    table = pa.Table.from_batches(held).combine_chunks()
    width = f"<u{table.column('width')[0].as_py()}"
    ids = [np.frombuffer(x, width) for x in table.column("ids").to_pylist()]
    lengths = np.array([len(x) for x in ids], np.int64)
    plan = sorted(plan_group(lengths, capacity), key=lambda p: p[3:])
    document, start, length, sequence, offset = (np.array(x, np.int64) for x in zip(*plan))
    return pa.RecordBatch.from_arrays(
        [
            table.column("id").combine_chunks().take(pa.array(document)),
            *(pa.array(x) for x in (start, length, lengths[document], sequence + first_sequence, offset)),
            pa.array([ids[d][s : s + n].astype("<u4").tobytes() for d, s, n, _, _ in plan], pa.binary()),
        ],
        names=["id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"],
    )
