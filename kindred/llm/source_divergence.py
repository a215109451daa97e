"""How the word use of each source differs from other sources and from its language.

1. Documents that hold each term are counted exactly, and rare terms go.
2. The kept terms of a language are numbered without gaps by minimal perfect hashes: a
   few bits for each term say where it belongs, and the term itself, stored there,
   tells it from terms that were not kept. Hashes are built in shards, one task each.
3. Shards are sent to all workers, as many at a time as ``PORTION_BYTES`` allow. Texts
   are read again for each such portion, and every source counts its terms in a plain
   array with one slot for each number.
4. Counts are compared in blocks of slots.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kindred.llm.words import hash_words, mix, split_words, text_slices
from kindred.workspace import materialize

SHARD_TERMS = 1 << 18
PORTION_BYTES = 64 << 20
DENSE_BYTES = 128 << 20
BLOCK_SLOTS = 4096
PARTS = 1_000_000_000
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct terms of texts, the index of each term of each text, and where each
    text's terms start. A term is a run of letters A-Z, lower-cased, and characters
    beyond ASCII."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    held = [text.translate(_LETTERS) for text in texts.cast(pa.large_binary()).to_pylist()]
    return split_words(pa.array(held, pa.large_binary()).cast(pa.large_string()), lower=False)


class PerfectHash:
    """Numbers a fixed set of terms from 0 without gaps.

    Terms that share their place on a level with no other get the place's rank; the
    rest go on to the next, smaller level.
    """

    def __init__(self, terms: pa.Array, levels: np.ndarray, bits: np.ndarray):
        self.terms, self.levels, self.bits = terms, levels, bits
        self.before = np.append(0, np.cumsum(np.bitwise_count(bits), dtype=np.int64))

    @classmethod
    def build(cls, terms: pa.Array) -> PerfectHash:
        hashes, left, levels, bits, order = hash_words(terms), np.arange(len(terms)), [], [], []
        while len(left) and len(levels) < 40:
            levels.append(-(-2 * len(left) // 64) * 64)
            place = _place(hashes[left], len(levels), levels[-1])
            alone = np.bincount(place, minlength=levels[-1])[place] == 1
            taken = np.zeros(levels[-1], np.uint8)
            taken[place[alone]] = 1
            bits.append(np.packbits(taken, bitorder="little").view(np.uint64))
            order.append(left[alone][np.argsort(place[alone])])
            left = left[~alone]
        # terms whose 64-bit hashes are equal stay behind and are looked up by name
        return cls(terms.take(pa.array(np.concatenate([*order, left]))), np.array(levels, np.int64), np.concatenate(bits))

    def slots(self, terms: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """The number of each term, -1 for those outside the set."""
        slot, start = np.full(len(terms), -1, np.int64), 0
        left = np.arange(len(terms))
        for level, size in enumerate(self.levels.tolist(), 1):
            place = _place(hashes[left], level, size)
            word, bit = start // 64 + place // 64, (place % 64).astype(np.uint64)
            found = (self.bits[word] >> bit & np.uint64(1)).astype(bool)
            below = self.bits[word] & ((np.uint64(1) << bit) - np.uint64(1))
            slot[left[found]] = (self.before[word] + np.bitwise_count(below))[found]
            left, start = left[~found], start + size
        placed = int(self.before[-1])
        if placed < len(self.terms):
            behind = pc.index_in(terms.take(pa.array(left)), self.terms[placed:])
            slot[left] = pc.fill_null(pc.add(behind.cast(pa.int64()), placed), -1).to_numpy()
        held = np.flatnonzero(slot >= 0)
        same = pc.equal(terms.take(pa.array(held)), self.terms.take(pa.array(slot[held])))
        slot[held[~same.to_numpy(zero_copy_only=False)]] = -1
        return slot


def _place(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(hashes + np.uint64(level)) % np.uint64(size)).astype(np.int64)


def _spots(hashes: np.ndarray) -> np.ndarray:
    """A number for each term from which its shard follows."""
    return (mix(hashes) >> np.uint64(33)).astype(np.int64)


def _documents_per_term(documents: DataFrame) -> DataFrame:
    """Documents of a language that hold each term, counted within slices of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            terms, codes, starts = split_terms(part.column("text"))
            if not len(terms):
                continue
            lang = part.column("lang").dictionary_encode()
            row, code = np.divmod(np.unique(np.repeat(np.arange(part.num_rows), np.diff(starts)) * len(terms) + codes), len(terms))
            held, count = np.unique(lang.indices.to_numpy().astype(np.int64)[row] * len(terms) + code, return_counts=True)
            own, code = np.divmod(held, len(terms))
            columns = [lang.dictionary.take(pa.array(own)), terms.take(pa.array(code)), pa.array(_spots(hash_words(terms))[code]), pa.array(count)]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "term", "spot", "documents"])

    return documents.select("lang", "text").mapInArrow(run, "lang string, term string, spot long, documents long")


def _build_shards(kept: DataFrame, shard_terms: int, portion_bytes: int) -> DataFrame:
    """One row for each shard of a language's terms: the perfect hash (``terms``,
    ``levels``, ``bits``), the number ``first`` at which its own numbers start, and the
    ``portion`` it is sent with. ``parts`` is the number of the language's shards."""

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        table = PerfectHash.build(pa.array(shard["term"].sort_values(), pa.string()))
        own = shard.iloc[:1][["lang", "part", "parts"]].to_dict("records")[0]
        return pd.DataFrame([own | {"terms": table.terms.to_pylist(), "levels": table.levels, "bits": table.bits.tobytes()}])

    parts = kept.groupBy("lang").agg(F.ceil(F.count("*") / shard_terms).alias("parts"))
    dealt = kept.join(parts, "lang").withColumn("part", F.col("spot") % F.col("parts"))
    schema = "lang string, part long, parts long, terms array<string>, levels array<long>, bits binary"
    dealt = dealt.repartition("lang", "part")  # or all shards of a language may stay where its parts were counted
    shards = materialize(dealt.groupBy("lang", "part").applyInPandas(build, schema))
    size = F.aggregate("terms", F.lit(0), lambda n, term: n + F.octet_length(term) + 4) + F.octet_length("bits")
    numbered, held, portion, first = [], 0, 0, {}
    for row in shards.select("lang", "part", F.size("terms").alias("terms"), size.alias("bytes")).orderBy("lang", "part").collect():
        if held and held + row["bytes"] > portion_bytes:
            held, portion = 0, portion + 1
        numbered.append((row["lang"], row["part"], first.get(row["lang"], 0), portion))
        first[row["lang"]] = first.get(row["lang"], 0) + row["terms"]
        held += row["bytes"]
    numbered = shards.sparkSession.createDataFrame(numbered, "lang string, part long, first long, portion int")
    return shards.join(numbered, ["lang", "part"])


class _Numbers:
    """The numbers of all terms of a portion of shards."""

    def __init__(self, shards: pa.Table):
        self.shards: dict[str, dict[int, tuple[int, PerfectHash]]] = {}
        self.parts, self.low, self.high = {}, {}, {}
        for s in range(shards.num_rows):
            lang, part, parts, first = (shards.column(c)[s].as_py() for c in ("lang", "part", "parts", "first"))
            terms, levels = (shards.column(c)[s].values for c in ("terms", "levels"))
            table = PerfectHash(terms.cast(pa.string()), levels.to_numpy(), np.frombuffer(shards.column("bits")[s].as_py(), np.uint64))
            self.shards.setdefault(lang, {})[part] = first, table
            self.parts[lang] = parts
            self.low[lang] = min(first, self.low.get(lang, first))
            self.high[lang] = max(first + len(terms), self.high.get(lang, 0))

    def of(self, lang: str, terms: pa.Array) -> np.ndarray:
        """Numbers from ``low`` on, -1 for terms that the portion does not hold."""
        out, hashes = np.full(len(terms), -1, np.int64), hash_words(terms)
        part = _spots(hashes) % self.parts[lang]
        for p, (first, table) in self.shards[lang].items():
            own = np.flatnonzero(part == p)
            slot = table.slots(terms.take(pa.array(own)), hashes[own])
            out[own] = np.where(slot < 0, -1, slot + first - self.low[lang])
        return out


_COUNTS = "lang string, source string, block long, slots array<int>, counts array<long>"


def _as_blocks(lang: str, source: str, low: int, counts: np.ndarray) -> pa.RecordBatch:
    """The slots of an array that are not 0, one row for each block of slots."""
    held = np.flatnonzero(counts)
    block, slot = np.divmod(held + low, BLOCK_SLOTS)
    starts = np.flatnonzero(np.diff(block, prepend=-1))
    ends = pa.array(np.append(starts, len(held)), pa.int32())
    slots, values = pa.ListArray.from_arrays(ends, pa.array(slot, pa.int32())), pa.ListArray.from_arrays(ends, pa.array(counts[held], pa.int64()))
    same = [pa.array([name] * len(starts), pa.string()) for name in (lang, source)]
    return pa.RecordBatch.from_arrays([*same, pa.array(block[starts]), slots, values], names=["lang", "source", "block", "slots", "counts"])


def _count_portion(documents: DataFrame, shards: DataFrame, portion: int) -> DataFrame:
    """Occurrences of a portion's terms for each language and source."""
    shared = documents.sparkSession.sparkContext.broadcast(shards.where(F.col("portion") == portion).toArrow())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, dense = _Numbers(shared.value), {}
        for part in text_slices(batches, "text"):
            terms, codes, starts = split_terms(part.column("text"))
            owners = pd.DataFrame({"lang": part.column("lang"), "source": part.column("source")})
            for lang, rows in owners.groupby("lang"):
                if lang not in numbers.shards:
                    continue
                used, slots = np.zeros(len(terms), bool), np.full(len(terms), -1, np.int64)
                own = {source: np.concatenate([codes[starts[r] : starts[r + 1]] for r in group.index]) for source, group in rows.groupby("source")}
                for held in own.values():
                    used[held] = True
                slots[used] = numbers.of(lang, terms.filter(pa.array(used)))
                for source, held in own.items():
                    if (lang, source) not in dense:
                        if sum(d.nbytes for d in dense.values()) > DENSE_BYTES:
                            yield from (_as_blocks(*k, numbers.low[k[0]], d) for k, d in dense.items())
                            dense.clear()
                        dense[lang, source] = np.zeros(numbers.high[lang] - numbers.low[lang], np.uint32)
                    held = slots[held]
                    np.add.at(dense[lang, source], held[held >= 0], 1)
        yield from (_as_blocks(*k, numbers.low[k[0]], d) for k, d in dense.items())

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, total = None, np.zeros(BLOCK_SLOTS, np.int64)
        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "block")))
            for row, key in enumerate(keys):
                if last not in (None, key):
                    yield _as_blocks(*last[:2], last[2] * BLOCK_SLOTS, total)
                    total[:] = 0
                last = key
                total[batch.column("slots")[row].values.to_numpy()] += batch.column("counts")[row].values.to_numpy()
        if last is not None:
            yield _as_blocks(*last[:2], last[2] * BLOCK_SLOTS, total)

    parts = documents.mapInArrow(run, _COUNTS).repartition("lang", "block", "source").sortWithinPartitions("lang", "block", "source")
    counted = materialize(parts.mapInArrow(add, _COUNTS))
    shared.unpersist()
    return counted


def _share(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(``PARTS`` * (counts + 1) / total), by long division: no step leaves 64 bits."""
    whole, rest = np.divmod(counts + 1, total)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digit
    return 1 + whole


def _compare_block(groups: pd.DataFrame, counted: pd.DataFrame, most_terms: int) -> pd.DataFrame:
    """What a block of terms adds to the divergence of each pair of sources, and the
    terms of each source that may be among its ``most_terms`` highest."""
    groups = groups.sort_values("source", ignore_index=True)
    lang, block, kept = groups.loc[0, ["lang", "block", "kept"]]
    counts = np.zeros((len(groups), min(BLOCK_SLOTS, kept - block * BLOCK_SLOTS)), np.int64)
    row_of = dict(zip(groups["source"], groups.index))
    for source, slots, held in zip(counted["source"], counted["slots"], counted["counts"]):
        counts[row_of[source], slots] += held
    total = groups["total"].to_numpy()
    share = _share(counts, total[:, None] + kept)
    usual = _share(counts.sum(axis=0), total.sum() + kept)
    found = []
    for row, source in enumerate(groups["source"]):
        apart = ((share[row] - share) ** 2 // share).sum(axis=1)
        found.append(pd.DataFrame({"source": source, "other": groups["source"], "value": apart}).drop(index=row))
        more = np.flatnonzero((counts[row] > 0) & (share[row] > usual))
        value = (share[row, more] - usual[more]) ** 2 // usual[more]
        if len(value) > most_terms:
            high = value >= np.partition(value, -most_terms)[-most_terms]
            more, value = more[high], value[high]
        found.append(pd.DataFrame({"source": source, "number": more + block * BLOCK_SLOTS, "value": value}))
    return pd.concat(found).assign(lang=lang).reindex(columns=["lang", "source", "other", "number", "value"]).astype({"number": "Int64"})


def compare_sources(
    documents: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    source_column: str = "source",
    least_documents: int = 3,
    most_terms: int = 200,
    shard_terms: int = SHARD_TERMS,
    portion_bytes: int = PORTION_BYTES,
) -> DataFrame:
    """Compare each source of a language with the others, and with the language.

    Terms that at least ``least_documents`` documents of the language hold count. The
    share of a term is 1 + floor(10^9 * (count + 1) / (all counts + number of terms)),
    and p differs from q by floor((p - q)^2 / q).

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1,
    higher values first, ties by item). Part ``pair`` has each other source of the
    language with the difference summed over all terms (0 without terms); part ``term``
    has the up to ``most_terms`` terms that the source uses more than its language.
    Nulls count as empty strings; repeated rows count each; an empty table gives no rows.

    A language with s sources has s * (s - 1) pairs, and a block of terms is compared
    for all of them in one task.
    """
    documents = documents.select(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(n) for c, n in ((text_column, "text"), (lang_column, "lang"), (source_column, "source"))])
    held = _documents_per_term(documents).groupBy("lang", "term", "spot").agg(F.sum("documents").alias("documents"))
    shards = materialize(_build_shards(materialize(held.where(F.col("documents") >= least_documents)), shard_terms, portion_bytes))
    counted = documents.sparkSession.createDataFrame([], _COUNTS)
    for portion in range((shards.agg(F.max("portion")).first()[0] or 0) + 1):
        counted = counted.union(_count_portion(documents, shards, portion))

    total = F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("total")
    groups = documents.select("lang", "source").distinct().join(counted.groupBy("lang", "source").agg(total), ["lang", "source"], "left")
    groups = groups.join(shards.groupBy("lang").agg(F.sum(F.size("terms")).alias("kept")), "lang", "left").na.fill(0)
    last_block = F.greatest(F.ceil(F.col("kept") / BLOCK_SLOTS) - 1, F.lit(0))
    groups = groups.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), last_block)))
    compared = groups.groupBy("lang", "block").cogroup(counted.groupBy("lang", "block")).applyInPandas(
        lambda groups, counted: _compare_block(groups, counted, most_terms), "lang string, source string, other string, number long, value long"
    )
    compared = materialize(compared)
    pairs = compared.where("other is not null").groupBy("lang", "source", F.col("other").alias("item")).agg(F.sum("value").alias("value"))
    high = F.rank().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc()))
    terms = compared.where("number is not null").withColumn("high", high).where(F.col("high") <= most_terms)
    names = shards.select("lang", "first", F.posexplode("terms").alias("at", "item")).select("lang", (F.col("first") + F.col("at")).alias("number"), "item")
    terms = terms.join(names, ["lang", "number"]).select("lang", "source", "item", "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item"))
    found = pairs.withColumn("part", F.lit("pair")).unionByName(terms.withColumn("part", F.lit("term"))).withColumn("rank", rank)
    return found.where((F.col("part") == "pair") | (F.col("rank") <= most_terms)).select("lang", "source", "part", "item", "value", "rank")
