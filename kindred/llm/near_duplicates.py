"""Near-duplicate documents by MinHash, verified on full shingle sets.

1. Each text becomes the set of its distinct word n-grams (shingles). One hash
   per shingle serves all positions of the signature (one-permutation hashing);
   empty positions borrow from positions drawn by a hash until one is filled
   (optimal densification), so short texts have full signatures too.
2. Texts with equal sets form a class; only its smallest id goes on.
3. Signatures are cut into bands. Classes that agree in a band share a bucket.
   A bucket of n members yields n - 1 candidate pairs, each member with the
   bucket's centre, not all n * (n - 1) / 2. The centre is the member whose
   buckets hold the most documents: the text that the others were derived from
   agrees with more of them than they do with one another.
4. Candidates are confirmed by intersecting their full sets, and linked groups are
   labelled by their smallest id.
5. Buckets whose members are still in several groups elect another centre, until
   a round links nothing more.
6. Buckets that still hold several groups are settled exactly. Two sets this similar
   share one of their rarest shingles (the prefix filter of similarity joins), so
   members of different groups that do are compared. Texts that only have a common
   passage in common share none and make no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.llm.components import smallest_reachable
from kindred.llm.words import hash_words, mix, ngram_hashes, split_words, text_slices
from kindred.workspace import materialize

EMPTY = np.uint64(2**64 - 1)


def _shingle_sets(texts: pa.Array, words_per_shingle: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text. A text of fewer words is
    one shingle; one without words has none."""
    words, codes, starts = split_words(texts)
    hashes = hash_words(words)[codes]
    for a, b in zip(starts[:-1], starts[1:]):
        n = min(words_per_shingle, b - a)
        yield np.unique(ngram_hashes(hashes[a:b], n)) if n else hashes[:0]


def signatures(sets: list[np.ndarray], length: int) -> np.ndarray:
    """One row of ``length`` minima per set: the range of hashes is cut into
    ``length`` parts and the smallest hash of each part stands at its position.
    Sets must not be empty."""
    out = np.full((len(sets), length), EMPTY)
    for row, hashes in zip(out, sets):
        part = ((hashes >> np.uint64(32)) * np.uint64(length) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.diff(part, prepend=-1))
        row[part[first]] = hashes[first]
    filled = out != EMPTY
    rows, positions = np.nonzero(~filled)
    attempt = 0
    while len(rows):
        attempt += 1
        seeds = positions.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(attempt)
        donors = (mix(seeds) % np.uint64(length)).astype(np.int64)
        found = filled[rows, donors]
        out[rows[found], positions[found]] = out[rows[found], donors[found]]
        rows, positions = rows[~found], positions[~found]
    return out


def _band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One bucket key per band; equal only where all values of the band are."""
    rows = signature.shape[1] // bands
    keys = np.tile(np.arange(bands, dtype=np.uint64), (len(signature), 1))
    for k in range(rows):
        keys = mix(keys + signature[:, k::rows])
    return keys.view(np.int64)


def _sketch(documents: DataFrame, words_per_shingle: int, bands: int, rows_per_band: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 1):
            sets = list(_shingle_sets(part.column(1), words_per_shingle))
            full = [i for i, s in enumerate(sets) if len(s)]
            keys: list = [None] * len(sets)
            if full:
                for i, k in zip(full, _band_keys(signatures([sets[i] for i in full], bands * rows_per_band), bands)):
                    keys[i] = k
            whole = [int(mix(s * np.uint64(3)).sum(dtype=np.uint64).view(np.int64)) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(whole, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                names=["id", "n_shingles", "set_hash", "buckets"],
            )

    return documents.mapInArrow(run, "id long, n_shingles long, set_hash long, buckets array<long>")


def _full_sets(documents: DataFrame, words_per_shingle: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 1):
            sets = [s.view(np.int64) for s in _shingle_sets(part.column(1), words_per_shingle)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"])

    return documents.mapInArrow(run, "id long, shingles array<long>")


def near_duplicate_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words_per_shingle: int = 5,
    similarity_percent: int = 80,
    bands: int = 32,
    rows_per_band: int = 5,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least
    ``similarity_percent``, directly or through other documents.

    Returns one row per id: ``id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest id it is linked to, itself included). Texts without
    words (null, empty, blanks only) have no shingles and are linked with nothing.
    Rows that repeat an id count as one document (the text with the smallest set
    hash); rows without an id are left out. An empty table gives an empty result.

    With the default bands a pair at the threshold shares no bucket once in about
    300,000 pairs.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")).where("id is not null")
    sketch = materialize(_sketch(rows, words_per_shingle, bands, rows_per_band))
    one_per_id = sketch.groupBy("id").agg(F.min_by(F.struct("n_shingles", "set_hash"), "set_hash").alias("s")).select("id", "s.*")
    filled = one_per_id.where("n_shingles > 0")
    classes = materialize(filled.groupBy("set_hash", "n_shingles").agg(F.min("id").alias("first_id")))
    members = sketch.join(
        classes.select(F.col("first_id").alias("id"), "set_hash", "n_shingles"), ["id", "set_hash", "n_shingles"]
    ).dropDuplicates(["id"])
    buckets = members.select("id", "n_shingles", F.explode("buckets").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("held")).where("held > 1")
    placed = materialize(buckets.join(shared, "bucket"))
    rank = placed.groupBy("id").agg(F.sum("held").alias("company"))
    placed = materialize(placed.select("bucket", "id", "n_shingles").join(rank, "id"))

    labels = placed.select("id", F.col("id").alias("label")).distinct()
    sets = materialize(_full_sets(rows.join(rank.select("id"), "id", "left_semi"), words_per_shingle).dropDuplicates(["id"]))
    links = compared = rarest = None
    while True:
        if rarest is None:
            pairs = _star_pairs(placed, labels, compared is None, similarity_percent)
        else:
            pairs = _rare_pairs(rarest, labels, similarity_percent)
        if compared is not None:
            pairs = pairs.join(compared, ["a", "b"], "left_anti")
        checked = materialize(_confirm(pairs, sets, similarity_percent))
        compared = checked.select("a", "b") if compared is None else compared.union(checked.select("a", "b"))
        new = checked.where("linked").select("a", "b")
        linked = not new.isEmpty()
        if linked:
            links = new if links is None else links.union(new)
            found = smallest_reachable(links)
            labels = placed.select("id").distinct().join(found, "id", "left").select("id", F.coalesce("label", "id").alias("label"))
            labels = materialize(labels)
        if rarest is not None:
            break
        if not linked:
            rarest = materialize(_rarest_shingles(sets, _in_open_buckets(placed, labels), similarity_percent))
    classes = classes.join(labels.withColumnRenamed("id", "first_id"), "first_id", "left")
    return one_per_id.join(classes, ["set_hash", "n_shingles"], "left").select(
        "id", "n_shingles", F.coalesce("label", "first_id", "id").alias("component_id")
    )


def _star_pairs(placed: DataFrame, labels: DataFrame, first: bool, percent: int) -> DataFrame:
    """Pairs (a < b) of each bucket's centre with its members outside the
    centre's group. After the first round the centre comes from outside the group
    of the previous one: the group of the highest-ranked member is passed over."""
    rank: Column = F.struct("company", -F.col("id"), "label", "n_shingles")
    rows = placed.join(labels, "id")
    centre = rows.groupBy("bucket").agg(F.max(rank).alias("c"), F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    if not first:
        top = centre.select("bucket", F.col("c.label").alias("top"))
        centre = rows.join(top, "bucket").where("label != top").groupBy("bucket").agg(F.max(rank).alias("c"))
    centre = centre.select("bucket", (-F.col("c.col2")).alias("centre"), F.col("c.label").alias("of"), F.col("c.n_shingles").alias("size"))
    apart = rows.join(centre, "bucket").where("label != of")
    apart = apart.where(100 * F.least("size", "n_shingles") >= percent * F.greatest("size", "n_shingles"))
    return apart.select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct()


def _in_open_buckets(placed: DataFrame, labels: DataFrame) -> DataFrame:
    """Ids in buckets whose members belong to several groups."""
    groups = placed.join(labels, "id").groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    return placed.join(groups.where("low < high"), "bucket", "left_semi").select("id").distinct()


def _rarest_shingles(sets: DataFrame, ids: DataFrame, percent: int) -> DataFrame:
    """For each of ``ids``, so many of its rarest shingles (column ``bucket``) that
    two sets of the wanted similarity have one in common. ``left`` counts the set's
    shingles from that one on, in the order of rarity."""
    held = sets.join(ids, "id", "left_semi").select("id", F.size("shingles").alias("n_shingles"), F.explode("shingles").alias("bucket"))
    common = held.groupBy("bucket").agg(F.count("*").alias("texts"))
    by_text = held.join(common, "bucket").groupBy("id", "n_shingles").agg(F.sort_array(F.collect_list(F.struct("texts", "bucket"))).alias("rare"))
    needed = F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100) + 1
    rare = by_text.select("id", "n_shingles", F.posexplode(F.slice("rare", F.lit(1), needed.cast("int"))).alias("at", "s"))
    return rare.where("s.texts > 1").select("id", "n_shingles", "s.bucket", (F.col("n_shingles") - F.col("at")).alias("left"))


def _rare_pairs(rarest: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs (a < b) in different groups that share a rare shingle and have enough
    shingles left from their first common one on. One of each pair is outside the
    largest group with that shingle, so only those members are joined with the rest."""
    rows = rarest.join(labels, "id").select("bucket", "id", "label", "n_shingles", "left")
    groups = rows.groupBy("bucket", "label").agg(F.count("*").alias("held"))
    largest = groups.groupBy("bucket").agg(F.max(F.struct("held", "label")).alias("top"), F.count("*").alias("groups")).where("groups > 1")
    rows = rows.join(largest.select("bucket", F.col("top.label").alias("main")), "bucket")
    strangers = rows.where("label != main").select("bucket", F.col("id").alias("other"), F.col("label").alias("of"), F.col("n_shingles").alias("size"), F.col("left").alias("remain"))
    apart = rows.join(strangers, "bucket").where("label != of and (label = main or id < other)")
    apart = apart.where((100 + percent) * F.least("left", "remain") >= percent * (F.col("size") + F.col("n_shingles")))
    return apart.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    a = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    b = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - both
    return pairs.join(a, "a").join(b, "b").select("a", "b", (100 * both >= percent * union).alias("linked"))
