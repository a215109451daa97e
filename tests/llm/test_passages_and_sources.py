"""Repeated passages, word use of sources and centroids against plain Python versions,
on rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kindred.llm import passages, pivot_clustering, source_divergence

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, passages int, `a.b` string"


def made_up_texts() -> list[tuple]:
    """Random words around shared passages, exact copies, and odd rows."""
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abAé9-", k=rng.randint(1, 5))) for _ in range(300)]
    shared = [rng.choices(vocabulary, k=n) for n in (12, 19, 20, 21, 60, 150)]
    texts: list[str | None] = [None, "", " \n ", "same " * 90, "one two", "x" * 70_000, "\x00 \x1c \xa0 \x85"]
    for _ in range(70):
        parts = [p for _ in range(rng.randint(1, 3)) for p in (rng.choices(vocabulary, k=rng.randint(0, 80)), rng.choice(shared))]
        texts.append(rng.choice([" ", "\n", " \t "]).join(w for p in parts for w in p))
    texts += texts[10:14] * 2
    return [(i, t, rng.choice(["en", "de", "de", None]), rng.choice(["s", "t", "ü", "", None]), 1, "c") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(made_up_texts(), SCHEMA).repartition(3)


def without_repeats(rows: list[tuple], size: int) -> dict[int, tuple]:
    words = {r[0]: WORD.findall(r[1] or "") for r in rows}
    starts = {d: [tuple(w[i : i + size]) for i in range(len(w) - size + 1)] for d, w in words.items()}
    held = Counter(window for windows in starts.values() for window in windows)
    out = {}
    for d, w in words.items():
        gone = {i + k for i, window in enumerate(starts[d]) if held[window] > 1 for k in range(size)}
        out[d] = len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)
    return out


@pytest.mark.parametrize("bucket_bytes", [passages.BUCKET_BYTES, 500])
def test_repeated_passages_go(spark, documents, bucket_bytes):
    """In one task for a bucket, and with windows counted apart."""
    expected = without_repeats(made_up_texts(), 20)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    try:
        found = passages.drop_repeated_passages(documents, words=20, bucket_bytes=bucket_bytes)
        assert found.columns == ["doc_id", "text", "lang", "source", "a.b", "passages"]
        assert {r["doc_id"]: tuple(r["passages"]) for r in found.collect()} == expected
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sum(n for _, n, _ in expected.values()) > 1000


def test_passages_of_odd_tables(spark, documents):
    assert passages.drop_repeated_passages(documents.limit(0)).count() == 0
    twice = spark.createDataFrame([(None, "a b c d e"), (None, "a b c d e"), (1, "a b c d f")], "doc_id long, text string")
    found = passages.drop_repeated_passages(twice, words=5).select("passages.kept").collect()
    assert sorted(r["kept"] for r in found) == ["", "", "a b c d f"]
    with pytest.raises(ValueError):
        passages.drop_repeated_passages(twice, words=4)


def test_windows_with_one_hash_are_told_apart(monkeypatch):
    import pyarrow as pa

    stretches = pa.array([b"a b c d e f", b"b c d e f g", b"x b c d e f"], pa.binary())
    expected = passages.repeated_windows(stretches, np.array([1, 1, 1]), 5).tolist()
    assert expected == [0b10, 0b01, 0b10]
    monkeypatch.setattr(passages, "_window_hashes", lambda words, width: np.zeros(len(words) - width + 1, np.uint64))
    assert passages.repeated_windows(stretches, np.array([1, 1, 1]), 5).tolist() == expected


def divergence(rows: list[tuple]) -> list[tuple]:
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = []
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= 3]
        own = {s: c for (at, s), c in counts.items() if at == lang}

        def shares(count: Counter) -> dict[str, int]:
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        share, usual = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        for s in own:
            pairs = [(sum((share[s][t] - share[o][t]) ** 2 // share[o][t] for t in kept), o) for o in own if o != s]
            terms = [((share[s][t] - usual[t]) ** 2 // usual[t], t) for t in kept if own[s][t] and share[s][t] > usual[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                ranked = sorted(found, key=lambda f: (-f[0], f[1].encode()))
                out += [(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1) if part == "pair" or rank <= 20]
    return sorted(out)


def test_sources_are_compared_exactly(documents):
    expected = divergence(made_up_texts())
    assert {r[2] for r in expected} == {"pair", "term"} and max(r[5] for r in expected) == 20
    for limits in ({}, {"shard_terms": 20, "portion_bytes": 600}):
        found = source_divergence.compare_sources(documents, most_terms=20, **limits)
        assert sorted(map(tuple, found.collect())) == expected
    assert source_divergence.compare_sources(documents.limit(0)).count() == 0
    few = source_divergence.compare_sources(documents.where("doc_id in (1, 2, 4, 5, 8, 9)"), least_documents=99)
    assert all(r["part"] == "pair" and r["value"] == 0 for r in few.collect())


def test_perfect_hashes_have_no_gaps(monkeypatch):
    import pyarrow as pa

    terms, others = pa.array([f"term{i}" for i in range(3000)]), pa.array([f"other{i}" for i in range(3000)])
    for same_hash in (0, 5):
        hashes = source_divergence.hash_words(terms)
        hashes[:same_hash] = 7
        monkeypatch.setattr(source_divergence, "hash_words", lambda _, h=hashes: h)
        table = source_divergence.PerfectHash.build(terms)
        assert sorted(table.slots(terms, hashes).tolist()) == list(range(3000))
        assert (table.slots(others, hashes) == -1).all()


def test_large_counts_stay_exact():
    counts, total = np.array([0, 1, 10**12, 3 * 10**12]), np.array([4 * 10**12 + 7])
    assert source_divergence._share(counts, total).tolist() == [1 + 10**9 * (int(c) + 1) // int(total[0]) for c in counts]


def test_clusters_match_plain_rounds(spark):
    rng = np.random.default_rng(2)
    rows = rng.normal(0, 400, (900, 10)).astype(np.int64) + 3000 * rng.integers(0, 2, (900, 10))
    rows[100:140] = rows[0]
    centroids = np.concatenate([rows[:12], rows[:1], rows[50:51] + 10**6])  # one twice, and one that gets nothing
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate(rows.tolist())], "id long, vector array<long>").repartition(3)
    found, final = pivot_clustering.cluster_vectors(vectors, centroids, rounds=3)
    for turn in range(4):
        distance = ((rows[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distance.argmin(axis=1)
        if turn < 3:
            centroids = np.array([rows[nearest == c].sum(axis=0) // max(1, (nearest == c).sum()) if (nearest == c).any() else centroids[c] for c in range(14)])
    assert final.tolist() == centroids.tolist()
    assert sorted(map(tuple, found.collect())) == [(i, int(c), int(distance[i, c])) for i, c in enumerate(nearest)]
    assert pivot_clustering.cluster_vectors(vectors.limit(0), rows[:3])[0].count() == 0
    assert pivot_clustering.cluster_vectors(vectors, rows[:0])[0].count() == 0
    same = pivot_clustering.cluster_vectors(vectors.where("id between 100 and 139"), rows[100:103])[0]
    assert {tuple(r)[1:] for r in same.collect()} == {(0, 0)}


def test_bounds_hold_the_distance():
    vectors = np.random.default_rng(3).integers(-900, 900, (60, 8))
    simplex = pivot_clustering.PivotSimplex(pivot_clustering.choose_pivots(vectors[:9], 5))
    places = simplex.place(vectors)
    least, greatest = pivot_clustering.distance_bounds(places, places)
    distance = ((vectors[:, None] - vectors) ** 2).sum(axis=2)
    assert len(simplex.pivots) == 5 and (least <= distance).all() and (distance <= greatest).all()


def test_components_become_whole_numbers(spark):
    table = spark.createDataFrame([([0.5, -0.001, 1e300, -1e300],)], "v array<double>")
    assert table.select(pivot_clustering.whole_components(F.col("v"), 256)).first()[0] == [128, -1, 1 << 27, -(1 << 27)]
