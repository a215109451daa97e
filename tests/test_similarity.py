"""Blocked top-k against hand-worked cases and brute force."""

from __future__ import annotations

import numpy as np

from kindred.operators import similarity as sim
from kindred.operators.approximate import approx_related_items, clustered_top_k


def _items(spark, vectors):
    return spark.createDataFrame(
        [(i, f"S{i}", [float(x) for x in v]) for i, v in vectors],
        "product_int_id bigint, sku string, features array<float>",
    )


def test_cosine_neighbours_by_hand(spark):
    items = _items(spark, [(0, [1, 0]), (1, [2, 0]), (2, [0, 0]), (3, [3, 4]), (4, [0, 1])])
    got = {}
    for r in sim.related_items(items, k=2).collect():
        got.setdefault(r.product_int_id, []).append((r.rank, r.related_product_int_id, round(r.score, 6)))
    assert got == {
        0: [(1, 1, 1.0), (2, 3, 0.6)],
        1: [(1, 0, 1.0), (2, 3, 0.6)],
        3: [(1, 4, 0.8), (2, 0, 0.6)],
        4: [(1, 3, 0.8), (2, 0, 0.0)],
    }


def _brute(left, right, k, cosine, exclude_same, excluded=frozenset()):
    out = {}
    for li, lv in left.items():
        scored = []
        for ri, rv in right.items():
            if (exclude_same and li == ri) or (li, ri) in excluded:
                continue
            s = float(np.dot(lv, rv))
            if cosine:
                s /= float(np.linalg.norm(lv) * np.linalg.norm(rv))
            scored.append((-round(s, 9), ri, s))
        scored.sort()
        out[li] = [(ri, s) for _, ri, s in scored[:k]]
    return out


def test_blocked_equals_brute_force_with_ties_and_exclusions(spark):
    rng = np.random.default_rng(3)
    # Few distinct directions so that many scores tie exactly.
    base = rng.integers(-2, 3, size=(12, 4)).astype(float)
    vecs = {i: base[i % 12] * (1 + (i % 3)) for i in range(300)}
    vecs = {i: v for i, v in vecs.items() if np.any(v)}
    items = _items(spark, vecs.items())
    got = {}
    for r in sim.blocked_top_k(
        items, items.withColumnRenamed("product_int_id", "rid"), 7, "product_int_id", "rid",
        exclude_same_id=True, block_rows=40, right_block_rows=70,
    ).collect():
        got.setdefault(r.product_int_id, []).append((r.rid, round(r.score, 9)))
    want = _brute(vecs, vecs, 7, True, True)
    assert got == {k: [(ri, round(s, 9)) for ri, s in v] for k, v in want.items()}

    excluded = {(i, j) for i in vecs for j in vecs if (i * 31 + j) % 5 == 0}
    ex = spark.createDataFrame(sorted(excluded), "client_int_id bigint, product_int_id bigint")
    clients = spark.createDataFrame(
        [(i, [float(x) for x in v]) for i, v in vecs.items()], "client_int_id bigint, features array<float>"
    )
    got = {}
    for r in sim.blocked_top_k(
        clients, items, 5, "client_int_id", "product_int_id", measure="dot", exclude_pairs=ex,
        block_rows=33, right_block_rows=50,
    ).collect():
        got.setdefault(r.client_int_id, []).append((r.product_int_id, round(r.score, 9)))
    want = _brute(vecs, vecs, 5, False, False, excluded)
    assert got == {k: [(ri, round(s, 9)) for ri, s in v] for k, v in want.items()}


def test_similar_items_includes_the_anchor(spark):
    items = _items(spark, [(0, [2, 0]), (1, [1, 0]), (2, [0, 0]), (3, [3, 4])])
    rows = sim.similar_items(items, anchor=1, n=3).collect()
    assert [(r.rank, r.product_int_id) for r in rows] == [(1, 0), (2, 1), (3, 3)]
    assert sim.similar_items(items, anchor=2, n=3).count() == 0
    assert sim.similar_items(items, anchor=99, n=3).count() == 0


def test_clustered_search_keeps_exact_scores_and_high_recall(spark):
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(8, 6))
    # Stored as single precision, so compare against the rounded values.
    vecs = {
        i: (centres[i % 8] + 0.3 * rng.normal(size=6)).astype("float32").astype("float64") for i in range(600)
    }
    items = _items(spark, vecs.items())
    exact = _brute(vecs, vecs, 10, True, True)
    got = {}
    for r in approx_related_items(items, 10, block_rows=50).collect():
        got.setdefault(r.product_int_id, []).append((r.rank, r.related_product_int_id, r.score))
    recall = []
    for anchor, rows in got.items():
        assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
        ids = [r[1] for r in rows]
        assert len(set(ids)) == len(ids) and anchor not in ids
        for _, rid, score in rows:
            a, b = vecs[anchor], vecs[rid]
            assert abs(score - np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)) < 1e-9
        recall.append(len(set(ids) & {ri for ri, _ in exact[anchor]}) / len(exact[anchor]))
    assert len(got) == len(vecs)
    assert np.mean(recall) >= 0.9

    clients = spark.createDataFrame(
        [(i, [float(x) for x in v]) for i, v in vecs.items() if i < 100],
        "client_int_id bigint, features array<float>",
    )
    rows = clustered_top_k(clients, items, 5, "client_int_id", "product_int_id", measure="dot", block_rows=50)
    counts = {r.client_int_id: r["count"] for r in rows.groupBy("client_int_id").count().collect()}
    assert counts == {i: 5 for i in range(100)}


def test_chunked_kernel_equals_one_pass(monkeypatch):
    rng = np.random.default_rng(9)
    left = rng.integers(-2, 3, size=(40, 3)).astype(float)
    right = rng.integers(-2, 3, size=(90, 3)).astype(float)
    right[np.all(right == 0, axis=1)] = 1.0
    left[np.all(left == 0, axis=1)] = 1.0
    lids = np.arange(40) * 3
    rids = rng.permutation(90) + 10
    excluded = (lids[::4], rids[::7][: len(lids[::4])])
    want = sim._top_k_block(lids, left, rids, right, 6, True, True, excluded)
    monkeypatch.setattr(sim, "CHUNK_ROWS", 7)
    monkeypatch.setattr(sim, "CHUNK_COLS", 5)
    got = sim._top_k_block(lids, left, rids, right, 6, True, True, excluded)
    assert [a.tolist() for a in got[:2]] == [a.tolist() for a in want[:2]]
    assert np.allclose(got[2], want[2])


def test_groups_of_near_vectors_need_few_products(monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    vectors = np.repeat(centres, 100, axis=0) + 0.01 * rng.normal(size=(4000, 16))
    ids = rng.permutation(4000)
    products = []
    whole = sim._products
    monkeypatch.setattr(sim, "_products", lambda a, b: products.append(len(a) * len(b)) or whole(a, b))
    got = sim._top_k_block(ids, vectors, ids, vectors, 10, True, True, None)
    assert sum(products) < 0.35 * 4000 * 4000

    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    keys = np.round(unit @ unit.T, sim.SCORE_DECIMALS)
    np.fill_diagonal(keys, -np.inf)
    want = [ids[np.lexsort((ids, -row))[:10]].tolist() for row in keys]
    assert got[0].tolist() == np.repeat(ids, 10).tolist()
    assert got[1].reshape(-1, 10).tolist() == want


def test_a_visitor_meets_only_chunks_that_may_hold_a_better_product(monkeypatch):
    rng = np.random.default_rng(5)
    visitors, products = rng.normal(size=(2000, 8)), rng.normal(size=(20000, 8))
    met = []
    whole = sim._products
    monkeypatch.setattr(sim, "_products", lambda a, b: met.append(len(a) * len(b)) or whole(a, b))
    got = sim._top_k_block(np.arange(2000), visitors, np.arange(20000), products, 5, False, False, None)
    assert sum(met) < 0.55 * 2000 * 20000
    keys = np.round(visitors @ products.T, sim.SCORE_DECIMALS)
    want = np.argsort(-keys, axis=1, kind="stable")[:, :5]
    assert got[1].reshape(-1, 5).tolist() == want.tolist()


def test_many_equal_vectors_keep_the_smallest_ids():
    ids = np.random.default_rng(1).permutation(3000)
    same = np.ones((3000, 4))
    got = sim._top_k_block(ids, same, ids, same, 3, True, True, None)
    want = [[i for i in range(4) if i != own][:3] for own in ids]
    assert got[1].reshape(-1, 3).tolist() == want
