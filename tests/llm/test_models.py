"""Trained models and searches: held-out accuracy and brute force."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kindred.llm import bit_sliced_search, graph_search, language_id, language_model, quality
from kindred.llm.blocks import usable_vectors


def test_language_is_learned(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = language_id.crc_remainder("doc_id", 3) == 1
    languages, weights = language_id.fit_language_model(documents.where(~held_out))
    found = language_id.identify_languages(documents.where(held_out), languages, weights)
    assert found.agg(F.avg((F.col("lang") == F.col("language.code")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(None, 1), ("", 2), ("12 !?", 3), ("the and of that", 4), ("der und nicht " * 9_000, 5)], "text string, language int")
    codes = [(r["language"]["code"], r["language"]["score"]) for r in language_id.identify_languages(odd, languages, weights).collect()]
    assert codes[:3] == [("und", 0.0)] * 3 and codes[3][0] == "en" and codes[4][0] == "de" and all(0 <= s <= 1 for _, s in codes)
    assert language_id.fit_language_model(documents.limit(0)) == ([], {})
    assert language_id.identify_languages(odd, [], {}).where("language.code = 'und'").count() == 5


def test_quality_is_learned(spark, sf001):
    documents, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    held_out = language_id.crc_remainder("doc_id", 4) == 0
    weights = quality.fit_quality_model(documents, labels.where(~held_out))
    scored = documents.select("doc_id", quality.quality_of(F.col("text"), weights).alias("score"))
    found = scored.where(held_out).join(labels, "doc_id").select("quality", "score").toPandas()
    good, bad = (found.loc[found["quality"] == k, "score"].to_numpy() for k in (1, 0))
    assert (good[:, None] > bad).mean() > 0.9 and (good < 0.3).mean() < 0.05
    odd = spark.createDataFrame([(None,), ("",), ("a" * 100_000,)], "text string")
    assert odd.where(quality.quality_of(F.col("text"), weights).between(0, 1)).count() == 3


def test_quality_without_both_labels(spark):
    """Made-up rows: one score for all texts, and no crash."""
    rows = spark.createDataFrame([(1, "a"), (2, None), (None, "b")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1, "x"), (1, 1, "y"), (2, 0, "z"), (None, 0, "z"), (3, None, "z")], "doc_id long, quality int, text string")
    for documents, own, score in ((rows, labels, 3 / 5), (rows, labels.limit(0), 1 / 2), (rows.limit(0), labels.where("quality = 1"), 3 / 4)):
        weights = quality.fit_quality_model(documents, own)
        assert [r[0] for r in rows.select(quality.quality_of(F.col("text"), weights)).collect()] == [score] * 3


def test_copies_do_not_enlarge_the_sample(spark, monkeypatch):
    """Made-up rows: ten thousand copies of a text, half of them under one id."""
    seen = []
    monkeypatch.setattr(quality, "train", lambda texts, labels, weight: seen.append((len(texts), weight.sum())) or {})
    copies = spark.range(10_000).select(F.greatest("id", F.lit(5_000)).alias("doc_id"), F.lit("one text").alias("text"))
    labels = spark.range(4_990, 10_000).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("quality"))
    quality.fit_quality_model(copies, labels, documents_per_label=30)
    assert 50 < seen[0][0] <= 60 and seen[0][1] == pytest.approx(5_010)


def test_gradients_of_the_quality_network():
    """What one training step would change, against differences of the loss."""
    rng = np.random.default_rng(5)
    chunks, labels = rng.integers(1, 256, (quality.BATCH, 40)).astype(np.uint8), rng.integers(0, 2, quality.BATCH)
    shapes = {"bytes": (256, quality.CHANNELS), "filters": (quality.WIDTH * quality.CHANNELS, quality.FILTERS), "lift": (quality.FILTERS,)}
    shapes |= {"hidden": (quality.FILTERS, quality.HIDDEN), "hidden_bias": (quality.HIDDEN,), "out": (quality.HIDDEN,), "out_bias": ()}
    w = {k: np.asarray(rng.normal(0, 0.5, shape)) for k, shape in shapes.items()}
    loss, gradients = quality.loss_and_gradients(w, chunks, labels)
    for name, gradient in gradients.items():
        direction = rng.normal(0, 1, np.shape(w[name]))
        near = quality.loss_and_gradients(w | {name: w[name] + 1e-6 * direction}, chunks, labels)[0]
        assert (near - loss) / 1e-6 == pytest.approx((gradient * direction).sum(), rel=1e-3, abs=1e-5), name


def made_up_vectors(spark, scale: float):
    """Random vectors, some repeated, and rows that cannot be compared."""
    rng = np.random.default_rng(4)
    rows = rng.normal(0, scale, (700, 12))
    rows[300:340] = rows[0]
    table = [(i, [float(x) for x in v]) for i, v in enumerate(rows)]
    odd = [(1000, None), (1100, []), (1200, [float("nan")] * 12), (1300, [None] * 12), (1400, [float("inf")] * 12), (1500, [1.0, 2.0])]
    return rows, spark.createDataFrame(table + odd, "vec_id long, embedding array<double>")


def test_inner_products_are_exact(spark):
    rows, table = made_up_vectors(spark, 0.3)
    vectors = usable_vectors(table, "vec_id", "embedding").withColumn("vector", F.transform("vector", lambda x: F.floor(1024 * x).cast("long")))
    found = bit_sliced_search.top_by_inner_product(vectors, F.col("id") % 100 == 0, 10).collect()
    whole = np.floor(1024 * rows).astype(np.int64)
    expected = []
    for q in range(0, 700, 100):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:10]
        expected += [(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == expected
    assert bit_sliced_search.top_by_inner_product(vectors.limit(0), F.lit(True)).count() == 0
    few = bit_sliced_search.top_by_inner_product(vectors.where("id < 3"), F.col("id") == 0).collect()
    assert len(few) == 2


def test_graph_finds_most_neighbours(spark):
    rows, table = made_up_vectors(spark, 1.0)
    vectors = usable_vectors(table, "vec_id", "embedding")
    found = graph_search.nearest_neighbours(vectors, F.col("id") % 20 == 0, 10).collect()
    hits = 0
    for q in range(0, 700, 20):
        own = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        scores = np.delete(rows @ rows[q], q)
        assert len(own) == 10 and [r["score"] for r in own] == sorted((r["score"] for r in own), reverse=True)
        assert all(r["score"] == pytest.approx(rows[r["id"]] @ rows[q]) and r["id"] != q for r in own)
        hits += sum(r["score"] >= np.sort(scores)[-10] - 1e-9 for r in own)
    assert hits >= 0.9 * 350
    assert graph_search.nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0
    assert graph_search.nearest_neighbours(vectors.where("id < 3"), F.col("id") == 0).count() == 2


@pytest.mark.parametrize("lengths", ["spread", "outlier"])
def test_graph_finds_neighbours_of_uneven_length(lengths):
    """One shard of random directions, whose lengths vary or of which one is very long."""
    rng = np.random.default_rng(6)
    rows = rng.normal(0, 1, (8192, 64))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    if lengths == "spread":
        rows *= rng.lognormal(0, 0.5, (8192, 1))
    else:
        rows[77] *= 5000
    single = graph_search._single(rows)
    near = graph_search.search_graph(single, graph_search.build_graph(single), graph_search._single(rows[::20]), graph_search.BEAM)
    scores = rows[::20] @ rows.T
    best = np.argsort(-scores, axis=1)[:, :20]
    assert np.mean([len(set(b) & set(n)) / 20 for b, n in zip(best, near)]) >= 0.9


def test_blocks_meet_in_every_partition(spark, monkeypatch):
    monkeypatch.setattr(bit_sliced_search, "BLOCK_ROWS", 100)
    monkeypatch.setattr(bit_sliced_search, "QUERY_ROWS", 10)
    monkeypatch.setattr(graph_search, "SHARD_ROWS", 100)
    monkeypatch.setattr(graph_search, "QUERY_ROWS", 10)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        test_inner_products_are_exact(spark)
        test_graph_finds_most_neighbours(spark)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_model_tables_are_not_collected_in_one_piece(spark, monkeypatch):
    documents = spark.createDataFrame([(i, f"one two {i}") for i in range(20)], "doc_id long, text string")
    collected = []
    whole = type(documents).collect
    monkeypatch.setattr(type(documents), "collect", lambda df: collected.extend(df.columns) or whole(df))
    language_model.score_documents(documents, documents)
    assert collected and not {"filter", "words", "counts"} & set(collected)


def test_scoring_works_on_little_text_at_a_time(spark, monkeypatch):
    documents = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    passes = []
    whole = type(documents).mapInArrow
    monkeypatch.setattr(type(documents), "mapInArrow", lambda df, run, schema: passes.append(run) or whole(df, run, schema))
    language_model.score_documents(documents, documents)
    texts = ["one two three " * 5000] * 100  # 7 MB
    batch = pa.RecordBatch.from_arrays([pa.array(range(100)), pa.array(texts), pa.array(range(100))], names=["id", "text", "text_key"])
    tracemalloc.start()
    scored = sum(part.num_rows for part in passes[-1](iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert scored == 100 and peak < 80e6, peak
