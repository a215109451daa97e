"""Approximate nearest neighbours by a navigable small-world graph per shard.

Rows are dealt into shards of bounded size. Each shard's graph has layers that thin
out upward; on every layer a row links to near rows among those before it, chosen so
that the links point in different directions, and back. A query walks down from the
top layer and then explores the lowest one from its best finds. The graph is a flat
array of row numbers per layer. The shards' best rows are merged.

Near means a large inner product throughout, also between the rows of a graph, so
that long vectors, which many queries look for, are linked from everywhere.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.llm.blocks import best_per_query, block_count, deal
from kindred.workspace import materialize

SHARD_ROWS = 8_192
QUERY_ROWS = 2_048
LINKS = 16
CANDIDATES = 48
BEAM = 128
EXPANDED = 4


def _spread_links(rows: np.ndarray, near: np.ndarray, closeness: np.ndarray, most: int) -> np.ndarray:
    """Choose up to ``most`` of each row's candidates ``near`` (closest first, -1:
    none). One that is closer to a chosen one than to the row is put last."""
    out = np.full((len(near), most), -1, np.int32)
    for at in range(0, len(near), 256):
        part, close = near[at : at + 256], closeness[at : at + 256]
        vectors = rows[part]
        between = vectors @ vectors.transpose(0, 2, 1)
        chosen = np.zeros(part.shape, bool)
        for c in range(part.shape[1]):
            hidden = (chosen & (between[:, c] >= close[:, c, None])).any(axis=1)
            chosen[:, c] = ~hidden & (part[:, c] >= 0) & (chosen.sum(axis=1) < most)
        order = np.argsort(~chosen + 2 * (part < 0), axis=1, kind="stable")[:, :most]
        out[at : at + 256, : order.shape[1]] = np.take_along_axis(part, order, axis=1)
    return out


def _link_layer(rows: np.ndarray, members: np.ndarray, most: int) -> np.ndarray:
    """The links of one layer: (all rows, ``most``), -1 where there is none."""
    vectors, count = rows[members], min(CANDIDATES, len(members))
    near = np.full((len(members), count), -1, np.int64)
    close = np.full((len(members), count), -np.inf, np.float32)
    for at in range(0, len(members), 512):
        scores = vectors[at : at + 512] @ vectors.T
        scores[np.arange(len(members)) >= np.arange(at, at + len(scores))[:, None]] = -np.inf
        best = np.argpartition(-scores, count - 1, axis=1)[:, :count]
        value = np.take_along_axis(scores, best, axis=1)
        order = np.argsort(-value, axis=1)
        close[at : at + 512] = np.take_along_axis(value, order, axis=1)
        near[at : at + 512] = np.where(close[at : at + 512] > -np.inf, np.take_along_axis(best, order, axis=1), -1)
    forward = _spread_links(vectors, near, close, most // 2)
    source, slot = np.nonzero(forward >= 0)
    target = forward[source, slot]
    a, b = np.concatenate([source, target]), np.concatenate([target, source])
    value = np.einsum("nd,nd->n", vectors[a], vectors[b])
    order, near_most = np.lexsort((-value, a)), 2 * most
    a, b, value = a[order], b[order], value[order]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    kept = place < near_most
    near = np.full((len(members), near_most), -1, np.int64)
    close = np.full(near.shape, -np.inf, np.float32)
    near[a[kept], place[kept]], close[a[kept], place[kept]] = b[kept], value[kept]
    linked = _spread_links(vectors, near, close, most)
    out = np.full((len(rows), most), -1, np.int32)
    out[members] = np.where(linked >= 0, members[linked], -1)
    return out


def build_graph(rows: np.ndarray) -> np.ndarray:
    """Links of all layers, lowest first: (layers, rows, links). Every layer keeps
    about one row in ``LINKS`` of the one below."""
    height = np.floor(-np.log(1 - np.random.default_rng(7).random(len(rows))) / np.log(LINKS)).astype(int)
    height = np.minimum(height, np.sort(height)[-min(LINKS, len(height))])
    return np.stack([_link_layer(rows, np.flatnonzero(height >= h), 2 * LINKS) for h in range(height.max() + 1)])


def _explore(rows: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> np.ndarray:
    """The ``beam`` best rows that each query reaches from its ``start`` rows, best
    first (-1: none). All queries move together, each from its best rows whose
    links it has not followed yet."""
    every = np.arange(len(queries))
    seen = np.zeros((len(queries), len(rows)), np.int16)
    best = np.full((len(queries), beam), -1, np.int64)
    score = np.full(best.shape, -np.inf, np.float32)
    width = min(beam, start.shape[1])
    best[:, :width] = start[:, :width]
    held = best >= 0
    score[held] = np.einsum("nd,nd->n", rows[best[held]], queries[np.nonzero(held)[0]])
    seen[np.nonzero(held)[0], best[held]] = 1
    followed = ~held
    while len(every := np.flatnonzero(~followed.all(axis=1))):
        waiting = np.where(followed[every], -np.inf, score[every])
        step = np.argsort(-waiting, axis=1)[:, : min(EXPANDED, beam)]
        valid = np.take_along_axis(waiting, step, axis=1) > -np.inf
        followed[every[:, None], step] = True
        near = np.where(valid[:, :, None], links[best[every[:, None], step]], -1).reshape(len(every), -1)
        who, slot = np.nonzero(near >= 0)
        to = near[who, slot]
        fresh = seen[every[who], to] == 0
        who, slot, to = who[fresh], slot[fresh], to[fresh]
        seen[every[who], to] = slot + 1
        once = seen[every[who], to] == slot + 1
        who, slot, to = who[once], slot[once], to[once]
        new = np.full(near.shape, -np.inf, np.float32)
        new[who, slot] = np.einsum("nd,nd->n", rows[to], queries[every[who]])
        merged = np.concatenate([score[every], new], axis=1)
        top = np.argpartition(-merged, beam - 1, axis=1)[:, :beam]
        score[every] = np.take_along_axis(merged, top, axis=1)
        best[every] = np.take_along_axis(np.concatenate([best[every], near], axis=1), top, axis=1)
        ended = np.concatenate([followed[every], ~np.isfinite(new)], axis=1)
        followed[every] = np.take_along_axis(ended, top, axis=1)
    order = np.argsort(-score, axis=1)
    return np.where(np.take_along_axis(score, order, axis=1) > -np.inf, np.take_along_axis(best, order, axis=1), -1)


def search_graph(rows: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam: int) -> np.ndarray:
    """Row numbers near each query, best first, -1 where fewer were reached."""
    found = []
    for at in range(0, len(queries), 512):
        part = queries[at : at + 512]
        top = np.flatnonzero((graph[-1] >= 0).any(axis=1))[:1] if len(graph) > 1 else np.zeros(1, int)
        near = np.tile(top if len(top) else [0], (len(part), 1))
        for layer in graph[:0:-1]:
            near = _explore(rows, layer, part, near, LINKS)
        found.append(_explore(rows, graph[0], part, near, min(beam, len(rows))))
    return np.concatenate(found)


def _single(vectors: np.ndarray) -> np.ndarray:
    """Vectors in single precision, scaled so that no inner product overflows."""
    return (vectors / np.abs(vectors).max()).astype(np.float32)


def _build_shard(shard: pd.DataFrame) -> pd.DataFrame:
    shard = shard.sort_values("id")
    vectors = np.stack(shard["vector"]).astype(np.float64)
    graph = build_graph(_single(vectors))
    return pd.DataFrame(
        {
            "width": [vectors.shape[1]], "shard": [shard["shard"].iloc[0]], "layers": [len(graph)],
            "ids": [shard["id"].to_numpy(np.int64).tobytes()], "vectors": [vectors.tobytes()], "links": [graph.tobytes()],
        }
    )


def build_index(vectors: DataFrame) -> DataFrame:
    """One row per shard: ``ids``, ``vectors`` and ``links`` as flat arrays of
    ``vectors`` (``id``, unique, and ``vector``, doubles without nulls, not all
    zero). Vectors of different lengths get shards of their own."""
    shards = block_count(vectors.count(), SHARD_ROWS)
    rows = vectors.select("id", "vector", F.size("vector").alias("width"), F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"))
    schema = "width int, shard int, layers int, ids binary, vectors binary, links binary"
    return rows.groupBy("width", "shard").applyInPandas(_build_shard, schema)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, beam: int = BEAM) -> DataFrame:
    """For each query about its ``k`` other rows with the largest inner product.

    ``vectors`` is as for ``build_index``; ``is_query`` marks the queries. Returns
    ``query_id``, ``rank`` (from 1), ``id`` and ``score`` (the inner product in double
    precision); ties go to the smaller id. An empty table gives an empty result.
    """
    index = materialize(build_index(vectors))
    queries = vectors.where(is_query).select("id", "vector", F.size("vector").alias("width"))
    shards, blocks = max(1, index.agg(F.max("shard")).first()[0] or 0) + 1, block_count(queries.count(), QUERY_ROWS)
    queries = deal(queries, "query_block", blocks, "shard", shards)
    index = index.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(queries: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        found = []
        for shard in index.itertuples():
            if queries.empty:
                break
            ids = np.frombuffer(shard.ids, np.int64)
            rows = np.frombuffer(shard.vectors).reshape(len(ids), -1)
            graph = np.frombuffer(shard.links, np.int32).reshape(shard.layers, len(ids), -1)
            wanted = np.stack(queries["vector"])
            near = search_graph(_single(rows), graph, _single(wanted), max(beam, k + 1))
            who, slot = np.nonzero(near >= 0)
            to = near[who, slot]
            pairs = pd.DataFrame({"query_id": queries["id"].to_numpy()[who], "id": ids[to], "score": np.einsum("nd,nd->n", wanted[who], rows[to])})
            pairs = pairs[pairs["query_id"] != pairs["id"]].sort_values(["query_id", "score", "id"], ascending=[True, False, True])
            found.append(pairs.groupby("query_id").head(k))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})

    key = ["width", "shard", "query_block"]
    found = queries.groupBy(*key).cogroup(index.groupBy(*key)).applyInPandas(search, "query_id long, id long, score double")
    return best_per_query(found, k, F.col("score").desc()).select("query_id", "rank", "id", "score")
