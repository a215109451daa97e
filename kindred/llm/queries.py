"""The operators of this package applied to the tables of a folder.

Every function takes ``(spark, tables_dir)`` and works on whole tables:
``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm import (
    bit_sliced_search,
    graph_search,
    language_id,
    language_model,
    line_dedup,
    mixing,
    near_duplicates,
    packing,
    passages,
    pivot_clustering,
    quality,
    source_divergence,
    token_counts,
)
from kindred.llm.blocks import usable_vectors
from kindred.workspace import materialize

END_ID = 1
GOOD_QUALITY = 0.3


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(documents: DataFrame) -> DataFrame:
    """Pieces of packed sequences with a checksum of their token ids."""
    with open(_vocabulary("word_bpe_49k.json"), encoding="utf-8") as file:
        pieces = packing.pack_documents(documents, file.read(), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens."""
    return packed_documents(_table(spark, tables_dir, "documents"))


def drop_boilerplate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text of every web page without the lines its host repeats on many pages."""
    pages = _table(spark, tables_dir, "pages").select("page_id", F.lower(F.expr("try_parse_url(url, 'HOST')")).alias("host"), line_dedup.html_lines(F.col("html")).alias("text"))
    return line_dedup.drop_boilerplate_lines(materialize(pages), "host")


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and tokens of every document."""
    scores = token_counts.piece_scores(_vocabulary("piece_bpe_32k.model"))
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), scores)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of nearly equal documents that each document belongs to."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, tables_dir, "documents"), words_per_shingle=4)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def top_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector, on components cut to 1/1024."""
    vectors = usable_vectors(_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    vectors = vectors.withColumn("vector", F.transform("vector", lambda x: F.floor(x * 1024).cast("long")))
    found = bit_sliced_search.top_by_inner_product(vectors, F.col("id") % 100 == 0, 10)
    return found.withColumnRenamed("id", "vec_id")


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    held_out = language_id.crc_remainder("doc_id", 3) == 1
    documents = _table(spark, tables_dir, "documents")
    languages, weights = language_id.fit_language_model(documents.where(~held_out))
    found = language_id.identify_languages(documents.select("doc_id", "text"), languages, weights)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.code").alias("lang_pred"), F.col("language.score").alias("score"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled ones."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = language_id.crc_remainder("doc_id", 5) == 0
    weights = quality.fit_quality_model(documents, _table(spark, tables_dir, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality.quality_of(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into a mix with sources weighted 1, 2, 3
    in turn."""
    mixed = mixing.mix_sources(_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def score_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log-probability of every document under a model of four fifths of them."""
    remainder = language_id.crc_remainder("doc_id", 5)
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = language_model.score_documents(documents, documents.where(remainder != 1)).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", (remainder == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the twenty nearest vectors of every twentieth one."""
    vectors = usable_vectors(_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    vectors = vectors.where(F.exists("vector", lambda x: x != 0))
    return graph_search.nearest_neighbours(vectors, F.col("id") % 20 == 0, 20).withColumnRenamed("id", "vec_id")


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty groups of the vectors with 64 components, after five rounds, with how
    closely each group and the whole table stand around their centroids."""
    vectors = usable_vectors(_table(spark, tables_dir, "embeddings"), "vec_id", "embedding").where(F.size("vector") == 64)
    vectors = vectors.withColumn("vector", pivot_clustering.whole_components(F.col("vector"), 256))
    order = F.sha2(F.concat(F.lit("2:"), F.col("id").cast("string")), 256)
    starts = np.array([r["vector"] for r in vectors.orderBy(order, "vector").limit(40).collect()], np.int64)
    assigned, centroids = pivot_clustering.cluster_vectors(vectors, starts, rounds=5)
    assigned = materialize(assigned)
    inertia = {r["cluster"]: int(r["inertia"]) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = [(c, own, sum(inertia.values()), digests[c]) for c, own in inertia.items()]
    clusters = spark.createDataFrame(clusters, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    found = assigned.join(F.broadcast(clusters), "cluster")  # at most forty rows
    return found.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def drop_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document keeps, and a digest of them, when every word in a
    passage of 35 words that also stands elsewhere goes."""
    found = passages.drop_repeated_passages(_table(spark, tables_dir, "documents").select("doc_id", "text"), words=35)
    return found.select("doc_id", "passages.n_words", "passages.n_removed", F.sha2("passages.kept", 256).alias("kept_sha256"))


def compare_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the word use of every source is from the others of its language, and the
    terms that set it apart."""
    return source_divergence.compare_sources(_table(spark, tables_dir, "documents"))
