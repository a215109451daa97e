"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables_dir)`` and
returns a DataFrame, which is written as Parquet before the next step reads it. All
but the last return the columns of the ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm import line_dedup, queries
from kindred.llm.mixing import mix_sources
from kindred.llm.near_duplicates import near_duplicate_groups
from kindred.llm.quality import fit_quality_model, quality_of
from kindred.workspace import materialize

GOOD_QUALITY = 0.3


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a model of the ``labels`` table takes for poor text."""
    model = fit_quality_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(quality_of(F.col("text"), model) >= GOOD_QUALITY)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out lines that stand in more than a tenth of a source's different texts,
    and long ones from all but one of the texts that share them."""
    return line_dedup.drop_repeated_lines(docs, "source").withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with nearly the same text, keep the one with the smallest id."""
    copies = near_duplicate_groups(docs).where("id != component_id")
    return docs.join(copies, docs["doc_id"] == copies["id"], "left_anti")


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or sample documents until the sources have their target weights."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    mixed = mix_sources(docs.select("doc_id", "text", "source", row))
    mixed = mixed.select("row", F.explode(F.array_repeat(F.lit(0), F.col("mix.copies"))))
    return mixed.select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into sequences of 2048 tokens."""
    return queries.packed_documents(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("source mixing", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs
