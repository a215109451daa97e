"""Readers for the job's input tables.

Every reader takes a path (a file or folder), checks the columns the job needs by
name and returns them with fixed types. Text columns are never trimmed, re-cased
or parsed: SKUs and visitor keys that look numeric stay text.

Parquet is the default format. CSV exports, as the shop's systems deliver them,
are read with every column as text (``format="csv"``), quoted fields that span
lines and doubled quotes inside quoted fields; when an export has no ``seq``
column, file order is derived from the files themselves (``with_file_order``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.schema import (
    CATALOG_COLUMNS,
    CATALOG_REQUIRED,
    CATALOG_SCHEMA,
    JOURNEY_COLUMNS,
    JOURNEY_REQUIRED,
)


class MissingColumnsError(ValueError):
    """An input table lacks a column the job needs."""


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def require_columns(df: DataFrame, required: Iterable[str], what: str) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} lacks required column(s): {', '.join(missing)}")


def _read_any(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        return (
            spark.read.option("header", True)
            .option("escape", '"')
            .option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("inferSchema", False)
            .csv(path)
        )
    raise ValueError(f"unknown format {fmt!r}")


FILE_OFFSET_BITS = 44


def with_file_order(df: DataFrame) -> DataFrame:
    """Add ``seq``, a bigint that orders rows as they stand in their files.

    Used for text exports that carry no order column. Within a file split the
    scan numbers rows in order; a row's byte offset is at least the split's
    start plus its index (every row takes at least one byte), so
    ``split start + index`` is unique and ordered across the splits of a file.
    Files are ordered by path, and each file's rank fills the high bits. Only
    one row per file reaches the driver, and one row per split is broadcast.
    """
    spark = df.sparkSession
    rows = df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )
    firsts = rows.groupBy("_file", "_block").agg(F.min("_row").alias("_first"))
    files = sorted(r["_file"] for r in rows.select("_file").distinct().collect())
    ranks = spark.createDataFrame(list(enumerate(files)), "_file_rank bigint, _file string")
    seq = (
        F.col("_file_rank") * F.lit(1 << FILE_OFFSET_BITS)
        + F.col("_block")
        + (F.col("_row") - F.col("_first"))
    )
    return (
        rows.join(F.broadcast(firsts), ["_file", "_block"])
        .join(F.broadcast(ranks), "_file")
        .withColumn("seq", seq.cast("bigint"))
        .drop("_file", "_block", "_row", "_first", "_file_rank")
    )


def _typed(df: DataFrame, schema) -> DataFrame:
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_catalog(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The product catalog, one row per catalog line, every line kept.

    Columns ``seq, sku, product_url, name, category, brand, price``; ``seq`` is
    the line's file order. Fails when ``sku``, ``product_url`` or ``name`` is
    missing. Optional attributes that a delivery lacks come back as nulls.
    """
    raw = _read_any(spark, path, fmt)
    require_columns(raw, CATALOG_REQUIRED, "product catalog")
    if "seq" not in raw.columns:
        if fmt != "csv":
            require_columns(raw, ("seq",), "product catalog")
        raw = with_file_order(raw)
    return _typed(raw, CATALOG_SCHEMA).select(*CATALOG_COLUMNS)


def read_journey(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The clickstream with its fixed schema: ``seq`` (file order) and four text
    columns ``clientId, eventType, eventData, dateHourMinute``.

    Fails when any of the four text columns is missing. ``dateHourMinute`` keeps
    whatever layout it has; only whether it is null matters downstream.
    """
    raw = _read_any(spark, path, fmt)
    require_columns(raw, JOURNEY_REQUIRED, "journey")
    if "seq" not in raw.columns:
        if fmt != "csv":
            require_columns(raw, ("seq",), "journey")
        raw = with_file_order(raw)
    return raw.select(
        F.col("seq").cast("bigint").alias("seq"),
        *[F.col(c).cast("string").alias(c) for c in JOURNEY_REQUIRED],
    )


def read_journey_with_arrival(spark: SparkSession, path: str) -> DataFrame:
    """The clickstream plus ``received_at``, for jobs that batch by arrival."""
    raw = spark.read.parquet(path)
    require_columns(raw, JOURNEY_REQUIRED + ("seq", "received_at"), "journey")
    return raw.select(*JOURNEY_COLUMNS, F.col("received_at").cast("timestamp").alias("received_at"))


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """The related-products request log: ``request_id, received_at, body``."""
    raw = spark.read.parquet(path)
    require_columns(raw, ("request_id", "received_at", "body"), "request log")
    return raw.select(
        F.col("request_id").cast("bigint").alias("request_id"),
        F.col("received_at").cast("timestamp").alias("received_at"),
        F.col("body").cast("string").alias("body"),
    )


def read_trials(spark: SparkSession, path: str) -> DataFrame:
    """Hyper-parameter settings of the random search, one row per trial."""
    raw = spark.read.parquet(path)
    require_columns(raw, ("trial", "factors", "iterations", "regularization", "alpha"), "search trials")
    return raw.select(
        F.col("trial").cast("int").alias("trial"),
        F.col("factors").cast("int").alias("factors"),
        F.col("iterations").cast("int").alias("iterations"),
        F.col("regularization").cast("double").alias("regularization"),
        F.col("alpha").cast("double").alias("alpha"),
    )


def read_published_lists(spark: SparkSession, path: str) -> DataFrame:
    """The related-products lists of the runs kept so far, one row per run and SKU."""
    raw = spark.read.parquet(path)
    require_columns(raw, ("list_id", "run_id", "published_at", "sku", "related_skus"), "published lists")
    return raw.select(
        F.col("list_id").cast("bigint").alias("list_id"),
        F.col("run_id").cast("string").alias("run_id"),
        F.col("published_at").cast("timestamp").alias("published_at"),
        F.col("sku").cast("string").alias("sku"),
        F.col("related_skus").cast("array<string>").alias("related_skus"),
    )


def read_item_factors(spark: SparkSession, path: str) -> DataFrame:
    """Saved item factors: ``product_int_id bigint, sku string, features array<float>``."""
    raw = spark.read.parquet(path)
    require_columns(raw, ("product_int_id", "sku", "features"), "item factors")
    return raw.select(
        F.col("product_int_id").cast("bigint").alias("product_int_id"),
        F.col("sku").cast("string").alias("sku"),
        F.col("features").cast("array<float>").alias("features"),
    )


def read_client_factors(spark: SparkSession, path: str) -> DataFrame:
    """Saved visitor factors: ``client_int_id bigint, clientId string, features array<float>``."""
    raw = spark.read.parquet(path)
    require_columns(raw, ("client_int_id", "clientId", "features"), "client factors")
    return raw.select(
        F.col("client_int_id").cast("bigint").alias("client_int_id"),
        F.col("clientId").cast("string").alias("clientId"),
        F.col("features").cast("array<float>").alias("features"),
    )


class Tables:
    """The job's input tables in one folder of Parquet files (``<name>.parquet``)."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def path(self, name: str) -> str:
        return table_path(self.dir, name)

    def catalog(self) -> DataFrame:
        return read_catalog(self.spark, self.path("product_catalog"))

    def journey(self) -> DataFrame:
        return read_journey(self.spark, self.path("journey"))

    def journey_with_arrival(self) -> DataFrame:
        return read_journey_with_arrival(self.spark, self.path("journey"))

    def requests(self) -> DataFrame:
        return read_requests(self.spark, self.path("lookup_requests"))

    def trials(self) -> DataFrame:
        return read_trials(self.spark, self.path("search_trials"))

    def published_lists(self) -> DataFrame:
        return read_published_lists(self.spark, self.path("published_lists"))

    def item_factors(self) -> DataFrame:
        return read_item_factors(self.spark, self.path("item_factors"))

    def client_factors(self) -> DataFrame:
        return read_client_factors(self.spark, self.path("client_factors"))
