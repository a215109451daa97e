"""Answering related-products requests continuously as they are logged.

Requests stream in; the published lists are a static table read when the query
starts. A retried log write repeats a request's whole row (same id and arrival
time), so copies are dropped by request id. Answers go to a file sink whose
checkpoint makes each request's answer land exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kindred.functions.requests import request_sku


def answers(stream: DataFrame, nested: DataFrame) -> DataFrame:
    """Streaming ``request_id, sku, found, related`` for each distinct request.

    Requests are answered however late they arrive, so the ids seen so far stay in
    the query's state; a state store that keeps its rows on disk suits long logs.
    """
    unique = stream.dropDuplicates(["request_id"])
    asked = unique.select("request_id", request_sku(F.col("body")).alias("sku"))
    lists = nested.select(F.col("sku").alias("list_sku"), "related")
    return asked.join(lists, asked["sku"] == lists["list_sku"], "left").select(
        "request_id", "sku", F.col("list_sku").isNotNull().alias("found"), "related"
    )


def serve_continuously(
    stream: DataFrame,
    nested: DataFrame,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    writer = (
        answers(stream, nested)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
