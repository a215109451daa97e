"""Answering related-products requests while new runs are published.

Two streams: logged requests, and the lists of the runs. Before a micro-batch of
requests is answered, all lists that have arrived are published to the shop's lasting
place, so a run that went live while the job works is used without a restart. Each
request gets its answer from the run that was live when it arrived, so how arrivals are
divided into micro-batches changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kindred.operators.publishing import answer_from_live_runs
from kindred.sources import live_documents


def publish_arrived(lists: DataFrame, place: str, checkpoint_path: str) -> None:
    """Publish the lists that have arrived since the last call, and return."""

    def publish(batch: DataFrame, _: int) -> None:
        live_documents.publish_lists(batch.sparkSession, place, batch, add=True)

    writer = lists.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint_path)
    writer.trigger(availableNow=True).start().awaitTermination()


def answer_from_runs_as_published(
    requests: DataFrame, lists: DataFrame, place: str, table_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Start answering: ``request_id, sku, run_id, found, related_skus`` for each
    distinct request, read with ``read_answers``.

    A micro-batch that is repeated after a stop replaces its own answers, so every
    request is answered once. The ids seen so far stay in the query's state.
    """

    def answer(batch: DataFrame, batch_id: int) -> None:
        publish_arrived(lists, place, f"{checkpoint_path}/lists")
        spark = batch.sparkSession
        live = live_documents.live_runs(live_documents.published(spark, place))
        answers = answer_from_live_runs(batch, [(p.run_id, p.live_from) for p in live], live_documents.read_lists(spark, live))
        answers.write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")

    writer = requests.dropDuplicates(["request_id"]).writeStream.foreachBatch(answer)
    writer = writer.option("checkpointLocation", f"{checkpoint_path}/requests")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_answers(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).drop("batch")
