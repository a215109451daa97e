"""Streaming jobs: results equal the batch jobs and restarts are exactly once."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindred.operators import interactions as inter
from kindred.operators.publishing import lookup_related
from kindred.sources.tables import Tables
from kindred.streaming import interaction_counts, landing, live_lookup, related_lookup


def _source(spark, df, folder, parts):
    df.withColumn("part", F.pmod(F.col("seq"), F.lit(parts))).write.partitionBy("part").parquet(folder)
    return (
        spark.readStream.schema(T.StructType(df.schema.fields + [T.StructField("part", T.IntegerType())]))
        .option("maxFilesPerTrigger", 2)
        .option("basePath", folder)
        .parquet(folder)
        .drop("part")
    )


def test_landing_twice_lands_each_row_once(spark, sf0001, scratch_dir):
    base = os.path.join(scratch_dir, uuid.uuid4().hex)
    journey = Tables(spark, sf0001).journey_with_arrival()
    stream = _source(spark, journey, f"{base}/src", 6)
    landing.land_journey(stream, f"{base}/landed", f"{base}/ckpt").awaitTermination()
    # A restart with the same checkpoint finds nothing new to land.
    landing.land_journey(stream, f"{base}/landed", f"{base}/ckpt").awaitTermination()
    landed = spark.read.parquet(f"{base}/landed")
    assert sorted(landed.collect()) == sorted(journey.collect())


def test_streamed_ratings_equal_batch_ratings(spark, sf0001, scratch_dir):
    base = os.path.join(scratch_dir, uuid.uuid4().hex)
    t = Tables(spark, sf0001)
    journey, catalog = t.journey_with_arrival(), t.catalog()
    stream = _source(spark, journey, f"{base}/src", 5)
    interaction_counts.maintain_ratings(stream, catalog, f"{base}/out", f"{base}/ckpt").awaitTermination()
    interaction_counts.maintain_ratings(stream, catalog, f"{base}/out", f"{base}/ckpt").awaitTermination()
    assert spark.read.parquet(f"{base}/out").select("batch_id").distinct().count() > 1
    got = interaction_counts.current_ratings(spark, f"{base}/out")
    want = inter.rated_pairs(journey, catalog)
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_streamed_lookup_answers_each_request_once(spark, sf0001, scratch_dir):
    base = os.path.join(scratch_dir, uuid.uuid4().hex)
    t = Tables(spark, sf0001)
    requests = t.requests()
    nested = spark.createDataFrame(
        [("X1", {"1": ("X2", "Two")})], "sku string, related map<string,struct<sku:string,name:string>>"
    )
    src = requests.withColumn("seq", F.col("request_id"))
    stream = _source(spark, src, f"{base}/src", 4).drop("seq")
    related_lookup.serve_continuously(stream, nested, f"{base}/out", f"{base}/ckpt").awaitTermination()
    related_lookup.serve_continuously(stream, nested, f"{base}/out", f"{base}/ckpt").awaitTermination()
    got = spark.read.parquet(f"{base}/out")
    assert got.count() == got.select("request_id").distinct().count()
    want = lookup_related(requests, nested)
    assert sorted((r.request_id, r.sku, r.found) for r in got.collect()) == sorted(
        (r.request_id, r.sku, r.found) for r in want.collect()
    )


def test_late_requests_are_answered(spark, sf0001, scratch_dir):
    """Days arrive out of order, one file per micro-batch."""
    base = os.path.join(scratch_dir, uuid.uuid4().hex)
    requests = spark.read.parquet(f"{sf0001}/lookup_requests.parquet")
    for part in (5, 0, 7, 2, 6, 1, 4, 3):
        requests.where(F.pmod(F.dayofmonth("received_at"), F.lit(8)) == part).coalesce(1).write.mode("append").parquet(f"{base}/src")
    stream = spark.readStream.schema(requests.schema).option("maxFilesPerTrigger", 1).parquet(f"{base}/src")
    lists = spark.createDataFrame([], "sku string, related map<string,string>")
    related_lookup.serve_continuously(stream, lists, f"{base}/answers", f"{base}/ckpt").awaitTermination()
    answered = spark.read.parquet(f"{base}/answers")
    assert answered.count() == requests.select("request_id").distinct().count()


def test_runs_published_on_the_way_are_used(spark, scratch_dir):
    """Made-up requests and runs: a run arrives in two parts, the second after a restart."""
    base = os.path.join(scratch_dir, uuid.uuid4().hex)
    noon = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)
    request_schema = "request_id bigint, received_at timestamp, body string"
    list_schema = "list_id bigint, run_id string, published_at timestamp, sku string, related_skus array<string>"

    def arrive(requests: list[tuple], lists: list[tuple]) -> dict:
        rows = [(i, noon + dt.timedelta(hours=h), '{"sku": "%s"}' % sku) for i, h, sku in requests]
        spark.createDataFrame(rows, request_schema).coalesce(1).write.mode("append").parquet(f"{base}/requests")
        rows = [(i, run, noon + dt.timedelta(hours=h), sku, [found]) for i, run, h, sku, found in lists]
        spark.createDataFrame(rows, list_schema).coalesce(1).write.mode("append").parquet(f"{base}/lists")
        streams = [
            spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{base}/{name}") for name, schema in (("requests", request_schema), ("lists", list_schema))
        ]
        live_lookup.answer_from_runs_as_published(*streams, f"{base}/place", f"{base}/answers", f"{base}/ckpt").awaitTermination()
        answers = live_lookup.read_answers(spark, f"{base}/answers").collect()
        assert len(answers) == len({r.request_id for r in answers})
        return {r.request_id: (r.run_id, r.related_skus) for r in answers}

    first = arrive([(1, -1, "A"), (2, 1, "A"), (2, 1, "A"), (3, 1, "B")], [(1, "r1", 0, "A", "x")])
    assert first == {1: (None, None), 2: ("r1", ["x"]), 3: ("r1", None)}
    later = arrive([(2, 1, "A"), (4, 2, "B"), (5, 6, "A")], [(3, "r1", 0, "B", "y"), (2, "r1", 0, "B", "old"), (4, "r2", 5, "A", "z")])
    assert later == first | {4: ("r1", ["y"]), 5: ("r2", ["z"])}
