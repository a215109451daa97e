"""Running event counts kept up to date by merging each day's arrivals.

The counts table is keyed by (clientId, eventType, sku). Each day's batch (rows
received on one UTC date) is counted as ``count_events`` counts the whole
journey, then merged: existing keys add the day's count, new keys are inserted.
Counts are additive, so the merged table equals a recount of the whole history
whatever order the batches arrive in.

Keys are spread over buckets by a hash, and a bucket is a few layers of change files: a
merge adds one layer to each bucket that its keys fall into and leaves the files of all
others as they are. It takes up those of the bucket's newest layers that are not much
larger than what it brings, so layers grow in size with their age: a bucket has about
log(merges) of them, and a count is rewritten about as often. Reading adds the layers up.

Every merge writes its layers into a new version folder, then the list of all live
layers, and last appends (batch date, version) to a small merge log. A version without a
log entry is ignored, so a merge that stops half-way leaves the table as it was; a
batch already in the log is skipped, so merging it again changes nothing; after
a stop, the next run starts with the first unmerged date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.operators.interactions import matched_event_counts
from kindred.workspace import materialize

KEYS = ["clientId", "eventType", "sku"]
COUNTS_SCHEMA = "clientId string, eventType string, sku string, count bigint"
LOG_SCHEMA = "batch_date date, version int"
LAYERS_SCHEMA = "bucket int, version int, rows bigint"
BUCKETS = 32
# A merge takes up a layer of at most this many times the rows that it brings.
TAKEN_UP = 2


def arrival_date(ts: F.Column) -> F.Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def add_up(counts: DataFrame, *keys: str) -> DataFrame:
    """One row per key with its whole count."""
    return counts.groupBy(*keys, *KEYS).agg(F.sum("count").cast("bigint").alias("count"))


class CountsTable:
    """A counts table in layers with a merge log, under one folder. ``buckets`` is for a
    new table; another number later gives the same counts from more layers."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        self.spark = spark
        self.buckets = buckets
        self.folder = folder.rstrip("/")
        self.log_path = f"{self.folder}/_merge_log"
        self._log = None

    def log(self) -> list:
        if self._log is None:
            try:
                self._log = (
                    self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path).orderBy("version").collect()
                )
            except AnalysisException:
                self._log = []
        return self._log

    def merged_dates(self) -> set[dt.date]:
        return {r["batch_date"] for r in self.log()}

    def current_version(self) -> int | None:
        entries = self.log()
        return max(r["version"] for r in entries) if entries else None

    def layers(self) -> list:
        """The live layers, newest first; a few per bucket. ``rows`` counts what the merged
        batches brought, so keys that came again count again."""
        version = self.current_version()
        if version is None:
            return []
        stored = self.spark.read.schema(LAYERS_SCHEMA).parquet(f"{self.folder}/layers/v{version}")
        return stored.orderBy(F.desc("version"), "bucket").collect()

    def _rows(self, layers: list) -> DataFrame:
        if not layers:
            return self.spark.createDataFrame([], f"{COUNTS_SCHEMA}, bucket int")
        paths = [f"{self.folder}/counts/version={r['version']}/bucket={r['bucket']}" for r in layers]
        reader = self.spark.read.schema(f"{COUNTS_SCHEMA}, bucket int").option("basePath", f"{self.folder}/counts")
        return reader.parquet(*paths).select(*KEYS, "count", "bucket")

    def read(self) -> DataFrame:
        return add_up(self._rows(self.layers()))

    def merge(self, batch_dates: list[dt.date], batch_counts: DataFrame) -> bool:
        """Merge the counts of the given, not yet merged, arrival dates as one
        new version; the dates are logged only after the version is written."""
        pending = [d for d in batch_dates if d not in self.merged_dates()]
        if not pending:
            return False
        version = (self.current_version() or 0) + 1
        bucket = F.pmod(F.xxhash64(*KEYS), F.lit(self.buckets)).cast("int").alias("bucket")
        batch = materialize(batch_counts.select(*KEYS, "count", bucket), f"{self.folder}/arrivals/v{version}")
        brought = {r["bucket"]: r["count"] for r in batch.groupBy("bucket").count().collect()}
        kept, taken, closed = [], [], set()
        for layer in self.layers():
            at = layer["bucket"]
            if at in brought and at not in closed and layer["rows"] <= TAKEN_UP * brought[at]:
                taken.append(layer)
                brought[at] += layer["rows"]
            else:
                closed.add(at)
                kept.append(tuple(layer))
        if brought:
            # Few files per bucket, yet a bucket too large for one task is split.
            counts = add_up(batch.unionByName(self._rows(taken)), "bucket").hint("rebalance", "bucket")
            counts.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.folder}/counts/version={version}")
            kept += [(at, version, rows) for at, rows in brought.items()]
        layers = self.spark.createDataFrame(kept, LAYERS_SCHEMA)
        layers.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/layers/v{version}")
        entries = self.spark.createDataFrame([(d, version) for d in pending], LOG_SCHEMA)
        entries.coalesce(1).write.mode("append").parquet(self.log_path)
        self._log = None
        return True


def _day_range(days: list[dt.date]) -> F.Column:
    """Rows received on one of ``days``, as ranges on the raw timestamp so the
    filter reaches the Parquet scan; consecutive days form one range."""
    runs: list[list[dt.date]] = []
    for day in sorted(days):
        if runs and (day - runs[-1][1]).days == 1:
            runs[-1][1] = day
        else:
            runs.append([day, day])
    cond = None
    for first, last in runs:
        start = dt.datetime(first.year, first.month, first.day, tzinfo=dt.timezone.utc)
        end = dt.datetime(last.year, last.month, last.day, tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
        part = (F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(end))
        cond = part if cond is None else (cond | part)
    return cond


def upsert_daily_counts(
    journey: DataFrame,
    catalog: DataFrame,
    table: CountsTable,
    dates: list[dt.date] | None = None,
    days_per_merge: int | None = None,
) -> DataFrame:
    """Merge every not yet merged arrival date of ``journey`` (which must carry
    ``received_at``) into ``table``, oldest first, and return the merged counts.

    A scheduled daily run finds one new date and merges it. A run that catches
    up on several dates merges them ``days_per_merge`` at a time (all at once by
    default): their counts are computed in one distributed job and upserted in
    one keyed merge, which is equal to merging them one by one because counts add.
    """
    if dates is None:
        # One row per arrival day reaches the driver.
        dates = [
            r["d"]
            for r in journey.select(arrival_date(F.col("received_at")).alias("d"))
            .distinct()
            .orderBy("d")
            .collect()
        ]
    done = table.merged_dates()
    pending = [d for d in sorted(dates) if d not in done]
    step = days_per_merge or max(1, len(pending))
    for i in range(0, len(pending), step):
        days = pending[i : i + step]
        batch = journey.where(_day_range(days))
        table.merge(days, matched_event_counts(batch, catalog))
    return table.read()
