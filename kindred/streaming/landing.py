"""Landing the clickstream into a table as it arrives.

A file sink with a checkpoint records every committed micro-batch in its own
log, so a restart after a stop replays exactly the uncommitted batch: each row is
landed once, none is skipped, and readers of the table only see committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

LANDED_COLUMNS = ("seq", "clientId", "eventType", "eventData", "dateHourMinute", "received_at")


def land_journey(
    stream: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Start appending every arriving journey row, unchanged, to ``table_path``."""
    writer = (
        stream.select(*LANDED_COLUMNS)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
