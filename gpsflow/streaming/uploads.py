"""Streaming ingest of CSV uploads: new files are parsed and loaded as they land.

Each micro-batch goes through the same exactly-once load as the batch job,
with the micro-batch id as its batch name: a batch replayed after a restart
finds itself in the ledger and writes nothing again, and a file already in
the ledger is never loaded a second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gpsflow.sources.uploads import UploadStore


def start_upload_ingest(spark: SparkSession, lines_stream: DataFrame, store_root: str,
                        checkpoint: str, available_now: bool = False,
                        query_name: str | None = None) -> StreamingQuery:
    """Start loading a stream of upload lines (whole files per micro-batch) into ``store_root``."""
    store = UploadStore(spark, store_root)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        store.load(batch, batch=f"stream-{batch_id}")

    writer = lines_stream.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
