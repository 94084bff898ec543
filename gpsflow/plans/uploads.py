"""Queries over raw CSV uploads: typed parse, batch load and streaming load."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gpsflow.session import job_path
from gpsflow.sources.tracks import read_lines, stream_table, table_path
from gpsflow.sources.uploads import COUNT_COLUMNS, UploadStore, ingest_uploads as _ingest, parse_track_lines
from gpsflow.streaming.uploads import start_upload_ingest


def read_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Typed track points parsed from the upload lines, one row per line that parses."""
    return parse_track_lines(read_lines(spark, folder))


def ingest_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Load every upload file not loaded yet into the point table and quarantine; per-file counts."""
    return _ingest(spark, read_lines(spark, folder), job_path(spark, "uploads", folder))


def streaming_upload_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load the uploads as a file stream until every file present is processed; per-file counts."""
    root = job_path(spark, "upload_stream", folder)
    schema = read_lines(spark, folder).schema
    # all files at hand go into one batch: the lines of an upload may lie in several of them
    stream = stream_table(spark.readStream.schema(schema), table_path(folder, "track_lines"))
    query = start_upload_ingest(spark, stream, root, os.path.join(root, "_checkpoint"), available_now=True)
    query.awaitTermination()
    return UploadStore(spark, root).ledger().select(*COUNT_COLUMNS)
