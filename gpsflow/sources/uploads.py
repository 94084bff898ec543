"""Raw CSV uploads of GPS fixes: parse by each file's own header, quarantine bad lines.

Uploads arrive as text lines (file_name, line_no, line).  Line 1 of every file
is its header; columns bind by name, so files may order them differently and
carry extra columns.  Every other line becomes a typed point, is skipped
(blank, or the header repeated), or is rejected with a reason.

Parsing is a per-line projection after one join of each line to its file's
header, keyed by file name, so it spreads over the cluster like any scan.
Loading (``ingest_uploads``) is exactly-once per file: each run writes its
points and quarantine rows under a batch folder of its own and then appends
its files to a ledger.  Readers take only batches the ledger names, and a
rerun skips every file the ledger holds, so a run stopped half way leaves
nothing that is read twice.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gpsflow.session import path_exists

# Tokens that mean a missing value (case matters).
MISSING_TOKENS = ["", "NA", "NaN", "nan", "null", "N/A"]
REQUIRED_FIELDS = ["randomized_id", "lat", "lng", "alt", "spd", "azm"]
DOUBLE_FIELDS = ["lat", "lng", "alt", "spd", "azm"]

_INT_RE = r"^[+-]?[0-9]+$"
_DEC_RE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
_TS_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_BOM = "﻿"

POINT_COLUMNS = ["file_name", "line_no", "randomized_id", "ts", "lat", "lng", "alt", "spd", "azm"]
COUNT_COLUMNS = ["file_name", "lines", "points", "skipped", "rejected"]
LEDGER_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("batch", T.StringType()),
    T.StructField("lines", T.LongType()),
    T.StructField("points", T.LongType()),
    T.StructField("skipped", T.LongType()),
    T.StructField("rejected", T.LongType()),
])


def _strip_cr(c: Column) -> Column:
    return F.regexp_replace(c, "\r$", "")


def _trim(c: Column) -> Column:
    return F.trim(c, F.lit(" \t\r\n\f\v\u00a0"))


def _clean_field(c: Column) -> Column:
    """Trim, drop enclosing double quotes, and read the missing-value tokens as NULL."""
    v = F.regexp_replace(_trim(c), '^"(.*)"$', "$1")
    return F.when(~v.isin(*MISSING_TOKENS), v)


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header text and the position of every known column (0 = absent)."""
    head = _strip_cr(F.col("line"))
    names = F.transform(
        F.split(F.regexp_replace(head, "^" + _BOM, ""), ",", -1),
        lambda n: F.regexp_replace(_trim(n), '^"(.*)"$', "$1"),
    )
    return (lines.filter(F.col("line_no") == 1)
            .select("file_name",
                    F.regexp_replace(head, "^" + _BOM, "").alias("header_text"),
                    names.alias("header_names"))
            .select("file_name", "header_text", F.size("header_names").alias("n_fields"),
                    *[F.array_position("header_names", name).cast("int").alias(f"pos_{name}")
                      for name in [*REQUIRED_FIELDS, "ts"]]))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``status`` (header, point, skipped, rejected), ``reason`` and the typed fields.

    Lines of a file without a header line are rejected ("no header").
    """
    headers = file_headers(lines)
    body = lines.select("file_name", "line_no", "line").join(headers, "file_name", "left")
    text = _strip_cr(F.col("line"))
    fields = F.split(text, ",", -1)

    def field(name: str) -> Column:
        pos = F.col(f"pos_{name}")
        return F.when(pos > 0, _clean_field(F.try_element_at(fields, F.greatest(pos, F.lit(1)))))

    raw = {name: field(name) for name in [*REQUIRED_FIELDS, "ts"]}
    staged = body.select("file_name", "line_no", "line", "header_text", "n_fields",
                         *[F.col(f"pos_{n}") for n in REQUIRED_FIELDS],
                         text.alias("text"), F.size(fields).alias("n_got"),
                         *[v.alias(f"raw_{n}") for n, v in raw.items()])

    def raw_(n):
        return F.col(f"raw_{n}")

    rid = F.when(raw_("randomized_id").rlike(_INT_RE), raw_("randomized_id").try_cast("long"))
    doubles = {n: F.when(raw_(n).rlike(_DEC_RE), raw_(n).try_cast("double")) for n in DOUBLE_FIELDS}
    # straight to a clock reading: by way of an instant, hours that summer time skips would move
    ts = F.when(raw_("ts").rlike(_TS_RE), raw_("ts").try_cast("timestamp_ntz"))
    bad_number = F.lit(False)
    for n in DOUBLE_FIELDS:
        bad_number = bad_number | (raw_(n).isNotNull() & doubles[n].isNull())
    missing_col = F.lit(False)
    for n in REQUIRED_FIELDS:
        missing_col = missing_col | (F.col(f"pos_{n}") == 0)

    reason = (F.when(F.col("line_no") == 1, F.lit(None))
              .when(F.col("header_text").isNull(), F.lit("no header"))
              .when(F.col("text") == "", F.lit(None))
              .when(F.col("text") == F.col("header_text"), F.lit(None))
              .when(missing_col, F.lit("header lacks a required column"))
              .when(F.col("n_got") != F.col("n_fields"), F.lit("field count"))
              .when(raw_("randomized_id").isNotNull() & rid.isNull(), F.lit("bad randomized_id"))
              .when(bad_number, F.lit("bad number"))
              .when(raw_("ts").isNotNull() & ts.isNull(), F.lit("bad ts")))
    status = (F.when(F.col("line_no") == 1, F.lit("header"))
              .when(F.col("header_text").isNull(), F.lit("rejected"))
              .when((F.col("text") == "") | (F.col("text") == F.col("header_text")), F.lit("skipped"))
              .when(reason.isNotNull(), F.lit("rejected"))
              .otherwise(F.lit("point")))
    return staged.select(
        "file_name", F.col("line_no").cast("long").alias("line_no"), "line",
        status.alias("status"), reason.alias("reason"),
        rid.alias("randomized_id"), ts.alias("ts"), *[doubles[n].alias(n) for n in DOUBLE_FIELDS])


def parse_track_lines(lines: DataFrame) -> DataFrame:
    """Typed points from upload lines: one row per line that parses."""
    return classify_lines(lines).filter(F.col("status") == "point").select(*POINT_COLUMNS)


def line_counts(classified: DataFrame) -> DataFrame:
    """Per file: lines (header included), points, skipped and rejected."""
    def n(status):
        return F.count(F.when(F.col("status") == status, 1))
    return (classified.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("lines"), n("point").alias("points"),
                 n("skipped").alias("skipped"), n("rejected").alias("rejected")))


# --------------------------------------------------------------------------
# Exactly-once loading
# --------------------------------------------------------------------------

class UploadStore:
    """The point table, the quarantine table and the ledger of loaded files under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.points_path = os.path.join(root, "points")
        self.quarantine_path = os.path.join(root, "quarantine")
        self.ledger_path = os.path.join(root, "ledger")

    def ledger(self) -> DataFrame:
        if not path_exists(self.spark, self.ledger_path):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path)

    def _committed(self, path: str) -> DataFrame | None:
        if not path_exists(self.spark, path):
            return None
        batches = self.ledger().select("batch").distinct()
        return self.spark.read.parquet(path).join(batches, "batch", "left_semi").drop("batch")

    def points(self) -> DataFrame | None:
        """Loaded points of committed batches."""
        return self._committed(self.points_path)

    def quarantine(self) -> DataFrame | None:
        """Rejected lines of committed batches, with their reason."""
        return self._committed(self.quarantine_path)

    def load(self, lines: DataFrame, batch: str | None = None) -> DataFrame:
        """Load every file of ``lines`` the ledger does not hold yet; return this run's per-file counts.

        The ledger append is the commit: points and quarantine rows written
        under a batch that never reached the ledger are not read.
        """
        batch = batch or uuid.uuid4().hex
        done = self.ledger().select("file_name")
        if self.ledger().filter(F.col("batch") == batch).limit(1).count() > 0:
            return self.ledger().filter(F.col("batch") == batch).select(*COUNT_COLUMNS)
        new_lines = lines.join(done, "file_name", "left_anti")
        classified = classify_lines(new_lines).persist()
        try:
            def write(rows, path):
                # the batch's own folder: a replay replaces what a stopped attempt left there
                rows.write.mode("overwrite").parquet(os.path.join(path, f"batch={batch}"))

            write(classified.filter(F.col("status") == "point").select(*POINT_COLUMNS), self.points_path)
            write(classified.filter(F.col("status") == "rejected").select("file_name", "line_no", "line", "reason"),
                  self.quarantine_path)
            write(line_counts(classified).select(*COUNT_COLUMNS), self.ledger_path)
        finally:
            classified.unpersist()
        return self.ledger().filter(F.col("batch") == batch).select(*COUNT_COLUMNS)


def ingest_uploads(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Load upload lines into the store at ``root``; per-file counts of every file of ``lines``."""
    store = UploadStore(spark, root)
    store.load(lines)
    files = lines.select("file_name").distinct()
    return store.ledger().select(*COUNT_COLUMNS).join(files, "file_name", "left_semi")
