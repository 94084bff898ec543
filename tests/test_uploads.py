"""CSV upload parsing, quarantine and exactly-once loading."""

import os
import tempfile

from pyspark.sql import functions as F

from gpsflow.sources.uploads import UploadStore, classify_lines, ingest_uploads, line_counts, parse_track_lines

BOM = "﻿"
# Made-up upload files for the test, with the kinds of damage real uploads carry.
FILES = {
    "a.csv": [
        BOM + ",randomized_id,lat,lng,alt,spd,azm,accuracy\r",
        '0, 11, 51.1, 71.4, 350.5, 40.25, 90, 5.0\r',
        '1,"12","51.2","71.5","351","NA","nan",6\r',
        "\r",
        ",randomized_id,lat,lng,alt,spd,azm,accuracy\r",
        "2, ошибка, 51.1, 71.4, 350, 1, 1, 1\r",
        "3, 13, 51.1, 71.4, 350, 1\r",
        "4, 14, 51.1, 71.4, 350, 1, 1, 1, 9\r",
        "5, 15, NULL, 71.4, 350, 1, 1, 1\r",
        "5, 15, NULL, 71.4, 350, 1, 1, 1\r",
    ],
    "b.csv": [
        "azm,spd,alt,lng,lat,randomized_id,ts",
        "10,20,30,71.4,51.1,21,2026-03-02 08:00:05",
        "10,20,30,71.4,51.1,22,N/A",
        "10,20,30,71.4,51.1,23,2026-13-02 08:00:05",
        "10,20,30,71.4,51.1,24,yesterday",
        "",
        "10,20,30,71.4,51.1,21,2026-03-02 08:00:05",
    ],
    "c.csv": [
        "randomized_id,lat,lng",
        "1,2,3",
    ],
}


def _lines(spark):
    rows, lid = [], 0
    for name, lines in FILES.items():
        for no, text in enumerate(lines, 1):
            rows.append((lid, name, no, text))
            lid += 1
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")


def test_parse_binds_by_header_and_maps_missing_tokens(spark):
    pts = {(r.file_name, r.line_no): r for r in parse_track_lines(_lines(spark)).collect()}
    assert set(pts) == {("a.csv", 2), ("a.csv", 3), ("b.csv", 2), ("b.csv", 3), ("b.csv", 7)}
    a2 = pts[("a.csv", 2)]
    assert (a2.randomized_id, a2.lat, a2.lng, a2.alt, a2.spd, a2.azm, a2.ts) == (11, 51.1, 71.4, 350.5, 40.25, 90.0, None)
    a3 = pts[("a.csv", 3)]
    assert (a3.randomized_id, a3.lat, a3.spd, a3.azm) == (12, 51.2, None, None)
    b2 = pts[("b.csv", 2)]
    assert (b2.randomized_id, b2.azm, b2.lat, str(b2.ts)) == (21, 10.0, 51.1, "2026-03-02 08:00:05")
    assert pts[("b.csv", 3)].ts is None


def test_counts_add_up_per_file(spark):
    c = classify_lines(_lines(spark))
    got = {r.file_name: (r.lines, r.points, r.skipped, r.rejected) for r in line_counts(c).collect()}
    assert got == {"a.csv": (10, 2, 2, 5), "b.csv": (7, 3, 1, 2), "c.csv": (2, 0, 0, 1)}
    for lines, points, skipped, rejected in got.values():
        assert lines == 1 + points + skipped + rejected


def test_ingest_is_exactly_once(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="gpsflow-upload-test-"), "store")
    first = {r.file_name: r.points for r in ingest_uploads(spark, _lines(spark), root).collect()}
    again = {r.file_name: r.points for r in ingest_uploads(spark, _lines(spark), root).collect()}
    assert first == again == {"a.csv": 2, "b.csv": 3, "c.csv": 0}
    store = UploadStore(spark, root)
    assert store.points().count() == 5
    reasons = {(r.file_name, r.line_no): r.reason for r in store.quarantine().collect()}
    assert reasons[("a.csv", 6)] == "bad randomized_id"
    assert reasons[("a.csv", 7)] == "field count"
    assert reasons[("a.csv", 9)] == "bad number"
    assert reasons[("b.csv", 4)] == "bad ts"
    assert reasons[("c.csv", 2)] == "header lacks a required column"


def test_half_written_batch_is_not_read(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="gpsflow-upload-test-"), "store")
    store = UploadStore(spark, root)
    # a stopped run: points written under a batch that never reached the ledger
    lines = _lines(spark)
    (parse_track_lines(lines).withColumn("batch", F.lit("lost"))
     .write.mode("append").partitionBy("batch").parquet(store.points_path))
    ingest_uploads(spark, lines, root)
    assert store.points().count() == 5
