"""Tables stored as folders, reruns and replays of stopped batches."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from gpsflow.operators.ranking import global_rank
from gpsflow.plans import jobs, tracks, uploads
from gpsflow.session import job_path
from gpsflow.sources.uploads import UploadStore


@pytest.fixture(params=["one file", "a folder of parts"])
def landed(request, small_dir, tmp_path):
    """The point and upload tables in a folder of the test's own, as files or as folders of three parts."""
    for name in ("track_points", "track_lines"):
        source = os.path.join(small_dir, f"{name}.parquet")
        if request.param == "one file":
            shutil.copy(source, tmp_path)
            continue
        table = pq.read_table(source)
        (tmp_path / f"{name}.parquet").mkdir()
        for k in range(3):
            part = table.slice(k * table.num_rows // 3, (k + 1) * table.num_rows // 3 - k * table.num_rows // 3)
            pq.write_table(part, tmp_path / f"{name}.parquet" / f"part-{k}.parquet")
    return str(tmp_path)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_upload_stream_equals_batch_load_and_reruns_add_nothing(spark, landed):
    batch = rows(uploads.ingest_uploads(spark, landed))
    assert batch and rows(uploads.streaming_upload_ingest(spark, landed)) == batch
    assert rows(uploads.streaming_upload_ingest(spark, landed)) == rows(uploads.ingest_uploads(spark, landed)) == batch
    for place in ("uploads", "upload_stream"):
        store = UploadStore(spark, job_path(spark, place, landed))
        assert store.points().count() == sum(r[2] for r in batch)


def test_replay_of_a_half_written_batch_keeps_each_point_once(spark, small_dir, tmp_path):
    lines = spark.read.parquet(os.path.join(small_dir, "track_lines.parquet"))
    store = UploadStore(spark, str(tmp_path / "store"))
    store.load(lines, "b0")
    n = store.points().count()
    shutil.rmtree(store.ledger_path)  # as if the run had stopped before its last write
    store.load(lines, "b0")
    assert store.points().count() == n > 0


def test_ranks_are_gapless_with_extra_columns(spark):
    df = spark.range(300_000, numPartitions=7).select(F.xxhash64("id").alias("key"), "id", F.repeat(F.lit("x"), 20).alias("extra"))
    ranked = global_rank(df, [F.asc("key")])
    got = ranked.agg(F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(got) == (300_000, 1, 300_000)
    pairs = [(r.rank, r.key) for r in ranked.where("rank % 1000 = 0").collect()]
    assert [k for _, k in sorted(pairs)] == sorted(k for _, k in pairs)


def test_outputs_have_a_fixed_place(spark, small_dir):
    first, again = (tracks.enrich_tracks(spark, small_dir).inputFiles()[0].rsplit("/", 1)[0] for _ in range(2))
    assert first == again
    scored, rescored = (rows(jobs.demand_forecast_job(spark, small_dir)) for _ in range(2))
    assert scored == rescored
