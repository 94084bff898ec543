"""Streaming and incremental jobs: several batches and a restart give the batch result."""

import os
import tempfile

import pandas as pd
import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F
from conftest import read_pandas
from gpsflow.operators import demand
from gpsflow.operators.routes import od_matrix
from gpsflow.operators.trips import with_cells
from gpsflow.plans import streaming as PS
from gpsflow.sources.tracks import read_points
from gpsflow.streaming import points as SP
from gpsflow.streaming.silences import SILENCE_SCHEMA, start_trip_silences


@pytest.fixture(scope="module")
def arriving(small_dir):
    """The small point table cut into four files in arrival order, and the whole table."""
    table = pq.read_table(os.path.join(small_dir, "track_points.parquet"))
    table = table.sort_by([("received_at", "ascending"), ("point_id", "ascending")])
    folder = tempfile.mkdtemp(prefix="gpsflow-arrivals-")
    n = table.num_rows
    parts = [table.slice(k * n // 4, (k + 1) * n // 4 - k * n // 4) for k in range(4)]
    return folder, parts, read_pandas(small_dir, "track_points")


def _land(folder, parts, upto):
    for k in range(upto):
        path = os.path.join(folder, f"part-{k}.parquet")
        if not os.path.exists(path):
            pq.write_table(parts[k], path)


def _run_in_two_goes(spark, job_factory, arriving):
    folder, parts, _ = arriving
    root = tempfile.mkdtemp(prefix="gpsflow-stream-job-")
    _land(folder, parts, 2)
    job_factory(root).start(SP.point_stream(spark, folder, files_per_trigger=1), available_now=True).awaitTermination()
    _land(folder, parts, 4)
    job = job_factory(root)  # a restarted job resumes from its checkpoint and ledger
    job.start(SP.point_stream(spark, folder, files_per_trigger=1), available_now=True).awaitTermination()
    return job.result()


def test_refresh_takes_in_what_arrived_since_the_last_run(spark, small_dir):
    points = read_points(spark, small_dir)
    half = points.where(F.col("point_id") < points.count() // 2)
    cells, routes = (tempfile.mkdtemp(prefix="gpsflow-refresh-") for _ in range(2))
    for arrived in (half, points, points):
        table = {r.h3_index: r for r in PS.merge_cell_table(arrived, cells).collect()}
        want = {r.h3_index: r for r in demand.cell_features(with_cells(arrived)).collect()}
        assert table.keys() == want.keys() and all(table[c].demand == want[c].demand for c in want)
        assert all(table[c][m] == pytest.approx(want[c][m], rel=1e-9) for c in want for m in ("lat", "alt", "azm"))
        assert {tuple(r) for r in PS.refresh_route_table(arrived, routes).collect()} == {tuple(r) for r in od_matrix(with_cells(arrived)).collect()}


def silences(points):
    """Plain version: walk through the fixes in order of arrival, with the clock at each."""
    open_trips, found = {}, set()
    for p in points.sort_values(["received_at", "point_id"]).itertuples():
        for trip in [t for t, (last, _) in open_trips.items() if p.received_at - last.received_at > pd.Timedelta(minutes=10)]:
            last, fixes = open_trips.pop(trip)
            found.add((last.point_id, trip, last.received_at, last.h3, fixes))
        if pd.notna(p.randomized_id):
            open_trips[p.randomized_id] = (p, open_trips.get(p.randomized_id, (p, 0))[1] + 1)
    return found


def _signals(spark, folder, root, **options):
    start_trip_silences(SP.point_stream(spark, folder, **options), f"{root}/out", f"{root}/_checkpoint", available_now=True).awaitTermination()
    rows = spark.read.schema(SILENCE_SCHEMA).parquet(f"{root}/out").collect()
    assert len({r.last_point_id for r in rows}) == len(rows)
    return {tuple(r) for r in rows}


def test_trip_is_silent_just_after_ten_minutes(spark, tmp_path):
    start = pd.Timestamp("2026-03-02 08:00:00.000123")

    def land(name, rows):
        ids, trips, times = zip(*rows)
        frame = pd.DataFrame({"point_id": ids, "randomized_id": pd.array(trips, dtype="Int64"), "received_at": times})
        frame.astype({"received_at": "datetime64[us]"}).to_parquet(tmp_path / "points" / name)

    os.mkdir(tmp_path / "points")
    due = start + pd.Timedelta(minutes=10)
    land("a.parquet", [(1, 2**62 + 1, start), (2, 2**62 + 1, start), (3, None, due)])
    assert _signals(spark, str(tmp_path / "points"), tmp_path) == set()
    land("b.parquet", [(4, None, due + pd.Timedelta(milliseconds=1))])
    assert _signals(spark, str(tmp_path / "points"), tmp_path) == {(2, 2**62 + 1, start, None, 2)}


def test_trip_silences_count_microseconds(spark, tmp_path):
    start, wait = pd.Timestamp("2026-03-02 08:00:00"), pd.Timedelta(minutes=10)
    os.mkdir(tmp_path / "points")

    def signals(point_id, trip, at):
        row = pd.DataFrame({"point_id": [point_id], "randomized_id": pd.array([trip], dtype="Int64"), "received_at": [at]})
        row.astype({"received_at": "datetime64[us]"}).to_parquet(tmp_path / "points" / f"{point_id}.parquet")
        return _signals(spark, str(tmp_path / "points"), tmp_path)

    just_later = start + 2 * wait + pd.Timedelta(microseconds=1)
    assert signals(1, 7, start) == signals(2, None, start + wait) == signals(3, 7, start + wait) == set()
    assert signals(4, 7, just_later) == signals(5, None, just_later + wait) == {(3, 7, start + wait, None, 2)}
    far = pd.Timestamp("9999-12-31").as_unit("us")  # made up: an arrival from a broken clock
    assert signals(6, None, far) == {(3, 7, start + wait, None, 2), (4, 7, just_later, None, 1)}


def test_trips_reach_the_streaming_state_as_few_rows_without_python(spark, tmp_path, capsys):
    """Sessions are merged below the shuffle, and no Python, whose time would grow with the trips, runs up to the state."""
    times = pd.date_range("2026-03-02 08:00", periods=30, freq="1min").astype("datetime64[us]")
    os.mkdir(tmp_path / "points")
    pd.DataFrame({"point_id": range(30), "randomized_id": 7, "received_at": times}).to_parquet(tmp_path / "points" / "a.parquet")
    query = start_trip_silences(SP.point_stream(spark, str(tmp_path / "points")), f"{tmp_path}/out", f"{tmp_path}/_checkpoint", available_now=True)
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "MergingSessions" in plan[plan.index("Exchange"):] and "Python" not in plan[plan.index("SessionWindowStateStoreSave"):]
