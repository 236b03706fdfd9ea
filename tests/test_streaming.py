"""Streaming jobs must give the same result regardless of batching, redelivery or restarts."""

from datetime import timedelta
from pathlib import Path

import pytest

from arcmatch.functions.sql import valid_position_sql
from arcmatch.plans.limits import TASK_ROWS
from arcmatch.sources.batches import split_by_arrival
from arcmatch.sources.tables import SCHEMAS, read_table
from arcmatch.streaming import sql
from arcmatch.streaming.demand import CellCounts, HotelDemand
from arcmatch.streaming.devices import GeofenceEvents, SearchSessions
from arcmatch.streaming.feeds import read_feed
from arcmatch.streaming.matches import ChangeAlerts, SearchMatches
from arcmatch.streaming.neighbors import NeighborCounts
from tests.support import (
    BROADCAST_LIMIT,
    INVALID_POSITIONS,
    assert_same_rows,
    create_df,
    run_sql,
)
from tests.world import START

pytestmark = pytest.mark.concurrent

FEEDS = ["searches", "hotel_changes"]

# Job class -> (constructor arguments, input feeds, reference SQL for the expected result).
JOBS = {
    SearchMatches: (["hotels", 0.1], ["searches"], sql.STREAM_DISTANCE_JOIN),
    ChangeAlerts: (["session", 1.0], FEEDS, sql.STREAM_CHANGE_ALERTS),
    CellCounts: (["session", 10.0], ["searches"], sql.STREAM_CELL_COUNTS),
    HotelDemand: (["hotels", 1.0, 10], ["searches"], sql.STREAM_HOTEL_DEMAND),
    GeofenceEvents: (["hotels", 0.1], ["searches"], sql.STREAM_GEOFENCE_EVENTS),
    SearchSessions: (["session", 30], ["searches"], sql.STREAM_SEARCH_SESSIONS),
    NeighborCounts: (
        ["restaurants", "hotels", 1.0],
        ["hotel_changes"],
        sql.STREAM_NEIGHBOR_COUNTS,
    ),
}


def delete_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash after a batch wrote its output."""
    commits_dir = Path(output_dir, "progress", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / filename).unlink(missing_ok=True)


@pytest.mark.parametrize("job_class", JOBS)
def test_job_recovers_from_crash_and_redelivery(spark, tmp_path, folders, job_class):
    tables = {name: read_table(spark, folders["odd"], name) for name in SCHEMAS}
    job_args, feeds, reference_sql = JOBS[job_class]
    job_args = [{**tables, "session": spark}.get(arg, arg) for arg in job_args]
    output_dir = str(tmp_path / "output")

    def restart_job(arrival_filter=None):
        for feed in feeds if arrival_filter is not None else ():
            tables[feed].filter(arrival_filter).write.mode("append").parquet(
                str(tmp_path / feed)
            )
        job = job_class(*job_args, output_dir)
        job.catch_up(*(read_feed(spark, str(tmp_path / feed), feed) for feed in feeds))
        return job

    # Initialize with a low row limit so the job stores its static tables in multiple partitions.
    spark.conf.set(TASK_ROWS.key, "50")
    job_class(*job_args, output_dir)
    spark.conf.unset(TASK_ROWS.key)
    first_batch_filter, *_ = split_by_arrival([tables[feed] for feed in feeds], 4)
    restart_job(first_batch_filter)
    restart_job(first_batch_filter)
    restart_job(~first_batch_filter)
    delete_last_commit(output_dir)
    assert_same_rows(restart_job().result(), run_sql(folders["odd"], reference_sql))


def test_matches_accept_out_of_order_input_and_quarantine_invalid_rows_once(
    spark, tmp_path, folders
):
    tables = {
        name: read_table(spark, folders["odd"], name) for name in ("hotels", "searches")
    }
    input_dir = str(tmp_path / "inbox")
    tables["searches"].filter("search_id % 3 > 0").write.parquet(input_dir)
    job = SearchMatches(tables["hotels"], 0.1, str(tmp_path / "output"))
    query = job.start(read_feed(spark, input_dir, "searches"))
    try:
        query.processAllAvailable()
        tables["searches"].filter("search_id % 3 < 2").write.mode("append").parquet(
            input_dir
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.result(), run_sql(folders["odd"], sql.STREAM_DISTANCE_JOIN))
    invalid_sql = (
        f"SELECT DISTINCT * FROM searches s WHERE NOT {valid_position_sql('s')}"
    )
    assert_same_rows(job.quarantined(), run_sql(folders["odd"], invalid_sql))


def create_searches_df(spark, search_ids, timestamp):
    defaults = {
        "searched_at": timestamp,
        "received_at": timestamp,
        "lat": 1.0,
        "lon": 1.0,
    }
    return create_df(
        spark, [{"search_id": n, **defaults} for n in search_ids], "searches"
    )


def test_matches_skip_history_files_from_other_minutes(spark, tmp_path):
    hotels_df = create_df(spark, [{"hotel_id": 7, "lat": 1.0, "lon": 1.0}], "hotels")
    job = SearchMatches(hotels_df, 0.1, str(tmp_path))
    input_dir = str(tmp_path / "inbox")

    def run_batch(batch_id):
        timestamp = START + timedelta(minutes=batch_id)
        create_searches_df(spark, [batch_id], timestamp).write.mode("append").parquet(
            input_dir
        )
        job.catch_up(read_feed(spark, input_dir, "searches"))

    run_batch(0)
    # Temporarily corrupt the first batch's output so the second batch fails if it reads it.
    backups = {
        path: path.read_bytes() for path in tmp_path.glob("pairs/batch=0/*.parquet")
    }
    for path, content in backups.items():
        path.write_bytes(bytes(len(content)))
    run_batch(1)
    for path, content in backups.items():
        path.write_bytes(content)
    assert_same_rows(job.result().select("search_id", "hotel_id"), [(0, 7), (1, 7)])


def test_matches_scan_each_batch_twice_and_quarantine_invalid_rows(spark, tmp_path):
    spark.conf.set(BROADCAST_LIMIT, "-1")
    hotels_df = create_df(spark, [{"hotel_id": 7, "lat": 1.0, "lon": 1.0}], "hotels")
    job = SearchMatches(hotels_df, 0.1, str(tmp_path))
    input_dir = str(tmp_path / "inbox")
    invalid = list(enumerate(INVALID_POSITIONS, 10))
    valid = [(1, (1.0, 1.0)), (None, (1.0, 1.0)), (2, (5.0, 5.0))]

    def create_batch_df(searches):
        times = {"searched_at": START, "received_at": START}
        rows = [
            {"search_id": n, "lat": lat, "lon": lon, **times}
            for n, (lat, lon) in searches
        ]
        return create_df(spark, rows, "searches")

    input_row_counts = []
    batches = [2 * (valid + invalid), [], [*valid, *invalid, (3, (1.0, 1.0))]]
    for searches in batches:
        create_batch_df(searches).write.mode("append").parquet(input_dir)
        query = job.start(read_feed(spark, input_dir, "searches"), availableNow=True)
        query.awaitTermination()
        input_row_counts.append(query.lastProgress.numInputRows)

    # Searches with a null id are deduplicated only within a batch.
    expected = [(1, 7), (3, 7), (None, 7), (None, 7)]
    assert_same_rows(job.result().select("search_id", "hotel_id"), expected)
    assert_same_rows(job.quarantined(), create_batch_df(invalid))
    assert input_row_counts == [2 * len(searches) for searches in batches]


def test_alerts_split_cell_that_becomes_skewed_after_startup(spark, tmp_path):
    job = ChangeAlerts(spark, 1.0, str(tmp_path / "output"))
    create_searches_df(spark, range(2000), START).write.parquet(
        str(tmp_path / "searches")
    )
    create_df(spark, [], "hotel_changes").write.parquet(str(tmp_path / "hotel_changes"))
    job.catch_up(*(read_feed(spark, str(tmp_path / feed), feed) for feed in FEEDS))
    state_reader = spark.read.format("statestore").option("joinSide", "left")
    counts = (
        state_reader.load(f"{job.output}/progress")
        .groupBy("partition_id")
        .count()
        .collect()
    )
    assert (
        sum(row[1] for row in counts) == 2000 and max(row[1] for row in counts) < 1200
    )


def test_alerts_group_changes_of_skewed_cell_in_join_state(spark, tmp_path):
    job = ChangeAlerts(spark, 1.0, str(tmp_path / "output"))

    def run_batch(search_ids, change_ids, ts):
        row = {
            "changed_at": ts,
            "received_at": ts,
            "is_deleted": False,
            "lat": 1.0,
            "lon": 1.0,
        }
        changes_df = create_df(
            spark, [{"change_id": n, **row} for n in change_ids], "hotel_changes"
        )
        for feed, df in zip(
            FEEDS, (create_searches_df(spark, search_ids, ts), changes_df)
        ):
            df.write.mode("append").parquet(str(tmp_path / feed))
        job.catch_up(*(read_feed(spark, str(tmp_path / feed), feed) for feed in FEEDS))

    def count_state_rows(join_side):
        state_reader = spark.read.format("statestore").option("joinSide", join_side)
        return state_reader.load(f"{job.output}/progress").count()

    run_batch([1], range(1500), START)
    assert count_state_rows("right") < 100
    run_batch([2], [1500], START + timedelta(hours=24))
    run_batch([3], [1501], START + timedelta(days=9))
    run_batch([], [1502], START + timedelta(days=10, seconds=1))
    expected = [*((1, change_id) for change_id in range(1501)), (2, 1500), (3, 1501)]
    assert_same_rows(job.result().select("search_id", "change_id"), expected)
    assert count_state_rows("left") == 1
