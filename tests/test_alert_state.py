"""Tests for state checkpointing in the change alerts job under cluster settings."""

from datetime import timedelta

import pytest

from arcmatch.streaming import feeds
from arcmatch.streaming.matches import ChangeAlerts
from tests.support import assert_same_rows, create_df
from tests.world import START


@pytest.fixture
def job(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    original_is_local = feeds.is_local
    monkeypatch.setattr(
        feeds,
        "is_local",
        lambda other: other is not session and original_is_local(other),
    )
    return ChangeAlerts(session, 1.0, str(tmp_path))


def search(search_id, timestamp, **others):
    row = {"search_id": search_id, "searched_at": timestamp, "received_at": timestamp}
    return {**row, "lat": 1.0, "lon": 1.0, **others}


def change(change_id, timestamp, **others):
    row = {
        "change_id": change_id,
        "changed_at": timestamp,
        "received_at": timestamp,
        "is_deleted": False,
    }
    return {**row, "lat": 1.0, "lon": 1.0, **others}


def process_batch(job, searches, changes):
    streams = []
    for table, rows in (("searches", searches), ("hotel_changes", changes)):
        input_dir = f"{job.output}/inbox/{table}"
        create_df(job.spark, rows, table).write.mode("append").parquet(input_dir)
        streams.append(feeds.read_feed(job.spark, input_dir, table))
    job.catch_up(*streams)


def test_catch_up_checkpoints_state_as_snapshots_without_changelogs(job, tmp_path):
    searches = [
        search(1, START),
        search(1, START),
        search(None, START),
        search(2, START, lat=None),
    ]
    process_batch(job, searches, [])
    process_batch(job, searches, [change(7, START + timedelta(hours=1))])
    assert_same_rows(
        job.result(), [(1, 7, None, None, 0.0), (None, 7, None, None, 0.0)]
    )
    state_file_suffixes = {
        path.suffix for path in (tmp_path / "progress" / "state").rglob("*")
    }
    assert ".zip" in state_file_suffixes and ".changelog" not in state_file_suffixes
