"""Streaming and incremental jobs equal their batch forms, across batch boundaries and restarts."""

import os
import shutil

import duckdb
import pyarrow.parquet as pq
import pytest

from row_compare import rows_of
from courtside.plans.dataset import build_model_dataset, update_model_dataset
from courtside.plans.live import STREAM_FINALS_SQL, daily_finalize, live_snapshot
from courtside.plans.loads import open_store
from courtside.streaming.jobs import stream_dataset_append, stream_finalize_games, stream_live_snapshot

STATIC = ["gamelog_responses", "boxscore_advanced", "boxscore_final", "boxscore_traditional", "scoreboard_polls"]


def landing(tmp, source, streamed, parts):
    """A landing folder: ``streamed`` split into ``parts`` files in shuffled arrival order."""
    os.makedirs(tmp, exist_ok=True)
    for name in STATIC:
        if name != streamed:
            shutil.copy(f"{source}/{name}.parquet", f"{tmp}/{name}.parquet")
    table = pq.read_table(f"{source}/{streamed}.parquet")
    # Reverse the fetch order so that later files often hold older fetches.
    order = sorted(range(table.num_rows), key=lambda i: (i * 7919) % table.num_rows)
    table = table.take(order)
    folder = f"{tmp}/{streamed}"
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    files = []
    for k in range(parts):
        files.append((f"{folder}/part-{k:03d}.parquet", table.slice(k * size, size)))
    return files


def land(files):
    for path, part in files:
        pq.write_table(part, path)


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)


def test_live_snapshot_stream_equals_batch_after_restart(spark, sf001, scratch):
    files = landing(f"{scratch}/in", sf001, "scoreboard_polls", 6)
    store = open_store(spark, f"{scratch}/store", "x")
    land(files[:3])
    stream_live_snapshot(spark, f"{scratch}/in", store, files_per_batch=1)
    land(files[3:])
    streamed = rows_of(stream_live_snapshot(spark, f"{scratch}/in", store, files_per_batch=1))
    batch = rows_of(live_snapshot(spark, sf001, f"{scratch}/batch"))
    assert streamed and streamed == batch
    again = rows_of(stream_live_snapshot(spark, f"{scratch}/in", store, files_per_batch=2))
    assert again == streamed


def test_finalize_stream_equals_batch_results(spark, sf001, scratch):
    files = landing(f"{scratch}/in", sf001, "scoreboard_polls", 4)
    land(files)
    streamed = rows_of(stream_finalize_games(spark, f"{scratch}/in", f"{scratch}/store", files_per_batch=1))
    # Every game that any poll shows final and whose final box score is complete.
    con = duckdb.connect()
    for name in ("scoreboard_polls", "boxscore_final"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf001}/{name}.parquet')")
    want = sorted(con.sql(STREAM_FINALS_SQL).fetchall(), key=str)
    assert streamed and streamed == sorted(want, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_dataset_stream_equals_full_build(spark, sf001, scratch):
    files = landing(f"{scratch}/in", sf001, "boxscore_traditional", 5)
    land(files)
    streamed = rows_of(stream_dataset_append(spark, f"{scratch}/in", f"{scratch}/store", files_per_batch=1))
    full = rows_of(build_model_dataset(spark, sf001, f"{scratch}/full"))
    assert streamed and streamed == full


def test_update_equals_full_build_and_is_idempotent(spark, sf001, scratch):
    store = open_store(spark, f"{scratch}/store", "x")
    build_model_dataset(spark, sf001, store, as_of="2026-01-31")
    updated = rows_of(update_model_dataset(spark, sf001, store))
    full = rows_of(build_model_dataset(spark, sf001, f"{scratch}/full"))
    assert updated == full
    assert rows_of(update_model_dataset(spark, sf001, store)) == full


def test_daily_finalize_rerun_changes_nothing(spark, sf001, scratch):
    first = rows_of(daily_finalize(spark, sf001, f"{scratch}/store"))
    assert rows_of(daily_finalize(spark, sf001, f"{scratch}/store")) == first
