"""Jobs that take in what landed since their last run end up where a full rebuild does."""

import os

import pytest
from pyspark.sql import functions as F
from row_compare import rows_of

from courtside.plans.dataset import DATASET_FEEDS, build_model_dataset, run_schedule, update_model_dataset
from courtside.plans.loads import open_store
from courtside.streaming.jobs import stream_dataset_append, stream_finalize_games


def land(spark, source, root, feed, half):
    """Half of a landed table's responses, older fetches in the second half too."""
    df = spark.read.parquet(f"{source}/{feed}.parquet")
    df.where(F.pmod(F.xxhash64("fetched_at"), F.lit(2)) == half).coalesce(1).write.mode("append").parquet(f"{root}/{feed}")


LOGS, TRADITIONAL, ADVANCED = DATASET_FEEDS


@pytest.mark.parametrize(
    "order",
    [
        [[(TRADITIONAL, 0)], [(ADVANCED, 1), (LOGS, 0)], [(TRADITIONAL, 1), (LOGS, 1)], [(ADVANCED, 0)]],
        [[(LOGS, 1), (LOGS, 0)], [(ADVANCED, 0)], [(TRADITIONAL, 1)], [(TRADITIONAL, 0), (ADVANCED, 1)]],
    ],
)
def test_parts_landing_in_any_order_and_jobs_taking_turns_equal_a_rebuild(spark, sf001, tmp_path, order):
    root, store = str(tmp_path / "in"), open_store(spark, str(tmp_path / "s"), "x")
    for feed in DATASET_FEEDS:
        os.makedirs(f"{root}/{feed}")
    jobs = [update_model_dataset, stream_dataset_append, build_model_dataset, update_model_dataset]
    for run, (job, landing) in enumerate(zip(jobs, order)):
        for feed, half in landing:
            land(spark, sf001, root, feed, half)
        got = job(spark, root, store)
        if run == 0:
            lacks = {r.lacks for r in store.read("waiting_games").collect()}
            assert got.count() == 0
            assert lacks <= ({"result in game log", "result in game log,complete traditional box score"} if landing[0][0] == TRADITIONAL else {"traditional box score"})
    full = rows_of(build_model_dataset(spark, sf001, str(tmp_path / "full")))
    assert rows_of(got) == full
    assert rows_of(stream_dataset_append(spark, root, store)) == full


def test_schedule_report_adds_up_to_the_full_dataset(spark, sf001, tmp_path):
    store = open_store(spark, str(tmp_path / "s"), "x")
    report = run_schedule(spark, sf001, store).orderBy("run_date").collect()
    stored = [0, *(r.games_stored for r in report)]
    assert [b - a for a, b in zip(stored, stored[1:])] == [r.games_added - r.games_removed for r in report]
    kept = store.read("model_dataset")
    assert stored[-1] == kept.select("GAME_ID").distinct().count() > 0
    # What landed after the last run isn't in yet.
    last = F.lit(report[-1].run_date)
    for feed in DATASET_FEEDS:
        landed = spark.read.parquet(f"{sf001}/{feed}.parquet")
        landed.where(F.to_date("fetched_at") <= last).write.parquet(str(tmp_path / "in" / feed))
    full = build_model_dataset(spark, str(tmp_path / "in"), str(tmp_path / "full"))
    assert rows_of(kept.select(*full.columns)) == rows_of(full)


def test_final_box_scores_may_land_before_the_polls_that_show_the_game_final(spark, sf001, tmp_path):
    root, store = str(tmp_path / "in"), str(tmp_path / "s")
    os.makedirs(f"{root}/scoreboard_polls")
    for name in ("boxscore_final", "scoreboard_polls"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.mode("append").parquet(f"{root}/{name}")
        results = rows_of(stream_finalize_games(spark, root, store))
        if name == "boxscore_final":
            assert results == []
    assert results and results == rows_of(stream_finalize_games(spark, sf001))
