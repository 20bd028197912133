"""Jobs that stop half way, deletions by key, table layouts, exact positions and repeatable training."""

import shutil

import pytest
from pyspark.sql import functions as F
from row_compare import rows_of

from courtside.ml.models import TreeParams, fit, score
from courtside.operators.splits import time_split
from courtside.plans import dataset
from courtside.plans.dataset import build_model_dataset, update_model_dataset
from courtside.plans.live import live_snapshot, replace_game_rows
from courtside.plans.loads import open_store
from courtside.streaming import jobs

DATASET = ["gamelog_responses", "boxscore_traditional", "boxscore_advanced"]


class Stopped(Exception):
    pass


def stop(*args, **kwargs):
    raise Stopped


def test_update_makes_good_a_run_that_stopped_between_its_tables(spark, sf001, tmp_path, monkeypatch):
    store = open_store(spark, str(tmp_path / "s"), "x")
    build_model_dataset(spark, sf001, store, as_of="2026-01-31")
    with monkeypatch.context() as m:
        m.setattr(dataset, "recompute_partitions", stop)
        with pytest.raises(Exception):
            update_model_dataset(spark, sf001, store)
    full = rows_of(build_model_dataset(spark, sf001, str(tmp_path / "full")))
    assert rows_of(update_model_dataset(spark, sf001, store)) == full


def test_stream_applies_a_batch_again_that_stopped_half_way(spark, sf001, tmp_path, monkeypatch):
    store = str(tmp_path / "s")
    with monkeypatch.context() as m:
        m.setattr(dataset, "recompute_partitions", stop)
        with pytest.raises(Exception):
            jobs.stream_dataset_append(spark, sf001, store)
    full = rows_of(build_model_dataset(spark, sf001, str(tmp_path / "full")))
    assert rows_of(jobs.stream_dataset_append(spark, sf001, store)) == full


def test_a_newer_fetch_without_players_deletes_the_games_rows(spark, sf001, tmp_path):
    store = open_store(spark, str(tmp_path / "s"), "x")
    finals = spark.read.parquet(f"{sf001}/boxscore_final.parquet")
    game = replace_game_rows(spark, sf001, store).first()["GAME_ID"]
    # A made-up later fetch of one game that lists nobody.
    box = F.col("payload.boxScoreTraditional").withField("playerStats", F.filter("payload.boxScoreTraditional.playerStats", lambda p: F.lit(False)))
    later = finals.where(F.col("game_id") == game).limit(1).withColumns(
        {"fetched_at": F.timestamp_seconds(F.lit(1_900_000_000)), "payload": F.col("payload").withField("boxScoreTraditional", box)}
    )
    finals.unionByName(later).write.parquet(str(tmp_path / "in/boxscore_final"))
    left = replace_game_rows(spark, str(tmp_path / "in"), store)
    assert left.where(F.col("GAME_ID") == game).count() == 0
    assert left.count() > 0


@pytest.mark.parametrize("layout", ["scoreboard_polls.parquet", "scoreboard_polls"])
@pytest.mark.parametrize("scheme", ["", "file://"])
def test_stream_and_batch_find_folder_tables(spark, sf001, tmp_path, layout, scheme):
    spark.read.parquet(f"{sf001}/scoreboard_polls.parquet").write.parquet(str(tmp_path / "in" / layout))
    root = f"{scheme}{tmp_path}/in"
    batch = rows_of(live_snapshot(spark, root))
    assert batch and rows_of(jobs.stream_live_snapshot(spark, root)) == batch


def test_snapshot_of_empty_polls_has_no_rows(spark, sf001, tmp_path):
    polls = spark.read.parquet(f"{sf001}/scoreboard_polls.parquet")
    polls.where("size(payload.scoreboard.games) = 0").write.parquet(str(tmp_path / "in/scoreboard_polls.parquet"))
    assert live_snapshot(spark, str(tmp_path / "in")).count() == 0


def test_pending_finals_are_retried_without_a_new_poll(spark, sf001, tmp_path):
    root, store = tmp_path / "in", str(tmp_path / "s")
    root.mkdir()
    shutil.copy(f"{sf001}/scoreboard_polls.parquet", root)
    finals = spark.read.parquet(f"{sf001}/boxscore_final.parquet")
    late = finals.agg(F.min("game_id")).first()[0]
    finals.where(F.col("game_id") != late).write.parquet(str(root / "boxscore_final"))
    before = jobs.stream_finalize_games(spark, str(root), store).count()
    finals.where(F.col("game_id") == late).write.mode("append").parquet(str(root / "boxscore_final"))
    assert jobs.stream_finalize_games(spark, str(root), store).count() == before + 1


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_split_positions_are_exact_with_feature_columns(spark, adaptive):
    n = 60_000
    wide = spark.range(n).select(
        F.date_add(F.lit("2024-01-01"), F.pmod(F.xxhash64("id"), F.lit(700)).cast("int")).alias("GAME_DATE"),
        F.format_string("%014d", "id").alias("GAME_ID"),
        F.col("id").alias("TEAM_ID"),
        *[F.rand(k).alias(f"feature_{k}") for k in range(11)],
    )
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        split = time_split(wide)
        got = split.agg(F.count("*"), F.countDistinct("row_number"), F.max("row_number"), F.count_if(F.col("split") == "test")).first()
        assert tuple(got) == (n, n, n, n // 5)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_fits_on_shuffled_rows_are_equal(spark):
    rows = spark.range(400).select("id", F.rand(1).alias("a"), F.rand(2).alias("b"))
    rows = spark.createDataFrame(rows.withColumn("WIN", (F.col("a") > F.col("b")).cast("int")).collect())
    params = TreeParams(rounds=4)
    models = [fit(r, ["a", "b"], params) for r in (rows, rows.repartition(7).orderBy(F.desc("b")))]
    one, two = (rows_of(score(m, rows, keep=["id"])) for m in models)
    assert one == two
