"""Loaders: re-runs append nothing, exports round-trip, careers replace only reloaded players."""

import glob

from pyspark.sql import functions as F
from row_compare import rows_of

from courtside.plans.loads import (
    advanced_player_load,
    bio_export,
    career_load,
    open_store,
    refresh_team_games,
    season_backfill,
    season_catchup,
    wide_player_lines,
)
from courtside.sources.arrivals import read_arrivals
from courtside.sources.landed import latest_per_key, read_landed
from courtside.sources.readers import read_game_log


def test_backfill_rerun_appends_nothing(spark, sf001, tmp_path):
    store = open_store(spark, str(tmp_path / "s"), "x")
    first = rows_of(season_backfill(spark, sf001, store))
    assert first
    assert rows_of(season_backfill(spark, sf001, store)) == first
    keys = [(r[0], r[1]) for r in first]
    assert len(keys) == len(set(keys))


def test_catchup_rerun_appends_nothing(spark, sf01, tmp_path):
    store = open_store(spark, str(tmp_path / "s"), "x")
    first = rows_of(season_catchup(spark, sf01, store, cutoff="2026-02-01"))
    assert rows_of(season_catchup(spark, sf01, store, cutoff="2026-02-01")) == first
    assert len({(r[0], r[1]) for r in first}) == len(first)


def test_bio_export_round_trips_through_csv(spark, sf001, tmp_path):
    store = open_store(spark, str(tmp_path / "s"), "x")
    rows = bio_export(spark, sf001, store)
    back = spark.read.option("header", True).schema(rows.schema).csv(store.path("player_bios_csv"))
    assert rows_of(back) == rows_of(rows)
    assert [f.name for f in back.schema.fields] == [f.name for f in rows.schema.fields]


def test_career_load_rerun_changes_nothing(spark, sf001, tmp_path):
    store = open_store(spark, str(tmp_path / "s"), "x")
    first = rows_of(career_load(spark, sf001, store))
    assert first
    assert rows_of(career_load(spark, sf001, store)) == first


def landed_copy(spark, source, root, names):
    for name in names:
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{root}/{name}")


def spoil(root):
    """Overwrite every landed file: whoever opens one again fails."""
    for path in glob.glob(f"{root}/*/*.parquet"):
        with open(path, "wb") as f:
            f.write(b"made-up content that is no table")


def test_second_runs_open_no_old_file(spark, sf001, tmp_path):
    root, store = str(tmp_path / "in"), open_store(spark, str(tmp_path / "s"), "x")
    landed_copy(spark, sf001, root, ["gamelog_responses", "boxscore_tabular", "boxscore_traditional", "boxscore_advanced"])
    jobs = [season_backfill, season_catchup, advanced_player_load]
    first = [rows_of(job(spark, root, store)) for job in jobs]
    assert first[0] == rows_of(season_backfill(spark, sf001)) and first[2] == rows_of(advanced_player_load(spark, sf001))
    spoil(root)
    assert [rows_of(job(spark, root, store)) for job in jobs] == first


def test_games_stored_while_running_get_their_result(spark, sf001, tmp_path):
    root, store = str(tmp_path / "in"), open_store(spark, str(tmp_path / "s"), "x")
    logs = spark.read.parquet(f"{sf001}/gamelog_responses.parquet")
    last = logs.agg(F.max("fetched_at")).first()[0]
    for part in (F.col("fetched_at") == last, F.col("fetched_at") < last):  # the newest fetch lands first
        logs.where(part).write.mode("append").parquet(f"{root}/gamelog_responses")
        changes = refresh_team_games(spark, root, store)
    stored = store.read("team_games")
    assert rows_of(stored.select(*read_game_log(spark, sf001).columns)) == rows_of(read_game_log(spark, sf001))
    assert changes.count() > 0 and changes.where("change = 'changed' AND old_WL IS NOT NULL AND WL IS NULL").count() == 0
    assert refresh_team_games(spark, root, store).count() == 0


def test_late_advanced_statistics_reach_stored_lines(spark, sf001, tmp_path):
    root, store = str(tmp_path / "in"), open_store(spark, str(tmp_path / "s"), "x")
    landed_copy(spark, sf001, root, ["gamelog_responses", "boxscore_traditional"])
    advanced = spark.read.parquet(f"{sf001}/boxscore_advanced.parquet")
    advanced.limit(0).write.parquet(f"{root}/boxscore_advanced")
    early = advanced_player_load(spark, root, store)
    assert early.where("statistics_adv_pace IS NOT NULL").count() == 0 < early.count()
    advanced.write.mode("append").parquet(f"{root}/boxscore_advanced")
    assert rows_of(advanced_player_load(spark, root, store)) == rows_of(advanced_player_load(spark, sf001))
    assert store.read("advanced_load_audit").first()["new"] == 0


def test_payloads_that_are_due_are_shuffled_once(spark, sf001):
    landed = spark.read.parquet(f"{sf001}/boxscore_traditional.parquet")
    due = landed.groupBy("game_id").agg(F.max("fetched_at").alias("fetched_at"), F.max("_metadata.file_path").alias("file"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        read = read_arrivals(spark, "boxscore_traditional", due.localCheckpoint())
        plan = read._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 2  # the payloads and the list of what is due
        assert read.count() == landed.select("game_id").distinct().count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_player_lines_are_shuffled_once_for_their_join(spark, sf001):
    boxes = [
        latest_per_key(read_landed(spark, sf001, f"boxscore_{kind.lower()}"), ["game_id", "fetched_at"]).select(
            "game_id", F.col(f"payload.boxScore{kind}").alias("box")
        )
        for kind in ("Traditional", "Advanced")
    ]
    # Without broadcasts and adaptive changes the plan is the one of large tables.
    kept = {key: spark.conf.get(key) for key in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        plan = wide_player_lines(*boxes)._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in kept.items():
            spark.conf.set(key, value)
    # Per feed one exchange finds the box scores and one the players.
    assert plan.count("Exchange hashpartitioning") == 4


def test_rows_stored_on_the_way_are_parquet_files(spark, tmp_path):
    rows = spark.range(5)
    stored = open_store(spark, str(tmp_path / "s"), "x")._stable(rows)
    assert stored.inputFiles() and all(f.endswith(".parquet") for f in stored.inputFiles())
    assert rows_of(stored) == rows_of(rows)
