"""Metrics against brute force, the chronological split, and boosted trees on a planted signal."""

import datetime
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.ml import boosting, models
from courtside.ml.metrics import accuracy, confusion, roc_auc
from courtside.ml.models import CalibratedModel, TreeParams, feature_names, fit, fit_calibrated, score
from courtside.ml.registry import load_calibrated, load_pipeline, save_calibrated, save_pipeline
from courtside.operators.splits import game_split, time_split
from courtside.plans import modeling
from courtside.plans.modeling import predict_next_slate, promote_model, score_games, train_and_evaluate


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_roc_auc_equals_brute_force_with_ties(spark, seed):
    rnd = random.Random(seed)
    pairs = [(rnd.choice([0.1, 0.2, 0.2, 0.5, 0.9, rnd.random()]), rnd.randint(0, 1)) for _ in range(400)]
    df = spark.createDataFrame(pairs + [(None, 1)], "score double, label int")
    got = roc_auc(df, buckets=8).first()
    assert got["roc_auc"] == pytest.approx(brute_auc(pairs))
    assert got["n_pos"] + got["n_neg"] == len(pairs)


def test_roc_auc_null_with_one_class(spark):
    df = spark.createDataFrame([(0.3, 1), (0.4, 1)], "score double, label int")
    assert roc_auc(df).first()["roc_auc"] is None


def test_accuracy_and_confusion_agree(spark):
    rows = [(1, 1), (1, 0), (0, 0), (0, 0), (0, 1)]
    df = spark.createDataFrame(rows, "label int, prediction int")
    cm = confusion(df).first()
    acc = accuracy(df).first()
    assert (cm["tn"], cm["fp"], cm["fn"], cm["tp"]) == (2, 1, 1, 1)
    assert acc["accuracy"] == pytest.approx((cm["tn"] + cm["tp"]) / acc["n_test"])


def model_rows(n_games=60):
    start = datetime.date(2025, 10, 20)
    rows = []
    for g in range(n_games):
        date = start + datetime.timedelta(days=g // 3)
        for team in (2 * g, 2 * g + 1):
            rows.append((f"{g:010d}", team, date))
    return rows


def test_time_split_keeps_exact_count_and_order(spark):
    rows = model_rows()
    df = spark.createDataFrame(rows, "GAME_ID string, TEAM_ID bigint, GAME_DATE date")
    out = time_split(df).collect()
    n = len(rows)
    train = sorted((r["GAME_DATE"], r["GAME_ID"], r["TEAM_ID"]) for r in out if r["split"] == "train")
    test = sorted((r["GAME_DATE"], r["GAME_ID"], r["TEAM_ID"]) for r in out if r["split"] == "test")
    assert len(train) == int(0.8 * n)
    assert max(train) < min(test)
    assert sorted(r["row_number"] for r in out) == list(range(1, n + 1))


def test_game_split_never_separates_a_game(spark):
    df = spark.createDataFrame(model_rows(61), "GAME_ID string, TEAM_ID bigint, GAME_DATE date")
    out = game_split(df).groupBy("GAME_ID").agg(F.countDistinct("split").alias("k")).where("k > 1")
    assert out.count() == 0


def planted(spark, n=600, seed=5):
    """Made-up rows for the test: WIN follows a noisy threshold on x; z is noise."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        x, z = rnd.gauss(0, 1), rnd.gauss(0, 1)
        win = 1 if x + rnd.gauss(0, 0.5) > 0 else 0
        rows.append((f"{i:010d}", i, x, z, win))
    return spark.createDataFrame(rows, "GAME_ID string, TEAM_ID bigint, x double, z double, WIN int")


FEW = TreeParams(rounds=8)


def test_boosted_trees_learn_a_planted_signal_and_reload(spark, tmp_path):
    df = planted(spark)
    train, test = df.where("TEAM_ID < 450"), df.where("TEAM_ID >= 450")
    model = fit(train, ["x", "z"], FEW)
    scored = score(model, test, keep=("GAME_ID", "TEAM_ID", "WIN"))
    auc = roc_auc(scored.withColumnRenamed("WIN", "label").withColumnRenamed("probability", "score")).first()
    assert auc["roc_auc"] > 0.8
    path = str(tmp_path / "model")
    save_pipeline(model, path)
    again = load_pipeline(path)
    assert feature_names(again) == ["x", "z"]
    before = sorted(scored.select("TEAM_ID", "probability").collect())
    after = sorted(score(again, test).select("TEAM_ID", "probability").collect())
    assert before == after


def test_trees_are_the_same_in_one_task_and_over_many(spark, monkeypatch):
    df = planted(spark)
    few = TreeParams(rounds=10, partition_rows=100)
    halves = [F.col("TEAM_ID") < 300, F.col("TEAM_ID") >= 100]
    together = boosting.grow(df, ["x", "z"], few, learns=halves)
    monkeypatch.setattr(boosting, "TASK_ROWS", 0)
    spread = boosting.grow(df.repartition(7, "z"), ["x", "z"], few, learns=halves)
    for one, other in zip(together, spread, strict=True):
        assert len(one.trees) == 10 and sum(len(set(t.output)) > 2 for t in one.trees) == 10
        assert all((a == b).all() for t, u in zip(one.trees, other.trees, strict=True) for a, b in zip(t, u))
    assert sum(share for _, share in together[0].importances()) == pytest.approx(1)


def test_the_lighter_side_of_each_split_gives_the_sums_of_all_nodes():
    random = np.random.default_rng(4)
    ranges, label = random.integers(0, boosting.RANGES, (3, 500), np.uint8), random.integers(0, 2, 500, np.uint8)
    block = boosting.Block(0, ranges, label, random.integers(0, 1 << 32, 500, np.uint32), np.zeros(500))
    tree = boosting.Tree(np.array([0, 1, 2]), np.array([20, 7, boosting.NO_SPLIT]), np.zeros(3), np.zeros(4))
    drawn, params = boosting.Round(1, np.arange(3)), TreeParams(depth=2, row_sample=1.0)
    above = boosting.gradient_sums(block, [], [tree], [np.empty(0, np.uint8)], 0, drawn, params)[1]
    light = np.array([1], np.uint8)
    one_side = boosting.gradient_sums(block, [], [tree], [light], 1, drawn, params)[1]
    right = ranges[0] > 20
    assert np.abs(one_side[0, 1]).sum() == right.sum() * boosting.UNIT / 4
    want = np.zeros((3, 2, 2, boosting.RANGES))
    for feature in range(3):
        at = right.astype(int), ranges[feature]
        np.add.at(want[feature, 0], at, (0.5 - label) * boosting.UNIT)
        np.add.at(want[feature, 1], at, boosting.UNIT / 4)
    assert (boosting.both_sides(above, one_side, light) == want).all()


def test_a_fit_takes_one_job_for_all_levels_of_few_rows(spark):
    df = planted(spark).cache()
    spark.sparkContext.setJobGroup("fit", "fit")
    try:
        fit(df, ["x", "z"], TreeParams(rounds=50))
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("fit")) < 20
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_calibrated_output_is_a_probability_and_monotone(spark, tmp_path):
    df = planted(spark, 450)
    dates = df.withColumn("GAME_DATE", F.expr("date_add(DATE'2025-10-20', CAST(TEAM_ID / 4 AS INT))"))
    model = fit_calibrated(dates, ["x", "z"], FEW, folds=3)
    assert isinstance(model, CalibratedModel)
    grid = spark.createDataFrame(
        [(f"{i:010d}", i, -3.0 + i * 0.1, 0.0) for i in range(61)], "GAME_ID string, TEAM_ID bigint, x double, z double"
    )
    probs = [r["probability"] for r in model.transform(grid).orderBy("TEAM_ID").collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)
    assert probs[-1] > probs[0]
    save_calibrated(spark, model, str(tmp_path / "m"))
    again = load_calibrated(spark, str(tmp_path / "m"))
    assert again.features == ["x", "z"]
    assert [r["probability"] for r in again.transform(grid).orderBy("TEAM_ID").collect()] == probs


def test_one_of_two_models_is_promoted_and_serves(spark, sf001, tmp_path):
    store = str(tmp_path / "s")
    report = promote_model(spark, sf001, store, TreeParams(rounds=2)).collect()
    assert [r.model for r in report] == ["current", "candidate"] and sum(r.serving for r in report) == 1
    assert report[0].n_train < report[1].n_train and report[0].n_test == report[1].n_test > 0
    best = min(report, key=lambda r: r.brier)
    assert best.serving
    # Predictions come from the saved model: fitting one anew would take hundreds of rounds.
    assert predict_next_slate(spark, sf001, store, params=None).where("HOME_PROB IS NOT NULL").count() > 0


def test_scoring_reuses_the_features_that_the_model_was_fitted_on(spark, sf001, tmp_path, monkeypatch):
    store, few = str(tmp_path / "s"), TreeParams(rounds=2)
    report = train_and_evaluate(spark, sf001, store, few).first()

    def build_again(*_):
        raise AssertionError("the dataset is built a second time")

    monkeypatch.setattr(modeling, "model_dataset", build_again)
    scored = score_games(spark, sf001, store, few)
    assert scored.count() == scored.select("GAME_ID", "TEAM_ID").distinct().count() == report.n_train + report.n_test


def test_positions_split_a_crowded_date_across_partitions(spark):
    from courtside.operators.ordering import positions_by_range

    # Made-up rows: most fall on one date, the case a per-date numbering would put in one task.
    rows = [(f"{i:010d}", i % 7, datetime.date(2026, 3, 6)) for i in range(500)]
    rows += [(f"{i:010d}", 1, datetime.date(2026, 3, 1 + i % 4)) for i in range(500, 540)]
    df = spark.createDataFrame(rows, "GAME_ID string, TEAM_ID bigint, GAME_DATE date")
    out = positions_by_range(df, ["GAME_DATE", "GAME_ID", "TEAM_ID"], partitions=6).collect()
    ordered = sorted(out, key=lambda r: (r["GAME_DATE"], r["GAME_ID"], r["TEAM_ID"]))
    assert [r["row_number"] for r in ordered] == list(range(1, len(rows) + 1))
    crowded = df.repartitionByRange(6, "GAME_DATE", "GAME_ID", "TEAM_ID").where("GAME_DATE = DATE'2026-03-06'")
    assert crowded.select(F.spark_partition_id()).distinct().count() > 1


def test_folds_are_equal_parts_of_each_class_in_time_order(spark, monkeypatch):
    monkeypatch.setattr(models, "FOLD_BLOCK", 7)
    rows = [(i + 1, int(i % 5 == 0)) for i in range(101)]
    data = spark.createDataFrame([(n, n, w) for n, w in rows], "time bigint, row_number bigint, WIN int").coalesce(1)
    folds = models.class_folds(data)
    for win in (0, 1):
        times = [n for n, w in rows if w == win]
        found = [r["fold"] for r in folds.where(F.col("WIN") == win).orderBy("time").collect()]
        assert found == [3 * i // len(times) for i in range(len(times))]
    # The rows stay where they are.
    assert "Exchange" not in folds._jdf.queryExecution().executedPlan().toString()
