"""Walk-forward tests and track records of the classifiers, with few boosting rounds."""

from courtside.ml.models import TreeParams
from courtside.operators.splits import time_split
from courtside.plans.dataset import model_dataset
from courtside.plans.modeling import confidence_track_record, season_backtest

FEW = TreeParams(rounds=2)


def test_each_season_is_tested_on_all_earlier_ones(spark, sf01):
    sizes = {r["SEASON"]: r["count"] for r in model_dataset(spark, sf01).groupBy("SEASON").count().collect()}
    at_home = model_dataset(spark, sf01).selectExpr("SEASON", "CAST(HOME = WIN AS INT) AS hit").groupBy("SEASON").avg("hit")
    homes = {r["SEASON"]: r["avg(hit)"] for r in at_home.collect()}
    got = season_backtest(spark, sf01, FEW).collect()
    assert [r["SEASON"] for r in got] == sorted(sizes)[1:]
    for r in got:
        assert r["n_test"] == sizes[r["SEASON"]]
        assert r["n_train"] == sum(n for s, n in sizes.items() if s < r["SEASON"])
        assert 0 <= r["accuracy"] <= 1 and abs(r["home_accuracy"] - homes[r["SEASON"]]) < 1e-9


def test_track_record_covers_every_held_out_home_game(spark, sf01):
    got = {r["CONFIDENCE"]: r for r in confidence_track_record(spark, sf01, FEW).collect()}
    assert set(got) == {"Very Strong Edge", "Clear Edge", "Slight Edge", "Even Match"}
    held = time_split(model_dataset(spark, sf01)).where("split = 'test' AND HOME = 1").count()
    assert sum(r["games"] for r in got.values()) == held
    least = {"Very Strong Edge": 0.85, "Clear Edge": 0.75, "Slight Edge": 0.6, "Even Match": 0.5}
    for label, r in got.items():
        assert (r["hit_rate"] is None) == (r["mean_probability"] is None) == (r["games"] == 0)
        if r["games"]:
            assert r["mean_probability"] >= least[label] and r["hit_rate"] == r["correct"] / r["games"]
