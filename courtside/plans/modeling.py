"""Training, evaluation, scoring and next-slate prediction jobs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions import confidence_label, season_of_date
from courtside.functions.labels import CONFIDENCE_BANDS, EVEN_MATCH
from courtside.ml import registry
from courtside.ml.boosting import grow
from courtside.ml.features import ADVANCED_FEATURES, BASIC_FEATURES, BASIC_STATS, features_advanced, features_basic
from courtside.ml.metrics import accuracy, confusion, roc_auc
from courtside.ml.models import TreeParams, align_features, fit, fit_calibrated, importances, score
from courtside.operators.recent import (
    SLATE_START,
    matchup_features_of,
    next_game_day,
    prediction_rows,
    slate_team_names,
)
from courtside.operators.ordering import CHRONOLOGICAL, numbered_by_range, positions_of
from courtside.operators.splits import split_ranked
from courtside.plans.dataset import MODEL_DATASET_SQL, matchup_columns_sql, model_dataset
from courtside.operators.recent import NEXT_GAME_DAY_SQL
from courtside.schemas import ADVANCED_STATS
from courtside.plans.loads import open_store
from courtside.session import checkpoint_root, staged
from courtside.sinks.store import TableStore

DATASET_TABLES = ["gamelog_responses", "boxscore_traditional", "boxscore_advanced"]
BASIC = TreeParams()
CALIBRATED = TreeParams(rounds=300)
FOLDS = 3
#: Where a store keeps the calibrated model that predictions are made with.
SERVING_MODEL = "calibrated_model"


def feature_matrix(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """The ``basic`` or ``advanced`` feature matrix with each row's place in time and its split.

    The features are computed once for each state of the landed tables and shared by fitting and testing.
    """
    path = registry.model_dir(spark, root, DATASET_TABLES, f"{kind}-matrix", None)
    features, stats = {"basic": (features_basic, BASIC_STATS), "advanced": (features_advanced, ADVANCED_STATS)}[kind]

    def build() -> DataFrame:
        # The trailing windows go through their input more than once.
        games = model_dataset(spark, root).select("GAME_ID", "TEAM_ID", "TEAM_ID_OPP", "GAME_DATE", "HOME", "WIN", *stats)
        return numbered_by_range(features(staged(games, "games")), CHRONOLOGICAL)

    return split_ranked(positions_of(registry.cached_table(spark, path, build)))


def _basic_split(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    matrix = feature_matrix(spark, root, "basic")
    return matrix.where("split = 'train'"), matrix.where("split = 'test'")


def basic_model(spark: SparkSession, root: str, params: TreeParams = BASIC):
    """The 11-feature classifier fitted on the chronological training rows (saved, reused)."""
    path = registry.model_dir(spark, root, DATASET_TABLES, "basic", params)

    def train():
        tr, _ = _basic_split(spark, root)
        return fit(tr, BASIC_FEATURES, params)

    return registry.cached_pipeline(spark, path, train), path


def train_classifier(spark: SparkSession, root: str, params: TreeParams = BASIC) -> DataFrame:
    """Fit on the earliest 80% of rows; class and probability for each held-out row."""
    model, _ = basic_model(spark, root, params)
    _, test = _basic_split(spark, root)
    scored = score(model, test, keep=("GAME_ID", "TEAM_ID", "WIN"))
    return scored.select("GAME_ID", "TEAM_ID", F.col("WIN").cast("int").alias("label"), "probability", "prediction")


def metrics_row(spark: SparkSession, predictions: DataFrame, n_train: int) -> DataFrame:
    """n_train, n_test, accuracy, roc_auc and confusion counts of held-out predictions (one row)."""
    acc = accuracy(predictions).first()
    auc = roc_auc(predictions.withColumnRenamed("probability", "score")).first()
    cm = confusion(predictions).first()
    return spark.createDataFrame(
        [(n_train, acc["n_test"], acc["accuracy"], auc["roc_auc"], cm["tn"], cm["fp"], cm["fn"], cm["tp"])],
        "n_train bigint, n_test bigint, accuracy double, roc_auc double, tn bigint, fp bigint, fn bigint, tp bigint",
    )


def train_and_evaluate(
    spark: SparkSession, root: str, store: TableStore | str | None = None, params: TreeParams = BASIC
) -> DataFrame:
    """Train the 11-feature classifier, evaluate it on the held-out 20%, and save it with its feature list."""
    st = open_store(spark, store, "train")
    model, _ = basic_model(spark, root, params)
    registry.save_pipeline(model, st.path("winner_model"))
    # Evaluate the model as saved: the reloaded pipeline carries the ordered feature list.
    saved = registry.load_pipeline(st.path("winner_model"))
    train, test = _basic_split(spark, root)
    preds = score(saved, test, keep=("GAME_ID", "TEAM_ID", "WIN")).withColumnRenamed("WIN", "label")
    return metrics_row(spark, preds, train.count())


def score_games(
    spark: SparkSession, root: str, store: TableStore | str | None = None, params: TreeParams = BASIC
) -> DataFrame:
    """Class and win probability of every model_dataset row from the classifier saved in ``store``.

    That is the one train_and_evaluate() saved there. A store without one gets it first.
    """
    st = open_store(spark, store, "score")
    if not st.exists("winner_model"):
        registry.save_pipeline(basic_model(spark, root, params)[0], st.path("winner_model"))
    model = registry.load_pipeline(st.path("winner_model"))
    # Fitting and scoring share one matrix of all rows, so the features are computed once.
    return score(model, feature_matrix(spark, root, "basic"))


def feature_importance(spark: SparkSession, root: str, params: TreeParams = BASIC) -> DataFrame:
    """The classifier's features ranked by their share of split gain (ties by name)."""
    model, _ = basic_model(spark, root, params)
    pairs = importances(model)
    ranked = sorted(pairs, key=lambda kv: (-kv[1], kv[0]))
    rows = [(name, value, i + 1) for i, (name, value) in enumerate(ranked)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def season_backtest(spark: SparkSession, root: str, params: TreeParams = BASIC) -> DataFrame:
    """How a classifier trained on all earlier seasons does in each season, beside picking the home team.

    One row per season but the earliest. ``roc_auc`` is null where a season has one outcome only.
    """
    checkpoint_root(spark)
    rows = (
        features_basic(model_dataset(spark, root))
        .withColumns({"SEASON": season_of_date(F.col("GAME_DATE")), "HOME": F.col("is_home")})
        .where(F.col("SEASON").isNotNull())
        .checkpoint()
    )
    sizes = {r["SEASON"]: r["count"] for r in rows.groupBy("SEASON").count().collect()}  # one row per season
    seasons = sorted(sizes)

    # All models learn from the same rows, each from those before its season, so they grow side by side.
    earlier = [F.col("SEASON") < season for season in seasons[1:]]
    models = dict(zip(seasons[1:], grow(rows, BASIC_FEATURES, params, learns=earlier))) if earlier else {}

    def test(season: str) -> tuple:
        held = score(models[season], rows.where(F.col("SEASON") == season), keep=("WIN", "HOME"))
        right = [F.avg((F.col("WIN") == F.col(pick)).cast("double")) for pick in ("prediction", "HOME")]
        by_model, by_home = held.agg(*right).first()
        area = roc_auc(held, label="WIN", score="probability").first()["roc_auc"]
        return season, sum(sizes[s] for s in seasons if s < season), sizes[season], by_model, area, by_home

    # The seasons' tests are independent series of small jobs, so some run side by side.
    with ThreadPoolExecutor(max_workers=4) as pool:
        tested = list(pool.map(test, seasons[1:]))
    return spark.createDataFrame(
        tested, "SEASON string, n_train bigint, n_test bigint, accuracy double, roc_auc double, home_accuracy double"
    )


# ---------------------------------------------------------------------------
# Calibrated 43-feature model and the next slate


def _advanced_split(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    matrix = feature_matrix(spark, root, "advanced")
    return matrix.where("split = 'train'"), matrix.where("split = 'test'")


def calibrated_model(spark: SparkSession, root: str, params: TreeParams = CALIBRATED):
    path = registry.model_dir(spark, root, DATASET_TABLES, "calibrated", (params, FOLDS))

    def train():
        tr, _ = _advanced_split(spark, root)
        return fit_calibrated(tr, ADVANCED_FEATURES, params, FOLDS)

    return registry.cached_calibrated(spark, path, train)


def train_calibrated(spark: SparkSession, root: str, params: TreeParams = CALIBRATED) -> DataFrame:
    """Calibrated probabilities and classes for each held-out row of the 43-feature matrix."""
    model = calibrated_model(spark, root, params)
    _, test = _advanced_split(spark, root)
    scored = model.transform(test, keep=("GAME_ID", "TEAM_ID", "WIN"))
    return scored.select("GAME_ID", "TEAM_ID", F.col("WIN").cast("int").alias("label"), "probability", "prediction")


def confidence_track_record(spark: SparkSession, root: str, params: TreeParams = CALIBRATED) -> DataFrame:
    """How often the calibrated classifier's picks came true in held-out games, per confidence label.

    Every label has a row. ``mean_probability`` is what the picked sides were given on average.
    """
    model = calibrated_model(spark, root, params)
    _, test = _advanced_split(spark, root)
    p = F.col("probability")
    games = model.transform(test.where(F.col("is_home") == 1), keep=("WIN",))
    record = games.groupBy(confidence_label(p).alias("CONFIDENCE")).agg(
        F.count("*").alias("games"),
        F.count_if(F.col("prediction") == F.col("WIN")).alias("correct"),
        F.avg(F.greatest(p, 1 - p)).alias("mean_probability"),
    )
    labels = spark.createDataFrame([(label,) for *_, label in CONFIDENCE_BANDS] + [(EVEN_MATCH,)], "CONFIDENCE string")
    return (
        labels.join(record, "CONFIDENCE", "left")
        .fillna(0, ["games", "correct"])
        .select("CONFIDENCE", "games", "correct", F.try_divide("correct", "games").alias("hit_rate"), "mean_probability")
    )


def promote_model(
    spark: SparkSession, root: str, store: TableStore | str | None = None, params: TreeParams = CALIBRATED
) -> DataFrame:
    """Fit the calibrated classifier on newer games too, and serve with it if it does better.

    ``current`` learns from the earliest 60% of rows and ``candidate`` from the earliest 80%.
    Both are saved, read back and tested on the rest. The one with the lower Brier score, on a
    tie the current one, becomes the store's serving model. One row per model.
    """
    st = open_store(spark, store, "promote")
    matrix = feature_matrix(spark, root, "advanced")
    n = matrix.count()
    test = matrix.where("split = 'test'")
    report = []
    for name, tenths in (("current", 6), ("candidate", 8)):
        train = matrix.where(F.col("row_number") <= n * tenths // 10)
        path = st.path(f"{name}_model")
        registry.save_calibrated(spark, fit_calibrated(train, ADVANCED_FEATURES, params, FOLDS), path)
        model = registry.load_calibrated(spark, path)
        held = staged(model.transform(test, keep=("WIN",)), "held-out")
        error = F.col("probability") - F.col("WIN")
        n_test, right, brier = held.agg(
            F.count("*"), F.avg((F.col("prediction") == F.col("WIN")).cast("double")), F.avg(error * error)
        ).first()
        area = roc_auc(held, label="WIN", score="probability").first()["roc_auc"]
        report.append((name, n * tenths // 10, n_test, right, area, brier))
    (*_, now), (*_, new) = report
    best = "candidate" if None not in (now, new) and new < now else "current"
    registry.save_calibrated(spark, registry.load_calibrated(spark, st.path(f"{best}_model")), st.path(SERVING_MODEL))
    return spark.createDataFrame(
        [(*row, row[0] == best) for row in report],
        "model string, n_train bigint, n_test bigint, accuracy double, roc_auc double, brier double, serving boolean",
    )


def matchup_features(
    spark: SparkSession, root: str, start: str = SLATE_START, n: int = 20, opponent: str = "allowed"
) -> DataFrame:
    """Serving features of each game of the next slate, in the 43-feature training layout.

    The opponent's side is what it allowed or, with ``opponent="own"``, its own form.
    """
    slate = next_game_day(spark, root, start)
    return matchup_features_of(slate, model_dataset(spark, root), n, opponent)


def aligned_matchup_features(spark: SparkSession, root: str) -> DataFrame:
    """The next slate's features as serving computes them, without ratios, fitted to the trained feature list."""
    served = matchup_features(spark, root)
    served = served.drop(*[c for c in served.columns if c.endswith("_ratio")])
    return align_features(served, ADVANCED_FEATURES, keep=["GAME_ID"])


def predict_next_slate(
    spark: SparkSession,
    root: str,
    store: TableStore | str | None = None,
    start: str = SLATE_START,
    params: TreeParams = CALIBRATED,
) -> DataFrame:
    """Home win probability, pick and confidence for each game of every league's next game day.

    The model is the calibrated one saved in ``store``, which promote_model may have chosen. A
    store without one gets it first. Overwrites predictions_today and writes the calibrated model's held-out
    accuracy, ROC AUC and confusion counts to calibrated_metrics.
    """
    st = open_store(spark, store, "predict")
    if not registry.has_calibrated(spark, st.path(SERVING_MODEL)):
        registry.save_calibrated(spark, calibrated_model(spark, root, params), st.path(SERVING_MODEL))
    model = registry.load_calibrated(spark, st.path(SERVING_MODEL))
    train, test = _advanced_split(spark, root)
    held = model.transform(test, keep=("GAME_ID", "TEAM_ID", "WIN")).withColumnRenamed("WIN", "label")
    st.overwrite("calibrated_metrics", metrics_row(spark, held, train.count()))

    slate = next_game_day(spark, root, start)
    feats = matchup_features_of(slate, model_dataset(spark, root))
    feats = feats.withColumns({c: F.col(c).cast("double") for c in ("win_streak", "loss_streak")})
    probs = model.transform(feats, keep=("GAME_ID",)).select("GAME_ID", F.col("probability").alias("p"))
    rows = prediction_rows(slate.join(probs, "GAME_ID", "left"), slate_team_names(spark, root, slate))
    st.overwrite("predictions_today", rows)
    return st.read("predictions_today")


# Reference SQL (DuckDB dialect) for the serving features of the next slate.
_HISTORY_SQL = """
  SELECT s.GAME_ID AS slate_game, m.GAME_DATE AS gd, m.GAME_ID AS mg, m.WIN, """ + ", ".join(
    f"CAST(m.{x} AS DOUBLE) AS {x}" for x in ADVANCED_STATS
) + """
  FROM s JOIN m ON m.{key} = s.{team} AND m.GAME_DATE < s.GAME_DATE
  QUALIFY row_number() OVER (PARTITION BY s.GAME_ID ORDER BY m.GAME_DATE DESC, m.GAME_ID DESC) <= 20"""

MATCHUP_FEATURES_SQL = """
WITH s AS (""" + NEXT_GAME_DAY_SQL + """),
m AS (""" + MODEL_DATASET_SQL + """),
th AS (""" + _HISTORY_SQL.format(key="TEAM_ID", team="HOME_TEAM_ID") + """),
oh AS (""" + _HISTORY_SQL.format(key="TEAM_ID_OPP", team="AWAY_TEAM_ID") + """),
ta AS (SELECT slate_game, """ + ", ".join(f"avg({x}) AS tm_{x}" for x in ADVANCED_STATS) + """,
  sum(WIN) AS wins, sum(1 - WIN) AS losses FROM th GROUP BY slate_game),
oa AS (SELECT slate_game, """ + ", ".join(f"avg({x}) AS om_{x}" for x in ADVANCED_STATS) + """ FROM oh GROUP BY slate_game)
SELECT s.GAME_ID, s.HOME_TEAM_ID, s.AWAY_TEAM_ID, """ + matchup_columns_sql("tm_{x}", "om_{x}") + """,
  1 AS is_home, coalesce(wins, 0)::BIGINT AS win_streak, coalesce(losses, 0)::BIGINT AS loss_streak
FROM s LEFT JOIN ta ON ta.slate_game = s.GAME_ID LEFT JOIN oa ON oa.slate_game = s.GAME_ID
"""
