"""Jobs that build and extend team_stats and model_dataset, and the matrices on top.

``model_dataset`` is the lazy definition. ``build_model_dataset`` writes it (and
team_stats) to a store; ``update_model_dataset`` takes in what landed since and
rewrites only the (season, team-bucket) partitions whose rows can change, so the
stored table always equals a full rebuild. Beside them the store keeps the newest
parts of every game and the games that still wait for one, with what they lack.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.ml.features import features_advanced, features_basic
from courtside.ml.features import ADVANCED_FEATURES, BASIC_FEATURES
from courtside.ml.metrics import accuracy, confusion, roc_auc
from courtside.operators.boxscores import load_games, paired_rows
from courtside.operators.dataset import (
    MODEL_DATASET_SCHEMA,
    TEAM_STATS_SCHEMA,
    UNROLLED_SCHEMA,
    conform,
    finish,
    model_dataset_from_games,
    pair_stored,
    team_stats_for_model,
)
from courtside.operators.parts import (
    PARTS,
    PARTS_SCHEMA,
    WAITING_SCHEMA,
    dated_games,
    landed_parts,
    latest_parts,
    waiting,
)
from courtside.operators.splits import game_split, time_split
from courtside.session import fresh_workspace, staged
from courtside.sinks.store import TableStore
from courtside.operators.boxscores import SEASON_OF_DATE_SQL, TEAM_STATS_SQL
from courtside.operators.form import MINUTES_SQL
from courtside.sources.landed import read_landed
from courtside.sources.readers import COMPLETED_GAMES_SQL, completed_games
from courtside.streaming.files import landed_stream, run_stream

AS_OF = "2026-03-06"
GAME_KEY = ["GAME_ID"]
#: Landed tables that the dataset is made from.
DATASET_FEEDS = ["gamelog_responses", "boxscore_traditional", "boxscore_advanced"]


def model_inputs(spark: SparkSession, root: str, as_of: str = AS_OF) -> tuple[DataFrame, DataFrame]:
    """The game frame and the dates of completed games up to ``as_of``."""
    return load_games(spark, root), completed_games(spark, root, as_of)


def model_dataset(spark: SparkSession, root: str, as_of: str = AS_OF, n: int = 5) -> DataFrame:
    """model_dataset over the landed responses (lazy, nothing written)."""
    games, dates = model_inputs(spark, root, as_of)
    return model_dataset_from_games(games, dates, n)


def _store(spark: SparkSession, store: TableStore | str | None, label: str) -> TableStore:
    if isinstance(store, TableStore):
        return store
    return TableStore(spark, store or fresh_workspace(spark, label))


def read_model_dataset(store: TableStore) -> DataFrame:
    return conform(store.read("model_dataset", MODEL_DATASET_SCHEMA), MODEL_DATASET_SCHEMA)


def build_model_dataset(
    spark: SparkSession, root: str, store: TableStore | str | None = None, as_of: str = AS_OF, n: int = 5
) -> DataFrame:
    """Write team_stats and model_dataset for every completed game up to ``as_of``; return model_dataset.

    The newest version of each game's parts is stored first, and both tables are made from
    that, so the responses are read once and later updates know what is new.
    """
    st = _store(spark, store, "model-dataset")
    landed = [read_landed(spark, root, name) for name in DATASET_FEEDS]
    st.overwrite("game_parts", latest_parts(landed_parts(*landed)))
    parts = st.read("game_parts", PARTS_SCHEMA)
    games = dated_games(parts, as_of)
    st.overwrite("waiting_games", waiting(parts, as_of))
    st.overwrite("team_stats", team_stats_for_model(games))
    st.overwrite("model_dataset", model_dataset_from_games(games, None, n))
    return read_model_dataset(st)


def update_model_dataset(
    spark: SparkSession,
    root: str,
    store: TableStore | str,
    as_of: str = AS_OF,
    n: int = 5,
    files_per_batch: int | None = None,
    once: bool = True,
) -> DataFrame:
    """Take in what landed of games since the last run, so that the stored tables equal a full rebuild.

    All three feeds are read as one file stream. A game enters the dataset when the last of
    its parts lands, whichever that is, and any newer part replaces its rows and the rolling
    form of its teams' later games. Running it again changes nothing. ``as_of`` may move
    forward between runs, not back. ``once=False`` keeps it running.
    """
    st = _store(spark, store, "model-dataset")
    due = st.read("waiting_games", WAITING_SCHEMA).where(
        F.col("lacks").contains("later run") & (F.col("GAME_DATE") <= F.lit(as_of).cast("date"))
    )
    if not due.isEmpty():
        apply_parts(st, st.read("game_parts", PARTS_SCHEMA).join(due.select("GAME_ID"), "GAME_ID", "left_semi"), as_of, n, every=True)

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_parts(st, batch, as_of, n)

    feeds = [landed_stream(spark, root, name, files_per_batch) for name in DATASET_FEEDS]
    run_stream(landed_parts(*feeds), apply, st, "game_parts", once)
    return read_model_dataset(st)


def changed_parts(st: TableStore, incoming: DataFrame, every: bool = False) -> DataFrame:
    """Games of which ``incoming`` holds a newer part: GAME_ID, all newest parts, and ``stored``, those known before.

    With ``every`` all games of ``incoming`` are returned.
    """
    new = latest_parts(incoming)
    ids = new.select("GAME_ID")
    stored = st.read("game_parts", PARTS_SCHEMA).join(ids, "GAME_ID", "left_semi")
    both = new.join(stored.select("GAME_ID", F.struct(*PARTS).alias("stored")), "GAME_ID", "left")
    newest = both.select("GAME_ID", *[F.greatest(p, f"stored.{p}").alias(p) for p in PARTS], "stored")
    same = [F.col(p).eqNullSafe(F.col(f"stored.{p}")) for p in PARTS]
    return newest if every else newest.where(~reduce(Column.__and__, same))


def apply_parts(st: TableStore, incoming: DataFrame, as_of: str = AS_OF, n: int = 5, every: bool = False) -> DataFrame | None:
    """Fold newly landed parts of games into team_stats and model_dataset; returns the changed games, None if none.

    Only the (SEASON, team-bucket) partitions of the changed games' teams are rewritten. The
    parts are stored last, so a run that stops half way is applied again in full.
    """
    changed = st._stable(changed_parts(st, incoming, every))
    if changed.isEmpty():
        return None
    rows = st._stable(team_stats_for_model(dated_games(changed, as_of)))
    before = team_stats_for_model(dated_games(changed.select("GAME_ID", "stored.*"), as_of))
    # Bounded by seasons x buckets.
    places = st.places("team_stats")
    touched = [tuple(r) for r in st.placed("team_stats", before.unionByName(rows)).select(*places).distinct().collect()]
    if touched:
        kept = conform(st.read_partitions("team_stats", touched, TEAM_STATS_SCHEMA), TEAM_STATS_SCHEMA)
        kept = kept.join(changed.select("GAME_ID"), "GAME_ID", "left_anti")
        st.replace_partitions("team_stats", kept.unionByName(rows), touched)
        recompute_partitions(st, touched, n)
    ids = changed.select("GAME_ID")
    st.replace_keys("waiting_games", waiting(changed, as_of), GAME_KEY, key_set=ids, settled=True)
    st.replace_keys("game_parts", changed.drop("stored"), GAME_KEY, settled=True)
    return changed


def recompute_partitions(st: TableStore, touched: list[tuple], n: int = 5) -> None:
    """Rebuild the listed partitions of model_dataset from the stored team_stats, which is laid out alike."""
    mine = conform(st.read_partitions("team_stats", touched, TEAM_STATS_SCHEMA), TEAM_STATS_SCHEMA)
    # Opponents play in the same season, so no other season is read.
    season = F.col("SEASON").isin(sorted({t[0] for t in touched}))
    others = conform(st.read("team_stats", TEAM_STATS_SCHEMA), TEAM_STATS_SCHEMA).where(season)
    opponents = others.join(mine.select("GAME_ID").distinct(), "GAME_ID", "left_semi")
    st.replace_partitions("model_dataset", conform(finish(pair_stored(mine, opponents), n), MODEL_DATASET_SCHEMA), touched)


def run_schedule(
    spark: SparkSession, root: str, store: TableStore | str | None = None, as_of: str = AS_OF, n: int = 5
) -> DataFrame:
    """Load the dataset as a daily schedule would have, and report what every run changed.

    A run takes place at the end of every date on which a game log was fetched, and takes in
    all responses fetched since the run before. One row per run: games added, removed (a newer
    box score can be incomplete), changed in anything but rolling form, stored after it, and
    waiting for a part.
    """
    st = _store(spark, store, "scheduled-dataset")
    logs, traditional, advanced = (read_landed(spark, root, name) for name in DATASET_FEEDS)
    days = [r[0] for r in logs.select(F.to_date("fetched_at").alias("d")).distinct().orderBy("d").collect()]
    fetched = F.to_date(F.coalesce(*[f"{p}.fetched_at" for p in PARTS]))
    run = F.array_min(F.filter(F.lit(days).cast("array<date>"), lambda d: d >= F.col("_fetched")))
    parts = landed_parts(logs, traditional, advanced).withColumn("_fetched", fetched).withColumn("_run", run).drop("_fetched")
    batches = staged(parts.groupBy("_run", "GAME_ID").agg(*[F.max(p).alias(p) for p in PARTS]), "scheduled-parts")
    report, stored = [], 0
    for day in days:
        changed = apply_parts(st, batches.where(F.col("_run") == day).drop("_run"), as_of, n)
        added = removed = differ = 0
        if changed is not None:
            added, removed, differ = compare_games(changed, as_of).first()
        stored += added - removed
        # A game known by its advanced box score alone isn't waited for.
        known = ~(F.col("lacks").contains("result in game log") & F.col("lacks").contains(",traditional"))
        waits = st.read("waiting_games", WAITING_SCHEMA).where(known).count()
        report.append((day, added, removed, differ, stored, waits))
    columns = "games_added bigint, games_removed bigint, games_changed bigint, games_stored bigint, games_waiting bigint"
    return spark.createDataFrame(report, f"run_date date, {columns}")


def compare_games(changed: DataFrame, as_of: str) -> DataFrame:
    """How many of the games that apply_parts returned were added to, removed from and changed in the dataset."""

    def lines(parts: DataFrame, name: str) -> DataFrame:
        rows = conform(finish(paired_rows(dated_games(parts, as_of)), 0, rolling=False), UNROLLED_SCHEMA)
        return rows.groupBy("GAME_ID").agg(F.sort_array(F.collect_list(F.struct(*UNROLLED_SCHEMA.names))).alias(name))

    old, new = lines(changed.select("GAME_ID", "stored.*"), "old"), lines(changed, "new")
    return old.join(new, "GAME_ID", "full").agg(
        F.count_if(F.col("old").isNull()), F.count_if(F.col("new").isNull()), F.count_if(F.col("old") != F.col("new"))
    )


# ---------------------------------------------------------------------------
# Matrices, splits and baseline evaluation over model_dataset


def features_basic_query(spark: SparkSession, root: str, n: int = 25) -> DataFrame:
    """The 11-feature training matrix with its label."""
    return features_basic(model_dataset(spark, root), n).select("GAME_ID", "TEAM_ID", *BASIC_FEATURES, "WIN")


def features_advanced_query(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The 43-feature training matrix with its label."""
    return features_advanced(model_dataset(spark, root), n).select("GAME_ID", "TEAM_ID", *ADVANCED_FEATURES, "WIN")


def time_split_query(spark: SparkSession, root: str) -> DataFrame:
    """Chronological 80/20 split of model_dataset rows."""
    return time_split(model_dataset(spark, root)).select("GAME_ID", "TEAM_ID", "row_number", "split")


def game_split_query(spark: SparkSession, root: str) -> DataFrame:
    """Whole-game chronological 80/20 split of model_dataset rows."""
    return game_split(model_dataset(spark, root)).select("GAME_ID", "TEAM_ID", "split")


def baseline_test_rows(spark: SparkSession, root: str) -> DataFrame:
    """Held-out rows scored by the points-difference baseline: label, score, prediction.

    The baseline predicts a win when the team's trailing scoring exceeds what
    its opponent has been allowing; it is the yardstick a trained model must beat.
    """
    feats = features_basic(model_dataset(spark, root))
    split = time_split(feats).where(F.col("split") == "test")
    return split.select(
        F.col("WIN").alias("label"),
        F.col("points_diff").alias("score"),
        F.when(F.col("points_diff") > 0, 1).otherwise(0).alias("prediction"),
    )


def eval_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of the points-difference baseline on the chronological test rows."""
    return accuracy(baseline_test_rows(spark, root))


def eval_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """ROC area of the points-difference baseline score on the chronological test rows."""
    return roc_auc(baseline_test_rows(spark, root))


def eval_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts of the points-difference baseline on the chronological test rows."""
    return confusion(baseline_test_rows(spark, root))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for model_dataset, the basic matrix, the
# splits and the stand-in evaluation; tests compare the jobs with it.


def _model_dataset_sql(as_of: str = AS_OF, n: int = 5) -> str:
    opp = [c for c in TEAM_STATS_SCHEMA.fieldNames() if c not in ("GAME_ID", "SEASON")]
    final = []
    for f in MODEL_DATASET_SCHEMA.fields:
        numeric = f.dataType.typeName() in ("integer", "long", "double")
        final.append(f"coalesce({f.name}, 0) AS {f.name}" if numeric else f.name)
    rolled = ", ".join(
        f"CASE WHEN count({x}) OVER r = {n} THEN avg({x}) OVER r ELSE 0.0 END AS {x}_rolling"
        for x in ("points", "reboundsTotal", "assists")
    )
    return (
        "WITH dates AS (" + COMPLETED_GAMES_SQL.format(as_of=as_of) + "),\n"
        "ts0 AS (" + TEAM_STATS_SQL + "),\n"
        "ts AS (SELECT ts0.* REPLACE (d.GAME_DATE AS GAME_DATE, "
        + SEASON_OF_DATE_SQL.format(d="d.GAME_DATE")
        + " AS SEASON) FROM ts0 JOIN dates d ON ts0.GAME_ID = d.GAME_ID),\n"
        "p AS (SELECT t.*, " + ", ".join(f"o.{c} AS {c}_OPP" for c in opp)
        + " FROM ts t JOIN ts o ON t.GAME_ID = o.GAME_ID AND t.TEAM_ID <> o.TEAM_ID),\n"
        "l AS (SELECT *, CAST(CASE WHEN points > points_OPP THEN 1 ELSE 0 END AS INTEGER) AS WIN, "
        "points - points_OPP AS POINT_DIFF FROM p),\n"
        "w AS (SELECT *, " + rolled + " FROM l WINDOW r AS (PARTITION BY SEASON, TEAM_ID ORDER BY GAME_DATE, GAME_ID "
        f"ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING))\n"
        "SELECT " + ", ".join(final) + " FROM w"
    )


MODEL_DATASET_SQL = _model_dataset_sql()


def _features_basic_sql(n: int = 25) -> str:
    stats = ["points", "reboundsTotal", "assists", "minutes"]
    inputs = ", ".join(
        (MINUTES_SQL.format(m="minutes") if x == "minutes" else f"coalesce(CAST({x} AS DOUBLE), 0.0)") + f" AS in_{x}"
        for x in stats
    )
    feats = []
    for x in stats:
        feats.append(f"coalesce(avg(in_{x}) OVER t - avg(in_{x}) OVER o, 0.0) AS {x}_diff")
        feats.append(
            f"coalesce(coalesce(stddev_samp(in_{x}) OVER t, 0.0) - coalesce(stddev_samp(in_{x}) OVER o, 0.0), 0.0)"
            f" AS {x}_std_diff"
        )
    frame = f"ORDER BY GAME_DATE, GAME_ID ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING"
    return (
        "WITH m AS (" + MODEL_DATASET_SQL + "),\n"
        "x AS (SELECT *, " + inputs + " FROM m)\n"
        "SELECT GAME_ID, TEAM_ID, " + ", ".join(feats) + ", CAST(coalesce(HOME, 0) AS INTEGER) AS is_home, "
        "CAST(coalesce(sum(WIN) OVER t, 0) AS DOUBLE) AS win_streak, "
        "CAST(coalesce(sum(1 - WIN) OVER t, 0) AS DOUBLE) AS loss_streak, CAST(WIN AS INTEGER) AS WIN, GAME_DATE\n"
        f"FROM x WINDOW t AS (PARTITION BY TEAM_ID {frame}), o AS (PARTITION BY TEAM_ID_OPP {frame})"
    )


FEATURES_BASIC_SQL = (
    "SELECT * EXCLUDE (GAME_DATE) FROM (" + _features_basic_sql() + ")"
)

TIME_SPLIT_SQL = """
WITH m AS (""" + MODEL_DATASET_SQL + """),
r AS (SELECT GAME_ID, TEAM_ID, row_number() OVER (ORDER BY GAME_DATE, GAME_ID, TEAM_ID) AS row_number,
  count(*) OVER () AS n FROM m)
SELECT GAME_ID, TEAM_ID, CAST(row_number AS BIGINT) AS row_number,
  CASE WHEN row_number <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split
FROM r
"""

GAME_SPLIT_SQL = """
WITH m AS (""" + MODEL_DATASET_SQL + """),
g AS (SELECT GAME_ID, row_number() OVER (ORDER BY GAME_DATE, GAME_ID) AS k, count(*) OVER () AS n
  FROM (SELECT DISTINCT GAME_ID, GAME_DATE FROM m))
SELECT m.GAME_ID, m.TEAM_ID, CASE WHEN k <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split
FROM m JOIN g USING (GAME_ID)
"""

_BASELINE_TEST_SQL = """
WITH f AS (""" + _features_basic_sql() + """),
r AS (SELECT *, row_number() OVER (ORDER BY GAME_DATE, GAME_ID, TEAM_ID) AS rn, count(*) OVER () AS n FROM f)
SELECT WIN AS label, points_diff AS s, CASE WHEN points_diff > 0 THEN 1 ELSE 0 END AS pred
FROM r WHERE rn > floor(0.8 * n)
"""

EVAL_ACCURACY_SQL = """
WITH t AS (""" + _BASELINE_TEST_SQL + """)
SELECT count(*)::BIGINT AS n_test, count(*) FILTER (WHERE label = pred)::BIGINT AS n_correct,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE label = pred))::DOUBLE / count(*) END AS accuracy
FROM t
"""

EVAL_CONFUSION_SQL = """
WITH t AS (""" + _BASELINE_TEST_SQL + """)
SELECT count(*) FILTER (WHERE label = 0 AND pred = 0)::BIGINT AS tn,
  count(*) FILTER (WHERE label = 0 AND pred = 1)::BIGINT AS fp,
  count(*) FILTER (WHERE label = 1 AND pred = 0)::BIGINT AS fn,
  count(*) FILTER (WHERE label = 1 AND pred = 1)::BIGINT AS tp
FROM t
"""

EVAL_ROC_AUC_SQL = """
WITH t AS (""" + _BASELINE_TEST_SQL + """),
pos AS (SELECT s FROM t WHERE label = 1), neg AS (SELECT s FROM t WHERE label = 0),
c AS (SELECT (SELECT count(*) FROM pos) AS n_pos, (SELECT count(*) FROM neg) AS n_neg),
w AS (SELECT sum(CASE WHEN p.s > q.s THEN 1.0 WHEN p.s = q.s THEN 0.5 ELSE 0.0 END) AS wins FROM pos p, neg q)
SELECT n_pos::BIGINT AS n_pos, n_neg::BIGINT AS n_neg,
  CASE WHEN n_pos > 0 AND n_neg > 0 THEN wins / (n_pos * n_neg) END AS roc_auc
FROM c, w
"""

_ADV = ["offensiveRating", "defensiveRating", "netRating", "trueShootingPercentage", "effectiveFieldGoalPercentage",
        "pace", "possessions", "assistToTurnover", "reboundPercentage", "PIE"]


def matchup_columns_sql(team: str, opp: str) -> str:
    """X_diff, X_team, X_opp, X_ratio of each advanced statistic from its team and opponent means, zero-filled."""
    cols = []
    for x in _ADV:
        t, o = team.format(x=x), opp.format(x=x)
        cols += [
            f"coalesce({t} - {o}, 0.0) AS {x}_diff",
            f"coalesce({t}, 0.0) AS {x}_team",
            f"coalesce({o}, 0.0) AS {x}_opp",
            f"coalesce(CASE WHEN {o} + 0.00001 <> 0 THEN {t} / ({o} + 0.00001) END, 0.0) AS {x}_ratio",
        ]
    return ", ".join(cols)


FEATURES_ADVANCED_SQL = """
WITH m AS (""" + MODEL_DATASET_SQL + """),
x AS (SELECT *, """ + ", ".join(f"coalesce(CAST({x} AS DOUBLE), 0.0) AS in_{x}" for x in _ADV) + """ FROM m),
f AS (
  SELECT GAME_ID, TEAM_ID, HOME, WIN, """ + ", ".join(
    f"avg(in_{x}) OVER t AS tm_{x}, avg(in_{x}) OVER o AS om_{x}" for x in _ADV
) + """,
    CAST(coalesce(sum(WIN) OVER t, 0) AS DOUBLE) AS win_streak, CAST(coalesce(sum(1 - WIN) OVER t, 0) AS DOUBLE) AS loss_streak
  FROM x
  WINDOW t AS (PARTITION BY TEAM_ID ORDER BY GAME_DATE, GAME_ID ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING),
    o AS (PARTITION BY TEAM_ID_OPP ORDER BY GAME_DATE, GAME_ID ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT GAME_ID, TEAM_ID, """ + matchup_columns_sql("tm_{x}", "om_{x}") + """,
  CAST(coalesce(HOME, 0) AS INTEGER) AS is_home, win_streak, loss_streak, CAST(WIN AS INTEGER) AS WIN
FROM f
"""
