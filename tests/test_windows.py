"""Trailing windows on small hand-built games, checked against brute force."""

import datetime
import random
import statistics

import pytest
from pyspark.sql import functions as F

from courtside.operators.form import matchup_form
from courtside.operators.windows import mean, non_wins, rolling_mean_strict, std, trailing, wins


def games(seed=7, teams=5, days=40):
    """Random pairings of a few teams over consecutive days, with some null points."""
    rnd = random.Random(seed)
    rows = []
    start = datetime.date(2025, 10, 20)
    gid = 0
    for d in range(days):
        ids = list(range(1, teams + 1))
        rnd.shuffle(ids)
        for a, b in zip(ids[0::2], ids[1::2]):
            gid += 1
            pa, pb = rnd.choice([None, *range(90, 130)]), rnd.randint(90, 130)
            date = start + datetime.timedelta(days=d)
            game = f"{gid:010d}"
            for t, o, p, q in ((a, b, pa, pb), (b, a, pb, pa)):
                win = 1 if (p or 0) > (q or 0) else 0
                rows.append((game, t, o, date, None if p is None else float(p), win))
    return rows


SCHEMA = "GAME_ID string, TEAM_ID bigint, TEAM_ID_OPP bigint, GAME_DATE date, points double, WIN int"


def brute(rows, n):
    order = sorted(rows, key=lambda r: (r[3], r[0]))
    out = {}
    for r in order:
        prior_team = [x for x in order if x[1] == r[1] and (x[3], x[0]) < (r[3], r[0])][-n:]
        prior_opp = [x for x in order if x[2] == r[2] and (x[3], x[0]) < (r[3], r[0])][-n:]
        pts = [x[4] for x in prior_team if x[4] is not None]
        allowed = [x[4] for x in prior_opp if x[4] is not None]
        out[(r[0], r[1])] = (
            statistics.fmean(pts) if pts else None,
            statistics.fmean(allowed) if allowed else None,
            sum(x[5] for x in prior_team),
            sum(1 - x[5] for x in prior_team),
        )
    return out


@pytest.mark.parametrize("n", [1, 3, 25])
def test_matchup_form_matches_brute_force(spark, n):
    rows = games()
    got = matchup_form(spark.createDataFrame(rows, SCHEMA), n).collect()
    want = brute(rows, n)
    assert len(got) == len(want)
    for r in got:
        pm, pa, w, lo = want[(r["GAME_ID"], r["TEAM_ID"])]
        assert r["points_mean"] == pytest.approx(pm)
        assert r["points_allowed"] == pytest.approx(pa)
        assert (r["win_streak"], r["loss_streak"]) == (w, lo)


def test_counts_not_run_lengths(spark):
    results = [1, 1, 1, 0, 0, 1]
    rows = [(f"g{i}", 1, 2, datetime.date(2025, 11, 1 + i), 100.0, w) for i, w in enumerate(results)]
    df = spark.createDataFrame(rows, SCHEMA)
    w = trailing(["TEAM_ID"], 25)
    got = df.select("GAME_ID", wins(F.col("WIN"), w).alias("w"), non_wins(F.col("WIN"), w).alias("l")).orderBy("GAME_ID")
    assert [(r["w"], r["l"]) for r in got.collect()] == [(0, 0), (1, 0), (2, 0), (3, 0), (3, 1), (3, 2)]


def test_current_game_never_counts(spark):
    rows = games(seed=3)
    base = spark.createDataFrame(rows, SCHEMA)
    changed_game = rows[40][0]
    bumped = base.withColumn(
        "points", F.when(F.col("GAME_ID") == changed_game, F.lit(999.0)).otherwise(F.col("points"))
    )
    w = trailing(["TEAM_ID"], 5)

    def feats(df):
        return {
            (r["GAME_ID"], r["TEAM_ID"]): (r["m"], r["s"])
            for r in df.select("GAME_ID", "TEAM_ID", mean(F.col("points"), w).alias("m"), std(F.col("points"), w).alias("s")).collect()
        }

    before, after = feats(base), feats(bumped)
    date_of = {r[0]: r[3] for r in rows}
    changed_date = date_of[changed_game]
    for key, value in before.items():
        if (date_of[key[0]], key[0]) <= (changed_date, changed_game):
            assert after[key] == value


def test_strict_mean_needs_all_five_in_season(spark):
    rows = [("2024-25", f"g{i}", 1, datetime.date(2025, 3, 1 + i), float(100 + i)) for i in range(6)]
    rows += [("2025-26", "h0", 1, datetime.date(2025, 10, 20), 90.0)]
    rows[2] = ("2024-25", "g2", 1, datetime.date(2025, 3, 3), None)
    df = spark.createDataFrame(rows, "SEASON string, GAME_ID string, TEAM_ID bigint, GAME_DATE date, points double")
    got = {r["GAME_ID"]: r["points_rolling"] for r in rolling_mean_strict(df, ["points"], 2).collect()}
    assert got == {"g0": 0.0, "g1": 0.0, "g2": 100.5, "g3": 0.0, "g4": 0.0, "g5": 103.5, "h0": 0.0}


@pytest.mark.parametrize("n", [1, 4, 30])
def test_bucketed_window_equals_plain_window(spark, n):
    from courtside.operators.windows import over_trailing

    # Made-up rows: one hot team with most games, spread over many weekly buckets, some undated.
    rows = games(seed=11, teams=3, days=90)
    rows += [("x0000000001", 1, 2, None, 100.0, 1), ("x0000000002", 1, 3, None, None, 0)]
    df = spark.createDataFrame(rows, SCHEMA)

    def cols(w):
        return [mean(F.col("points"), w).alias("m"), std(F.col("points"), w).alias("s"), wins(F.col("WIN"), w).alias("k")]

    weekly = F.coalesce(F.floor(F.datediff(F.col("GAME_DATE"), F.lit("2025-01-01")) / 7), F.lit(-1))
    split = over_trailing(df, ["TEAM_ID"], n, cols, bucket=weekly)
    plain = df.select("*", *cols(trailing(["TEAM_ID"], n)))
    key = ["GAME_ID", "TEAM_ID"]
    got = {tuple(r[k] for k in key): (r["m"], r["s"], r["k"]) for r in split.collect()}
    want = {tuple(r[k] for k in key): (r["m"], r["s"], r["k"]) for r in plain.collect()}
    assert got.keys() == want.keys()
    for k, (m, s, w) in want.items():
        assert got[k][0] == pytest.approx(m)
        assert got[k][1] == pytest.approx(s)
        assert got[k][2] == w
