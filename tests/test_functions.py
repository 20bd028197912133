"""Column expressions on small, hand-built rows, odd values included."""

import pytest
from pyspark.sql import functions as F

from courtside.functions import (
    confidence_label,
    minutes_decimal,
    pick_side,
    plain_int,
    points_per_game,
    season_label,
    season_of_date,
    season_year,
)


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {kind}")


MINUTES = [
    ("34:21", 34.35),
    ("240:00", 240.0),
    ("34", 34.0),
    ("34.5", 34.5),
    (None, 0.0),
    ("", 0.0),
    ("nan", 0.0),
    ("DNP", 0.0),
    ("34:", 0.0),
    ("1:2:3", 0.0),
    ("PT34M21.00S", 0.0),
    (" 34", 0.0),
    ("3d", 0.0),
]


def test_minutes_decimal(spark):
    df = one_column(spark, [m for m, _ in MINUTES])
    got = dict((r["x"], r["m"]) for r in df.select("x", minutes_decimal("x").alias("m")).collect())
    for text, want in MINUTES:
        assert got[text] == pytest.approx(want), text


def test_plain_int_rejects_text_that_casts_loosely(spark):
    df = one_column(spark, ["12", "-3", "", "3d", "1.0", None, " 7"])
    got = [r[0] for r in df.select(plain_int("x")).collect()]
    assert got == [12, -3, None, None, None, None, None]


def test_season_year_and_label(spark):
    df = one_column(spark, ["2003-04", "1999-00", "22003", "n/a", None])
    rows = df.select(season_year(F.col("x")).alias("y")).select("y", season_label(F.col("y")).alias("l")).collect()
    assert [(r["y"], r["l"]) for r in rows] == [
        (2003, "2003-04"),
        (1999, "1999-00"),
        (2200, "2200-01"),
        (None, None),
        (None, None),
    ]


def test_season_of_date(spark):
    df = spark.createDataFrame([("2026-03-06",), ("2025-07-01",), ("2025-06-30",)], "d string")
    got = [r[0] for r in df.select(season_of_date(F.to_date("d"))).collect()]
    assert got == ["2025-26", "2025-26", "2024-25"]


def test_points_per_game_rounds_halves_to_even(spark):
    df = spark.createDataFrame([(100, 3), (1, 8), (5, 0), (203, 200)], "p bigint, g bigint")
    got = [r[0] for r in df.select(points_per_game(F.col("p"), F.col("g"))).collect()]
    # 203 / 200 * 100 is 101.4999... in binary, so it rounds down as in pandas.
    assert got == [33.33, 0.12, None, 1.01]


def test_confidence_label_and_pick(spark):
    probs = [0.9, 0.85, 0.15, 0.8, 0.25, 0.6, 0.4, 0.5, 0.55, None]
    df = spark.createDataFrame([(p,) for p in probs], "p double")
    rows = df.select(confidence_label(F.col("p")).alias("c"), pick_side(F.col("p"), F.lit("H"), F.lit("A")).alias("s"))
    got = [(r["c"], r["s"]) for r in rows.collect()]
    assert got == [
        ("Very Strong Edge", "H"),
        ("Very Strong Edge", "H"),
        ("Very Strong Edge", "A"),
        ("Clear Edge", "H"),
        ("Clear Edge", "A"),
        ("Slight Edge", "H"),
        ("Slight Edge", "A"),
        ("Even Match", "A"),
        ("Even Match", "H"),
        (None, "A"),
    ]
