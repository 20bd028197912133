"""Each job against its reference SQL, run by DuckDB over the same landed tables."""

import glob
import os

import duckdb
import pytest

from row_compare import rows_of
from courtside.operators import (
    absences,
    averages,
    boxscores,
    careers,
    cleaning,
    corrections,
    form,
    game_flow,
    leaders,
    recent,
    reconcile,
    standings,
    validation,
)
from courtside.plans import dataset, live, loads, modeling, preview
from courtside.sources import readers

CASES = {
    "slate_preview": (preview.slate_preview, preview.SLATE_PREVIEW_SQL),
    "player_absence_effect": (absences.player_absence_effect, absences.PLAYER_ABSENCE_EFFECT_SQL),
    "box_score_corrections": (corrections.box_score_corrections, corrections.BOX_SCORE_CORRECTIONS_SQL),
    "career_leaders": (leaders.career_leaders, leaders.CAREER_LEADERS_SQL),
    "team_stats": (boxscores.team_stats, boxscores.TEAM_STATS_SQL),
    "pair_opponents": (boxscores.pair_opponents_query, boxscores.PAIR_OPPONENTS_SQL),
    "rolling_mean_strict": (form.rolling_mean_strict_query, form.ROLLING_MEAN_STRICT_SQL),
    "rolling_mean": (form.rolling_mean_query, form.ROLLING_MEAN_SQL),
    "rolling_std": (form.rolling_std_query, form.ROLLING_STD_SQL),
    "rolling_mean_allowed": (form.rolling_mean_allowed_query, form.ROLLING_MEAN_ALLOWED_SQL),
    "rolling_record": (form.rolling_record_query, form.ROLLING_RECORD_SQL),
    "normalize_minutes": (cleaning.normalize_minutes, cleaning.NORMALIZE_MINUTES_SQL),
    "game_log": (readers.read_game_log, readers.GAME_LOG_SQL),
    "distinct_games": (readers.distinct_games, readers.DISTINCT_GAMES_SQL),
    "tabular_players": (readers.read_boxscore_tabular, readers.TABULAR_PLAYERS_SQL),
    "tabular_teams": (readers.read_boxscore_tabular_teams, readers.TABULAR_TEAMS_SQL),
    "traditional_sides": (readers.read_boxscore_traditional, readers.TRADITIONAL_SIDES_SQL),
    "player_lines": (readers.explode_players, readers.PLAYER_LINES_SQL),
    "final_player_lines": (readers.read_boxscore_final, readers.FINAL_PLAYER_LINES_SQL),
    "scoreboard_entries": (readers.read_scoreboard, readers.SCOREBOARD_ENTRIES_SQL),
    "career_seasons": (readers.read_career_seasons, readers.CAREER_SEASONS_SQL),
    "season_year_label": (careers.season_year_label, careers.SEASON_YEAR_LABEL_SQL),
    "career_totals": (careers.career_totals, careers.CAREER_TOTALS_SQL),
    "game_results": (live.game_results, live.GAME_RESULTS_SQL),
    "model_dataset": (dataset.model_dataset, dataset.MODEL_DATASET_SQL),
    "features_basic": (dataset.features_basic_query, dataset.FEATURES_BASIC_SQL),
    "time_split": (dataset.time_split_query, dataset.TIME_SPLIT_SQL),
    "game_split": (dataset.game_split_query, dataset.GAME_SPLIT_SQL),
    "eval_accuracy": (dataset.eval_accuracy, dataset.EVAL_ACCURACY_SQL),
    "eval_confusion": (dataset.eval_confusion, dataset.EVAL_CONFUSION_SQL),
    "eval_roc_auc": (dataset.eval_roc_auc, dataset.EVAL_ROC_AUC_SQL),
    "matchup_form": (form.matchup_form_features, form.MATCHUP_FORM_SQL),
    "quarantine": (validation.quarantine_payloads, validation.QUARANTINE_SQL),
    "tabular_check": (validation.tabular_payload_check, validation.TABULAR_CHECK_SQL),
    "missing_box_scores": (validation.missing_box_scores, validation.MISSING_BOX_SCORES_SQL),
    "load_audit": (validation.load_audit, validation.LOAD_AUDIT_SQL),
    "latest_games": (recent.latest_games, recent.LATEST_GAMES_SQL),
    "recent_record": (recent.recent_record, recent.RECENT_RECORD_SQL),
    "recent_form": (recent.recent_form, recent.RECENT_FORM_SQL),
    "rolling_std_allowed": (form.rolling_std_allowed_query, form.ROLLING_STD_ALLOWED_SQL),
    "advanced_sides": (readers.read_boxscore_advanced, readers.ADVANCED_SIDES_SQL),
    "schedule_teams": (readers.read_schedule_teams, readers.SCHEDULE_TEAMS_SQL),
    "active_players": (readers.read_active_players, readers.ACTIVE_PLAYERS_SQL),
    "player_info": (readers.read_player_info, readers.PLAYER_INFO_SQL),
    "duplicate_keys": (careers.duplicate_key_report, careers.DUPLICATE_KEY_SQL),
    "next_game_day": (recent.next_game_day, recent.NEXT_GAME_DAY_SQL),
    "season_backfill": (loads.season_backfill, loads.SEASON_BACKFILL_SQL),
    "season_catchup": (loads.season_catchup, loads.SEASON_CATCHUP_SQL),
    "career_load": (loads.career_load, loads.CAREER_LOAD_SQL),
    "live_snapshot": (live.live_snapshot, live.LIVE_SNAPSHOT_SQL),
    "daily_finalize": (live.daily_finalize, live.DAILY_FINALIZE_SQL),
    "replace_game_rows": (live.replace_game_rows, live.REPLACE_GAME_ROWS_SQL),
    "features_advanced": (dataset.features_advanced_query, dataset.FEATURES_ADVANCED_SQL),
    "matchup_features": (modeling.matchup_features, modeling.MATCHUP_FEATURES_SQL),
    "advanced_player_load": (loads.advanced_player_load, loads.ADVANCED_PLAYER_LOAD_SQL),
    "player_boxscores_adv": (loads.player_boxscores_adv, loads.PLAYER_BOXSCORES_ADV_SQL),
    "season_standings": (standings.season_standings, standings.SEASON_STANDINGS_SQL),
    "player_season_averages": (averages.player_season_averages, averages.PLAYER_SEASON_AVERAGES_SQL),
    "game_flow": (game_flow.game_flow, game_flow.GAME_FLOW_SQL),
    "reconcile_scores": (reconcile.reconcile_scores, reconcile.RECONCILE_SCORES_SQL),
    "slate_pick_labels": (recent.slate_pick_labels, recent.SLATE_PICK_LABELS_SQL),
}


def duck(folder):
    con = duckdb.connect()
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(con, sql):
    from row_compare import _key, _norm

    return sorted((tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()), key=_key)


@pytest.fixture(scope="module")
def duck_sf01(sf01):
    return duck(sf01)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duck(odd)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf01, duck_sf01, name):
    job, sql = CASES[name]
    got = rows_of(job(spark, sf01))
    assert got, name
    assert got == duck_rows(duck_sf01, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_tables(spark, odd, duck_odd, name):
    job, sql = CASES[name]
    assert rows_of(job(spark, odd)) == duck_rows(duck_odd, sql)
