"""Every job whose result is fully determined agrees with its DuckDB statement at sf0.01."""

from __future__ import annotations

import pytest

from crease.plans import analytics as an
from crease.plans import completeness_reports as cr
from crease.plans import dashboard_reports as dr
from crease.plans import leaderboard_reports as lr
from crease.plans import loading as ld
from crease.plans import match_reports as mr
from crease.plans import player_reports as pr
from crease.plans import team_reports as tr
from crease.streaming import feeds as fd
from crease.streaming import season_pages as sp
from tests.compare import assert_same_rows, rows_of_duck

CASES = [
    (mr.total_matches, mr.TOTAL_MATCHES_SQL),
    (mr.distinct_winners, mr.DISTINCT_WINNERS_SQL),
    (mr.unparsed_date_count, mr.UNPARSED_DATE_COUNT_SQL),
    (mr.parse_match_dates, mr.PARSE_MATCH_DATES_SQL),
    (mr.canonical_team_names, mr.CANONICAL_TEAM_NAMES_SQL),
    (mr.matches_per_season, mr.MATCHES_PER_SEASON_SQL),
    (mr.wins_by_team, mr.WINS_BY_TEAM_SQL),
    (mr.wins_by_team_per_season, mr.WINS_BY_TEAM_PER_SEASON_SQL),
    (mr.player_awards, mr.PLAYER_AWARDS_SQL),
    (mr.toss_decisions, mr.TOSS_DECISIONS_SQL),
    (mr.toss_decision_share, mr.TOSS_DECISION_SHARE_SQL),
    (mr.toss_wins_by_team, mr.TOSS_WINS_BY_TEAM_SQL),
    (mr.matches_by_city, mr.MATCHES_BY_CITY_SQL),
    (mr.matches_by_city_per_season, mr.MATCHES_BY_CITY_PER_SEASON_SQL),
    (mr.top_player, mr.TOP_PLAYER_SQL),
    (mr.top_players, mr.TOP_PLAYERS_SQL),
    (mr.overall_summary, mr.OVERALL_SUMMARY_SQL),
    (mr.season_report, mr.SEASON_REPORT_SQL),
    (mr.season_list, mr.SEASON_LIST_SQL),
    (mr.toss_impact, mr.TOSS_IMPACT_SQL),
    (tr.raw_team_list, tr.RAW_TEAM_LIST_SQL),
    (tr.team_list, tr.TEAM_LIST_SQL),
    (tr.total_teams, tr.TOTAL_TEAMS_SQL),
    (tr.winningest_team, tr.WINNINGEST_TEAM_SQL),
    (tr.head_to_head, tr.HEAD_TO_HEAD_SQL),
    (tr.wins_by_opponent, tr.WINS_BY_OPPONENT_SQL),
    (tr.team_metadata_first_rows, tr.TEAM_METADATA_FIRST_ROWS_SQL),
    (tr.team_logo_lookup, tr.TEAM_LOGO_LOOKUP_SQL),
    (tr.team_season_profile, tr.TEAM_SEASON_PROFILE_SQL),
    (tr.team_season_matches, tr.TEAM_SEASON_MATCHES_SQL),
    (tr.franchise_season_history, tr.FRANCHISE_SEASON_HISTORY_SQL),
    (tr.team_win_streaks, tr.TEAM_WIN_STREAKS_SQL),
    (pr.batting_stats, pr.BATTING_STATS_SQL),
    (pr.bowling_stats, pr.BOWLING_STATS_SQL),
    (pr.player_stats, pr.PLAYER_STATS_SQL),
    (pr.player_season_stats, pr.PLAYER_SEASON_STATS_SQL),
    (pr.bowler_dismissals_without_kind, pr.BOWLER_DISMISSALS_WITHOUT_KIND_SQL),
    (pr.player_list, pr.PLAYER_LIST_SQL),
    (pr.search_players, pr.SEARCH_PLAYERS_SQL),
    (pr.innings_totals, pr.INNINGS_TOTALS_SQL),
    (pr.innings_scorecards, pr.INNINGS_SCORECARDS_SQL),
    (pr.match_result_check, pr.MATCH_RESULT_CHECK_SQL),
    (lr.most_runs, lr.MOST_RUNS_SQL),
    (lr.most_wickets, lr.MOST_WICKETS_SQL),
    (lr.fastest_fifties, lr.FASTEST_FIFTIES_SQL),
    (lr.fastest_centuries, lr.FASTEST_CENTURIES_SQL),
    (lr.best_economy_innings, lr.BEST_ECONOMY_INNINGS_SQL),
    (lr.best_strike_rate_innings, lr.BEST_STRIKE_RATE_INNINGS_SQL),
    (lr.most_dot_balls_innings, lr.MOST_DOT_BALLS_INNINGS_SQL),
    (lr.most_fours_innings, lr.MOST_FOURS_INNINGS_SQL),
    (lr.most_sixes_innings, lr.MOST_SIXES_INNINGS_SQL),
    (lr.most_runs_conceded_innings, lr.MOST_RUNS_CONCEDED_INNINGS_SQL),
    (lr.most_runs_over, lr.MOST_RUNS_OVER_SQL),
    (ld.all_season_leaderboards, lr.ALL_SEASON_LEADERBOARDS_SQL),
    (ld.current_match_records, ld.CURRENT_MATCH_RECORDS_SQL),
    (ld.validate_deliveries, ld.VALIDATE_DELIVERIES_SQL),
    (ld.leaderboard_catalog, ld.LEADERBOARD_CATALOG_SQL),
    (fd.dedupe_delivery_feed_stream, fd.DEDUPE_DELIVERY_FEED_STREAM_SQL),
    (fd.live_innings_scores_stream, fd.LIVE_INNINGS_SCORES_STREAM_SQL),
    (fd.streaming_batting_totals, fd.STREAMING_BATTING_TOTALS_SQL),
    (fd.delivery_windows_stream, fd.DELIVERY_WINDOWS_STREAM_SQL),
    (fd.late_delivery_monitor, fd.LATE_DELIVERY_MONITOR_SQL),
    (tr.season_points_table, tr.SEASON_POINTS_TABLE_SQL),
    (ld.prepare_matches, ld.PREPARE_MATCHES_SQL),
    (ld.export_match_table_csv, ld.EXPORT_MATCH_TABLE_CSV_SQL),
    (ld.ingest_match_json, ld.INGEST_MATCH_JSON_SQL),
    (ld.ingest_team_json, ld.INGEST_TEAM_JSON_SQL),
    (ld.read_leaderboard_files, ld.READ_LEADERBOARD_FILES_SQL),
    (ld.file_encoding_report, ld.FILE_ENCODING_REPORT_SQL),
    (ld.load_match_files, ld.LOAD_MATCH_FILES_SQL),
    (an.team_elo_ratings, an.TEAM_ELO_RATINGS_SQL),
    (ld.merge_match_files_into_matches, ld.MERGE_MATCH_FILES_INTO_MATCHES_SQL),
    (fd.match_files_incremental_load, ld.MATCH_FILES_INCREMENTAL_LOAD_SQL),
    (pr.bowler_phase_economy, pr.BOWLER_PHASE_ECONOMY_SQL),
    (pr.partnership_records, pr.PARTNERSHIP_RECORDS_SQL),
    (cr.missing_deliveries_report, cr.MISSING_DELIVERIES_SQL),
    (cr.reconcile_match_sources, cr.RECONCILE_MATCH_SOURCES_SQL),
    (sp.season_pages_stream, sp.SEASON_PAGES_SQL),
    (cr.published_totals_check, cr.PUBLISHED_TOTALS_CHECK_SQL),
    (pr.player_name_register, pr.PLAYER_NAME_REGISTER_SQL),
    (dr.refresh_dashboard_tables, dr.REFRESH_DASHBOARD_TABLES_SQL),
    (dr.match_file_reports, dr.MATCH_FILE_REPORTS_SQL),
    (dr.match_change_log, dr.MATCH_CHANGE_LOG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_duckdb(spark, sf001, duck001, job, sql):
    names, rows = rows_of_duck(duck001, sql)
    assert_same_rows(job(spark, sf001), names, rows)
