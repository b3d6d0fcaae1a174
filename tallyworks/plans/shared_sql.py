"""SQL fragments shared by the DuckDB reference queries that compute expected results."""


def build_trim_expr(expr: str) -> str:
    """Build a SQL expression that trims leading and trailing Unicode whitespace from `expr`."""
    whitespace_pattern = r"[\t-\r\x{85}\pZ]"
    return f"regexp_replace({expr}, '^{whitespace_pattern}+|{whitespace_pattern}+$', '', 'g')"


REPORTS_CTE = """
reports AS (
    SELECT match_id, tournament_year AS year, kickoff_at, nullif(stage, '') AS stage, nullif(stadium, '') AS stadium,
           nullif(home_team_name, '') AS home_team, nullif(away_team_name, '') AS away_team,
           home_team_goals AS home_goals, away_team_goals AS away_goals,
           nullif(win_conditions, '') AS win_conditions, attendance
    FROM match_results)"""

CLEAN_MATCHES_CTES = f"""{REPORTS_CTE},
clean AS (SELECT DISTINCT * FROM reports WHERE home_team IS NOT NULL AND away_team IS NOT NULL),
played AS (SELECT * FROM clean WHERE year IS NOT NULL)"""

MATCH_SIDES_CTES = f"""{CLEAN_MATCHES_CTES},
sides AS (
    SELECT *, 'home' AS side, home_team AS team, home_goals AS scored, away_goals AS conceded FROM played
    UNION ALL
    SELECT *, 'away', away_team, away_goals, home_goals FROM played)"""

TEAM_AGGREGATES = """
    coalesce(sum(scored), 0)::BIGINT AS goals_for, coalesce(sum(conceded), 0)::BIGINT AS goals_against,
    count(*) AS matches_played, goals_for - goals_against AS goal_diff,
    count(*) FILTER (scored > conceded) AS wins, wins / matches_played AS win_rate"""

SQUAD_SIZES_CTE = f"sizes AS (SELECT {build_trim_expr('team')} AS team, tournament_year AS year, players_listed FROM squads)"
