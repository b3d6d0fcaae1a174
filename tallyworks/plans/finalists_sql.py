"""DuckDB reference SQL for the modelling tables."""

from tallyworks.plans.shared_sql import (
    REPORTS_CTE,
    MATCH_SIDES_CTES,
    SQUAD_SIZES_CTE,
    TEAM_AGGREGATES,
)

_JOINED_AND_IMPUTED_CTES = f"""{SQUAD_SIZES_CTE},
first_fill AS (
    SELECT totals.*, coalesce(nullif(confederation, ''), 'OTHER') AS confederation,
           coalesce(appearances, 0) AS appearances,
           coalesce(players_listed::DOUBLE, median(players_listed::DOUBLE) OVER (PARTITION BY year)) AS size
    FROM totals LEFT JOIN teams USING (team) LEFT JOIN sizes USING (year, team))
SELECT * EXCLUDE (size, is_finalist), coalesce(size, median(size) OVER ()) AS players_listed, is_finalist
FROM first_fill"""

MODELLING_TABLE = f"""
WITH {MATCH_SIDES_CTES},
totals AS (
    SELECT year, team, {TEAM_AGGREGATES}, (count(*) FILTER (lower(stage) = 'final') > 0)::INT AS is_finalist
    FROM sides WHERE year BETWEEN 1998 AND 2022 GROUP BY year, team),
{_JOINED_AND_IMPUTED_CTES}
"""

MODELLING_TABLE_HOME_ONLY = f"""
WITH {REPORTS_CTE},
sides AS (
    SELECT year, stage, true AS at_home, home_team AS team, home_goals AS scored, away_goals AS conceded FROM reports
    UNION ALL
    SELECT year, stage, false, away_team, away_goals, home_goals FROM reports),
totals AS (
    SELECT year, team, coalesce(sum(scored) FILTER (at_home), 0)::BIGINT AS goals_for,
           coalesce(sum(conceded) FILTER (at_home), 0)::BIGINT AS goals_against,
           count(*) FILTER (at_home) AS matches_played, goals_for - goals_against AS goal_diff,
           count(*) FILTER (scored > conceded) AS wins, coalesce(wins / nullif(matches_played, 0), 0) AS win_rate,
           (count(*) FILTER (contains(lower(stage), 'final')) > 0)::INT AS is_finalist
    FROM sides WHERE year BETWEEN 1998 AND 2022 AND team IS NOT NULL GROUP BY year, team),
{_JOINED_AND_IMPUTED_CTES}
"""
