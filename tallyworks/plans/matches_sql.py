"""DuckDB reference SQL for the queries over match reports."""

from tallyworks.plans.shared_sql import (
    CLEAN_MATCHES_CTES,
    MATCH_SIDES_CTES,
    SQUAD_SIZES_CTE,
    TEAM_AGGREGATES,
    build_trim_expr,
)

_WINNER_FROM_NOTES = (
    "nullif(" + build_trim_expr("split_part(win_conditions, 'after', 1)") + ", '')"
)
_MATCH_COLUMNS = """match_id tournament_year kickoff_at stage stadium home_team_name away_team_name home_team_goals
    away_team_goals win_conditions attendance""".split()

TEAM_YEAR_FEATURES = f"""
WITH {MATCH_SIDES_CTES}, {SQUAD_SIZES_CTE}, totals AS (SELECT year, team, {TEAM_AGGREGATES} FROM sides GROUP BY year, team)
SELECT totals.*, players_listed, nullif(confederation, '') AS confederation, appearances
FROM totals LEFT JOIN sizes USING (year, team) LEFT JOIN teams USING (team)
"""

TEAM_YEAR_FEATURES_TEXT_WINS = f"""
WITH {MATCH_SIDES_CTES}, totals AS (SELECT year, team, {TEAM_AGGREGATES} FROM sides GROUP BY year, team),
named AS (SELECT year, {_WINNER_FROM_NOTES} AS team, count(*) AS times FROM played GROUP BY ALL),
sizes AS (SELECT team, tournament_year AS year, players_listed FROM squads)
SELECT totals.* EXCLUDE (wins, win_rate), coalesce(times, 0) AS wins, coalesce(times, 0) / matches_played AS win_rate,
       players_listed, nullif(confederation, '') AS confederation, appearances
FROM totals LEFT JOIN named USING (year, team) LEFT JOIN sizes USING (year, team) LEFT JOIN teams USING (team)
"""

SIDE_TOTALS = f"WITH {MATCH_SIDES_CTES} SELECT year, team, side, {TEAM_AGGREGATES} FROM sides GROUP BY year, team, side"

MATCH_WINNERS = f"""
WITH {CLEAN_MATCHES_CTES}
SELECT match_id, year, home_team, away_team,
       CASE WHEN home_goals > away_goals THEN home_team WHEN home_goals < away_goals THEN away_team END AS score_winner,
       {_WINNER_FROM_NOTES} AS text_winner,
       CASE WHEN text_winner IS NULL THEN 'no_text'
            WHEN text_winner NOT IN (home_team, away_team) THEN 'not_a_side'
            WHEN score_winner IS NULL THEN 'text_only'
            WHEN score_winner = text_winner THEN 'agree' ELSE 'conflict' END AS verdict
FROM played
"""

FINAL_ROUND_TEAMS = f"""
WITH {MATCH_SIDES_CTES}
SELECT year, team, count(*) AS final_round_matches, max(lower(stage) = 'final')::INT AS is_finalist
FROM sides WHERE contains(lower(stage), 'final') AND (side = 'home' OR home_team <> away_team) GROUP BY year, team
"""

MATCH_QUALITY_BY_YEAR = f"""
WITH {CLEAN_MATCHES_CTES},
raw AS (SELECT year, count(*) AS raw_rows FROM reports GROUP BY year),
different AS (SELECT year, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM reports) GROUP BY year),
kept AS (
    SELECT year, count(*) AS matches, count(*) FILTER (home_goals IS NULL OR away_goals IS NULL) AS unscored,
           count(*) FILTER (home_team = away_team) AS selves, count(DISTINCT match_id) FILTER (sharing > 1) AS ids
    FROM (SELECT *, count(*) OVER (PARTITION BY year, match_id) AS sharing FROM clean) GROUP BY year)
SELECT raw.year, raw_rows, raw_rows - distinct_rows AS repeated_rows,
       distinct_rows - coalesce(matches, 0) AS missing_team, coalesce(matches, 0) AS kept_rows,
       coalesce(unscored, 0) AS missing_score, coalesce(selves, 0) AS self_matches, coalesce(ids, 0) AS conflicting_ids
FROM raw JOIN different ON raw.year IS NOT DISTINCT FROM different.year
LEFT JOIN kept ON raw.year IS NOT DISTINCT FROM kept.year
"""

MATCH_TABLE_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{column_name}' AS column_name, {position} AS column_no, count(*) AS row_count, count({column_name}) AS non_null,
           count(DISTINCT {column_name}) AS distinct_values
    FROM match_results"""
    for position, column_name in enumerate(_MATCH_COLUMNS, start=1)
)

JOIN_COVERAGE = f"""
WITH {MATCH_SIDES_CTES}, {SQUAD_SIZES_CTE},
joined AS (
    SELECT *, teams.team AS registered_as, sizes.team AS listed_as, count(*) OVER (PARTITION BY year, team) AS copies
    FROM (SELECT DISTINCT year, team FROM sides) LEFT JOIN sizes USING (year, team) LEFT JOIN teams USING (team))
SELECT year, count(DISTINCT team) AS team_count, count(DISTINCT registered_as) AS registered,
       count(DISTINCT team) FILTER (confederation <> '') AS with_confederation, count(DISTINCT listed_as) AS with_squad,
       count(DISTINCT team) FILTER (players_listed IS NOT NULL) AS with_players,
       count(DISTINCT team) FILTER (copies > 1) AS repeated_squad, count(*) AS joined_rows
FROM joined GROUP BY year
"""

UNMATCHED_TEAM_NAMES = f"""
WITH {MATCH_SIDES_CTES},
unmatched AS (
    SELECT team, count(*) AS side_count, min(year) AS first_year, max(year) AS last_year,
           lower(regexp_replace(team, '[^A-Za-z0-9]', '', 'g')) AS plain
    FROM sides ANTI JOIN teams USING (team) GROUP BY team),
registered AS (SELECT team AS name, lower(regexp_replace(team, '[^A-Za-z0-9]', '', 'g')) AS form FROM teams)
SELECT team, side_count, first_year, last_year, count(name) AS lookalikes,
       CASE WHEN count(name) = 1 THEN min(name) END AS suggestion
FROM unmatched LEFT JOIN registered ON plain = form AND plain <> '' GROUP BY team, side_count, first_year, last_year
"""

SQUAD_SIZE_FILL = """
WITH first_fill AS (
    SELECT team, tournament_year AS year, players_listed AS given,
           coalesce(given::DOUBLE, CASE WHEN tournament_year IS NOT NULL
                                   THEN median(players_listed::DOUBLE) OVER (PARTITION BY tournament_year) END) AS size
    FROM squads)
SELECT team, year, coalesce(size, median(size) OVER ()) AS players_listed,
       CASE WHEN given IS NOT NULL THEN 'given' WHEN size IS NOT NULL THEN 'year'
            WHEN count(size) OVER () > 0 THEN 'overall' ELSE 'none' END AS filled_from
FROM first_fill
"""

CANDIDATE_FEATURES_FROM_HISTORY = f"""
WITH {MATCH_SIDES_CTES}, {SQUAD_SIZES_CTE}, totals AS (SELECT year, team, {TEAM_AGGREGATES} FROM sides GROUP BY year, team),
careers AS (SELECT team, max(year) AS year, count(DISTINCT year)::INT AS years FROM sides GROUP BY team),
middles AS (SELECT team, year, median(players_listed::DOUBLE) AS players_listed FROM sizes GROUP BY ALL)
SELECT team, year AS latest_year, goal_diff, win_rate, years AS appearances, players_listed,
       coalesce(nullif(confederation, ''), 'OTHER') AS confederation
FROM careers JOIN totals USING (team, year) LEFT JOIN middles USING (team, year) LEFT JOIN teams USING (team)
"""

TEAM_TOTALS_UPSERT = f"""
WITH {MATCH_SIDES_CTES}
SELECT year, team, {TEAM_AGGREGATES},
       CASE count(*) FILTER (kickoff_at < '2022-07-01')
            WHEN 0 THEN 'inserted' WHEN count(*) THEN 'kept' ELSE 'updated' END AS change
FROM sides GROUP BY year, team
"""

STREAM_MATCH_INGEST = f"WITH {CLEAN_MATCHES_CTES} SELECT * FROM clean"

STREAM_TEAM_YEAR_TOTALS = f"""
WITH {MATCH_SIDES_CTES}, totals AS (SELECT year, team, {TEAM_AGGREGATES} FROM sides GROUP BY year, team)
SELECT totals.*, nullif(confederation, '') AS confederation FROM totals LEFT JOIN teams USING (team)
"""

SQUAD_VALUE_COUNTS = """
SELECT *, count(*) AS row_count
FROM (SELECT unnest(['team', 'players_listed', 'tournament_year']) AS column_name, unnest([1, 2, 3]) AS column_no,
             unnest([team, players_listed::VARCHAR, tournament_year::VARCHAR]) AS value
      FROM squads)
GROUP BY ALL
"""
