"""DuckDB reference SQL for the ranking and knockout queries. Brackets are simulated round by round."""

from tallyworks.plans.shared_sql import CLEAN_MATCHES_CTES

_SEEDS_CTE = """
seeds AS (
    SELECT bracket_id, row_number() OVER (bracket ORDER BY panel_prob DESC, candidate_id)::INT AS seed, candidate_id,
           team, panel_prob AS score, row_number() OVER (bracket ORDER BY candidate_id)::INT AS drawn,
           count(*) OVER bracket AS entrants
    FROM candidates WHERE panel_prob BETWEEN 0 AND 1 WINDOW bracket AS (PARTITION BY bracket_id))"""

_IN_STANDARD_FIELD = "seed <= 16 AND (entrants >= 16 OR entrants IN (1, 2, 4, 8))"

_TEAM_SCORES_CTE = """
scores AS (
    SELECT team, first(panel_prob ORDER BY candidate_id) AS score
    FROM candidates WHERE panel_prob BETWEEN 0 AND 1 GROUP BY team)"""


def _build_knockout_sql(slot_col: str, entrant_filter: str) -> str:
    """Build the knockout CTEs: `standing` (entrants remaining before each round) and `games` (each round's matches)."""
    return f"""
WITH RECURSIVE {_SEEDS_CTE},
standing AS (
    SELECT bracket_id, 1 AS round_no, {slot_col} AS slot, (count(*) OVER (PARTITION BY bracket_id))::INT AS remaining,
           struct_pack(seed, candidate_id, team, score) AS who
    FROM seeds WHERE {entrant_filter}
    UNION ALL
    SELECT bracket_id, round_no + 1, (slot + 1) // 2, (remaining + 1) // 2, last(who ORDER BY who.score, slot)
    FROM standing WHERE remaining > 1 GROUP BY ALL),
games AS (
    SELECT a.bracket_id, a.round_no, b.slot // 2 AS match_no, a.remaining, a.who AS one, b.who AS two,
           if(a.who.score > b.who.score, a.who, b.who) AS best
    FROM standing a JOIN standing b
    ON a.bracket_id = b.bracket_id AND a.round_no = b.round_no AND b.slot = a.slot + 1 AND a.slot % 2 = 1)"""


RANK_CANDIDATES = """
SELECT *, row_number() OVER (ORDER BY score DESC NULLS LAST, candidate_id) AS place
FROM (SELECT candidate_id, bracket_id, team, if(market_prob BETWEEN 0 AND 1, market_prob, NULL) AS score
      FROM candidates)
"""

TOP_CANDIDATES = f"WITH {_SEEDS_CTE} SELECT bracket_id, seed, candidate_id, team, score FROM seeds WHERE seed <= 10"

KNOCKOUT_ROUNDS = f"""{_build_knockout_sql("seed", _IN_STANDARD_FIELD)}
SELECT bracket_id, round_no, match_no,
       CASE remaining WHEN 16 THEN 'Round of 16' WHEN 8 THEN 'Quarterfinals' WHEN 4 THEN 'Semifinals'
            ELSE 'Final' END AS round_name,
       one.team || ' vs ' || two.team AS match_label, best.team AS winner,
       round_even(one.score, 3) AS prob_team1, round_even(two.score, 3) AS prob_team2
FROM games
"""

KNOCKOUT_FULL_FIELD = f"""{_build_knockout_sql("seed", "seed <= 2 ** floor(log2(entrants))")}
SELECT bracket_id, round_no, match_no, remaining AS entrants_left, one.seed AS seed1, two.seed AS seed2,
       best.seed AS winner_seed, best.candidate_id AS winner_id, best.team AS winner
FROM games
"""

KNOCKOUT_GIVEN_DRAW = f"""{_build_knockout_sql("drawn", "true")}
SELECT bracket_id, round_no, match_no, one.candidate_id AS first_id, two.candidate_id AS second_id,
       best.candidate_id AS winner_id, best.team AS winner
FROM games
"""

CHAMPION_FLAG = f"""{_build_knockout_sql("seed", _IN_STANDARD_FIELD)}
SELECT candidate_id, bracket_id, team, if(panel_prob BETWEEN 0 AND 1, panel_prob, NULL) AS probability_finalist,
       coalesce(team = who.team, false)::INT AS predicted_champion
FROM candidates LEFT JOIN (SELECT bracket_id, who FROM standing WHERE remaining = 1) USING (bracket_id)
"""

HEAD_TO_HEAD = f"""
WITH {CLEAN_MATCHES_CTES}, {_TEAM_SCORES_CTE}
SELECT DISTINCT home_team AS team_a, away_team AS team_b, a.score AS score_a, b.score AS score_b,
       if(a.score > b.score, home_team, away_team) AS winner
FROM clean JOIN scores a ON a.team = home_team JOIN scores b ON b.team = away_team
"""

HEAD_TO_HEAD_BACKTEST = f"""
WITH {CLEAN_MATCHES_CTES}, {_TEAM_SCORES_CTE},
margins AS (
    SELECT year, a.score + b.score IS NOT NULL AS has_pick,
           if(a.score > b.score, 1, -1) * (home_goals::BIGINT - away_goals) AS margin
    FROM played LEFT JOIN scores a ON a.team = home_team LEFT JOIN scores b ON b.team = away_team)
SELECT year, count(*) AS match_count, count(*) FILTER (has_pick) AS picked,
       count(*) FILTER (has_pick AND margin <> 0) AS decided, count(*) FILTER (has_pick AND margin > 0) AS correct,
       correct / nullif(decided, 0) AS hit_rate
FROM margins GROUP BY year
"""

STREAM_BRACKET_SEEDS = f"""
WITH {_SEEDS_CTE}, best AS (SELECT * EXCLUDE (drawn, entrants), (seed + 1) // 2 AS match_no FROM seeds WHERE seed <= 16)
SELECT a.*, b.team AS opponent
FROM best a LEFT JOIN best b ON a.bracket_id = b.bracket_id AND a.match_no = b.match_no AND a.seed <> b.seed
"""
