"""DuckDB reference SQL for feature preprocessing and class weighting."""

_FEATURES = ("goal_diff", "win_rate", "appearances", "players_listed")
_FINITE_FEATURE_EXPRS = ", ".join(
    f"CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END" for name in _FEATURES
)

_NUMERIC_FEATURES_CTE = f"""
numbers AS (
    SELECT candidate_id, made_finals IN (0, 1) AS trains, unnest([1, 2, 3, 4]) AS position,
           unnest({list(_FEATURES)}) AS feature, unnest([{_FINITE_FEATURE_EXPRS}]) AS number
    FROM candidates)"""

_IMPUTED_CTE = """
filled AS (
    SELECT numbers.* REPLACE (if(middle IS NULL, NULL, coalesce(number, middle)) AS number)
    FROM numbers JOIN (SELECT feature, median(number) FILTER (trains) AS middle FROM numbers GROUP BY ALL)
    USING (feature))"""

_CATEGORY_CTES = """
categorized AS (SELECT *, coalesce(confederation, 'UNKNOWN') AS category FROM candidates),
known AS (
    SELECT category, row_number() OVER (ORDER BY category)::INT AS slot
    FROM (SELECT DISTINCT category FROM categorized WHERE made_finals IN (0, 1)))"""


def _build_scaled_cte(source_cte: str) -> str:
    return f"""
scaled AS (
    SELECT {source_cte}.* REPLACE (if(low = high, number - low, (number - centre) / spread) AS number)
    FROM {source_cte} LEFT JOIN (
        SELECT feature, min(number) AS low, max(number) AS high, avg(number) AS centre, stddev_pop(number) AS spread
        FROM {source_cte} WHERE trains GROUP BY feature) USING (feature))"""


def _pivot_by_candidate(source_cte: str) -> str:
    pivot_exprs = ", ".join(
        f"max(number) FILTER (feature = '{name}') AS {name}" for name in _FEATURES
    )
    return f"SELECT candidate_id, {pivot_exprs} FROM {source_cte} GROUP BY candidate_id"


IMPUTE_MEDIAN = (
    f"WITH {_NUMERIC_FEATURES_CTE}, {_IMPUTED_CTE} {_pivot_by_candidate('filled')}"
)

STANDARDIZE = f"WITH {_NUMERIC_FEATURES_CTE}, {_build_scaled_cte('numbers')} {_pivot_by_candidate('scaled')}"

ONE_HOT = f"""
WITH {_CATEGORY_CTES}, width AS (SELECT count(*) AS size FROM known)
SELECT candidate_id, category, slot,
       coalesce(repeat('0', slot - 1) || '1' || repeat('0', (FROM width) - slot),
                repeat('0', (FROM width))) AS indicators
FROM categorized LEFT JOIN known USING (category)
"""

ASSEMBLE_FEATURES = f"""
WITH {_NUMERIC_FEATURES_CTE}, {_IMPUTED_CTE}, {_build_scaled_cte("filled")}, {_CATEGORY_CTES}, kept AS (FROM scaled WHERE number IS NOT NULL)
SELECT candidate_id, dense_rank() OVER (ORDER BY position)::INT AS slot, feature, number AS feature_value FROM kept
UNION ALL
SELECT candidate_id, (input.slot + (SELECT count(DISTINCT feature) FROM kept))::INT, 'confederation_' || input.category,
       (input.category = category)::DOUBLE
FROM (SELECT candidate_id, category, unnest((SELECT list(known) FROM known)) AS input FROM categorized)
"""

BALANCED_WEIGHTS = """
SELECT candidate_id, made_finals,
       count(*) OVER () / (count(DISTINCT made_finals) OVER () * count(*) OVER (PARTITION BY made_finals)) AS weight
FROM candidates WHERE made_finals IN (0, 1)
"""

# The balanced 10% sample selects rows at random, but its per-class totals are deterministic.
BALANCED_SAMPLE_TOTALS = """
WITH classes AS (
    SELECT made_finals, count(*) AS size, sum(count(*)) OVER () AS labelled, count(*) OVER () AS n_classes,
           row_number() OVER (ORDER BY count(*), made_finals) = 1 AS is_rarer
    FROM candidates WHERE made_finals IN (0, 1) GROUP BY made_finals),
places AS (
    SELECT *, greatest(2, labelled // 10) AS wanted, least(min(size) OVER (), wanted // n_classes) AS of_rarer
    FROM classes)
SELECT made_finals, if(is_rarer, of_rarer, least(size, wanted - of_rarer))::BIGINT AS sampled,
       size::DOUBLE AS stands_for, labelled / n_classes AS weight
FROM places
"""

CANDIDATE_VALUE_PROBLEMS = """
WITH cells AS (
    SELECT candidate_id,
           unnest(['win_rate', 'appearances', 'players_listed', 'panel_prob', 'market_prob']) AS column_name,
           unnest([win_rate, appearances, players_listed, panel_prob, market_prob]::DOUBLE[]) AS value,
           unnest([1, NULL, NULL, 1, 1]) AS highest, unnest([false, false, false, true, true]) AS required
    FROM candidates)
SELECT candidate_id, column_name, if(value IS NULL, 'missing', 'out_of_range') AS status, value
FROM cells WHERE if(value IS NULL, required, NOT isfinite(value) OR value < 0 OR value > highest)
"""
