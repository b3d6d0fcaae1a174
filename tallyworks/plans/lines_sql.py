"""DuckDB reference SQL for the linear regression queries. Errors and gradients are computed directly from the points."""

_LINE_FIT_CTES = """
usable AS (SELECT * FROM line_points WHERE isfinite(x) AND isfinite(y)),
centred AS (
    SELECT series_id, x, y, x - avg(x) OVER series AS dx, y - avg(y) OVER series AS dy
    FROM usable WINDOW series AS (PARTITION BY series_id)),
lines AS (
    SELECT series_id, sum(dx * dy) / sum(dx * dx) AS slope, avg(x) AS mean_x, avg(y) AS mean_y
    FROM centred GROUP BY series_id HAVING count(DISTINCT x) > 1)"""

FIT_LINE = f"""
WITH {_LINE_FIT_CTES},
errors AS (
    SELECT series_id, count(*) AS size, avg((dy - slope * dx) ** 2) AS error
    FROM centred LEFT JOIN lines USING (series_id) GROUP BY series_id)
SELECT series_id, coalesce(size, 0) AS points, slope, mean_y - slope * mean_x AS intercept,
       if(error < 1e-9, 0, error) AS mse
FROM (SELECT DISTINCT series_id FROM line_points) LEFT JOIN lines USING (series_id) LEFT JOIN errors USING (series_id)
"""

PREDICT_LINE = f"""
WITH {_LINE_FIT_CTES}
SELECT point_id, series_id, coalesce(isfinite(x) AND isfinite(y), false) AS usable,
       CASE WHEN isfinite(x) THEN mean_y + slope * (x - mean_x) END AS fitted
FROM line_points LEFT JOIN lines USING (series_id)
"""

LINE_GRADIENT_DESCENT = """
WITH RECURSIVE usable AS (SELECT * FROM line_points WHERE isfinite(x) AND isfinite(y)),
descent AS (
    SELECT series_id, 0 AS epoch, 0::DOUBLE AS slope, 0::DOUBLE AS intercept
    FROM usable GROUP BY series_id HAVING avg(x * x) < 99
    UNION ALL
    SELECT series_id, epoch + 1, slope - 0.01 * avg(2 * (slope * x + intercept - y) * x),
           intercept - 0.01 * avg(2 * (slope * x + intercept - y))
    FROM descent JOIN usable USING (series_id) WHERE epoch < 100 GROUP BY series_id, epoch, slope, intercept),
errors AS (
    SELECT series_id, epoch, slope, intercept, avg((slope * x + intercept - y) ** 2) AS error
    FROM descent JOIN usable USING (series_id) WHERE epoch IN (1, 10, 100) GROUP BY ALL)
SELECT * EXCLUDE (error), if(error < 1e-9, 0, error) AS mse FROM errors
"""
