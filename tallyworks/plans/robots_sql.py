"""DuckDB reference SQL for the robot queries. Each reading is joined to every target for the same device."""

_PROXIMITY_CTES = """
readings AS (SELECT DISTINCT * FROM robot_positions),
pairs AS (
    SELECT r.device_id, seq, cleaning, target_id, kind,
           sqrt((r.x - t.x) * (r.x - t.x) + (r.y - t.y) * (r.y - t.y)) AS distance
    FROM readings r JOIN floor_targets t ON r.device_id = t.device_id WHERE isfinite(r.x) AND isfinite(r.y)),
hits AS (SELECT * FROM pairs WHERE cleaning AND kind = 'dust' AND distance < 40)"""

RADIUS_JOIN = (
    f"WITH {_PROXIMITY_CTES} SELECT device_id, seq, target_id, distance FROM hits"
)

FIRST_HITS = f"""
WITH {_PROXIMITY_CTES}
SELECT *, count(*) OVER (PARTITION BY device_id ORDER BY first_seq) AS dust_collected
FROM (SELECT target_id, device_id, min(seq) AS first_seq FROM hits GROUP BY ALL)
"""

DOCK_REACH = f"""
WITH {_PROXIMITY_CTES},
docked AS (SELECT device_id, seq, min(distance) AS gap FROM pairs WHERE kind = 'dock' AND distance < 60 GROUP BY ALL)
SELECT device_id, count(*) AS readings, count(gap) AS readings_in_reach, min(seq) FILTER (gap IS NOT NULL) AS first_seq,
       min(gap) AS closest
FROM readings LEFT JOIN docked USING (device_id, seq) GROUP BY device_id
"""

STREAM_DUST_COLLECTED = f"""
SELECT device_id, count(*) AS dust_collected, max(first_seq) AS last_collected_seq
FROM ({FIRST_HITS}) GROUP BY device_id
"""

# Battery level is tracked in units of 0.05 and recomputed for each session by folding over the readings
# from the start of the device's log.
CLEANING_RUN_REPORT = f"""
WITH {_PROXIMITY_CTES},
judged AS (
    SELECT device_id, seq, lag(x) OVER log AS x0, lag(y) OVER log AS y0,
           coalesce(isfinite(x) AND isfinite(y) AND isfinite(x0) AND isfinite(y0) AND (x != x0 OR y != y0), false)
               AS moved,
           CASE WHEN cleaning THEN 'Cleaning' WHEN near_dock AND NOT moved THEN 'Docked' ELSE 'Stopped' END AS status,
           CASE WHEN status = 'Docked' THEN 2 WHEN cleaning OR moved THEN -1 ELSE 0 END AS change
    FROM readings LEFT JOIN (
        SELECT DISTINCT device_id, seq, true AS near_dock FROM pairs WHERE kind = 'dock' AND distance < 60)
    USING (device_id, seq) WINDOW log AS (PARTITION BY device_id ORDER BY seq)),
numbered AS (
    SELECT *, count(*) FILTER (status IS DISTINCT FROM previous) OVER (PARTITION BY device_id ORDER BY seq) AS spell_no
    FROM (SELECT *, lag(status) OVER (PARTITION BY device_id ORDER BY seq) AS previous FROM judged)),
dust AS (SELECT device_id, first_seq AS seq, count(*) AS spots FROM ({FIRST_HITS}) GROUP BY ALL),
logs AS (SELECT device_id, list(change ORDER BY seq) AS changes FROM judged GROUP BY device_id),
spells AS (
    SELECT device_id, spell_no, status, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS readings,
           sum(count(*)) OVER (PARTITION BY device_id ORDER BY spell_no)::BIGINT AS so_far,
           coalesce(sum(spots), 0)::BIGINT AS dust_collected
    FROM numbered LEFT JOIN dust USING (device_id, seq) GROUP BY device_id, spell_no, status)
SELECT device_id, spell_no, status, first_seq, last_seq, readings,
       list_reduce(changes[:so_far], lambda level, step: least(greatest(level + step, 0), 2000), 2000) / 20 AS battery,
       dust_collected
FROM spells JOIN logs USING (device_id)
"""
