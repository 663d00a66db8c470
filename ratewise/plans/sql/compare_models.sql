{latest},
a AS (SELECT run_id, value FROM scored WHERE experiment = 'beauty/als' ORDER BY value, run_id LIMIT 1),
n AS (SELECT run_id, value FROM scored WHERE experiment = 'beauty/neural' ORDER BY value, run_id LIMIT 1),
g AS (SELECT (SELECT value FROM a) AS ar, (SELECT value FROM n) AS nr)
SELECT 'als' AS model, a.run_id, a.value AS rmse, (g.nr IS NULL OR NOT (g.nr < g.ar)) AS is_winner,
       CASE WHEN g.ar = 0 THEN NULL ELSE 100.0 * (g.ar - g.nr) / g.ar END AS gain_pct FROM a, g
UNION ALL
SELECT 'neural', n.run_id, n.value, (g.ar IS NULL OR g.nr < g.ar),
       CASE WHEN g.ar = 0 THEN NULL ELSE 100.0 * (g.ar - g.nr) / g.ar END FROM n, g
