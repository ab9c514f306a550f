WITH final AS (
  SELECT deviceId, metric, window_start, arg_max(value, count) AS value
  FROM tier1_updates GROUP BY deviceId, metric, window_start),
placed AS (
  SELECT *, (epoch(window_start) - min(epoch(window_start)) OVER (PARTITION BY deviceId, metric)) / 3600 AS x
  FROM final WHERE isfinite(value)),
fitted AS (
  SELECT deviceId, metric, count(*) AS windows, max(window_start) AS last_window_start, max(x) AS last_x,
         avg(x) AS mx, avg(value) AS my, regr_slope(value, x) AS slope, min(value) = max(value) AS level
  FROM placed GROUP BY deviceId, metric)
SELECT deviceId, metric, windows, last_window_start,
       CASE WHEN windows > 1 THEN CASE WHEN level THEN 0 ELSE slope END END AS slope_per_hour,
       CASE WHEN windows > 1 THEN CASE WHEN level THEN my ELSE my + slope * (last_x + 1 - mx) END END AS forecast
FROM fitted
