WITH final AS (
  SELECT deviceId, metric, window_start, arg_max(value, count) AS value
  FROM tier1_updates GROUP BY deviceId, metric, window_start),
past AS (
  SELECT a.deviceId, a.metric, a.window_start, any_value(a.value) AS value, count(b.value) AS history, avg(b.value) AS baseline,
         stddev_pop(b.value) AS spread, max(b.value) > min(b.value) AS varied
  FROM final a LEFT JOIN final b ON a.deviceId = b.deviceId AND a.metric = b.metric AND NOT isnan(b.value)
   AND b.window_start < a.window_start AND b.window_start >= a.window_start - INTERVAL 1 HOUR
  GROUP BY a.deviceId, a.metric, a.window_start)
SELECT deviceId, metric, window_start, value, history, baseline,
       CASE WHEN history > 1 AND varied AND NOT isnan(value) THEN (value - baseline) / spread END AS score
FROM past
