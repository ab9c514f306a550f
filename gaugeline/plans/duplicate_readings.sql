-- Per device: rows against distinct rows, for devices with repeated rows.
WITH d AS (
  SELECT "deviceId", metric, "timestamp", "value", record_ts, "partition", "offset", pos, count(*) AS n
  FROM readings GROUP BY ALL
)
SELECT "deviceId", sum(n) AS "rows", count(*) AS distinct_rows
FROM d GROUP BY "deviceId" HAVING sum(n) > count(*)
