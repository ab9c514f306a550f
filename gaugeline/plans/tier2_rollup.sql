-- Unweighted 60 s means of the final tier-1 means.
WITH c AS (
  SELECT DISTINCT ON ("deviceId", metric, window_start) "deviceId", metric, window_start, "value"
  FROM tier1_updates ORDER BY "deviceId", metric, window_start, "count" DESC
), o AS (SELECT *, window_start - to_microseconds(epoch_us(window_start) % 60000000) AS os FROM c)
SELECT "deviceId", metric, os AS window_start, os + INTERVAL 60 SECOND AS "timestamp",
       avg("value") AS "value", count(*) AS windows
FROM o GROUP BY "deviceId", metric, os
