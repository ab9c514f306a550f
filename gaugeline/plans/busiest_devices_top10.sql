-- The ten devices with the most valid readings and their share of all of them.
WITH c AS (SELECT "deviceId", count(*) AS readings FROM readings WHERE "deviceId" IS NOT NULL AND metric IS NOT NULL AND "timestamp" IS NOT NULL AND "value" IS NOT NULL GROUP BY "deviceId"),
r AS (SELECT *, row_number() OVER (ORDER BY readings DESC, "deviceId") AS "rank",
             readings / sum(readings) OVER () AS share FROM c)
SELECT CAST("rank" AS INTEGER) AS "rank", "deviceId", readings, share FROM r WHERE "rank" <= 10
