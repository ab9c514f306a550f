-- Metric names that differ from another only by case or surrounding white space.
WITH m AS (
  SELECT metric, lower(regexp_replace(metric, '^\s+|\s+$', '', 'g')) AS normalized, count(*) AS readings
  FROM readings WHERE metric IS NOT NULL GROUP BY metric
)
SELECT metric, normalized, readings FROM m
WHERE normalized IN (SELECT normalized FROM m GROUP BY normalized HAVING count(*) > 1)
