-- Micro-batches holding more rows than distinct rows.
WITH d AS (SELECT *, count(*) AS n FROM tier1_updates GROUP BY ALL)
SELECT batch_id, sum(n) AS "rows", count(*) AS distinct_rows
FROM d GROUP BY batch_id HAVING sum(n) > count(*)
