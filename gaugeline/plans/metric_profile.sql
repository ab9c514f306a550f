-- Per metric: rows, nulls, NaNs, and the range and mean of the other values.
SELECT metric, count(*) AS "rows",
       count(*) FILTER (WHERE "value" IS NULL) AS null_values,
       count(*) FILTER (WHERE isnan("value")) AS nan_values,
       min("value") FILTER (WHERE NOT isnan("value")) AS min_value,
       max("value") FILTER (WHERE NOT isnan("value")) AS max_value,
       avg("value") FILTER (WHERE NOT isnan("value")) AS avg_value
FROM readings WHERE metric IS NOT NULL GROUP BY metric
