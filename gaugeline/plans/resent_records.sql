-- Payload texts logged at least twice, identified by their first record.
SELECT min({'p': "partition", 'o': "offset"}).p AS "partition", min({'p': "partition", 'o': "offset"}).o AS "offset",
       count(*) AS copies, min(record_ts) AS first_record_ts, max(record_ts) AS last_record_ts
FROM metric_records WHERE payload IS NOT NULL GROUP BY payload HAVING count(*) >= 2
