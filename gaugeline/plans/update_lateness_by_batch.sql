-- Per micro-batch: updates, those published after their window end, and the greatest delay.
SELECT batch_id, count(*) AS updates,
       count(*) FILTER (WHERE record_ts > "timestamp") AS late_updates,
       max((epoch_us(record_ts) - epoch_us("timestamp")) / 1e6) AS max_delay_s,
       max(record_ts) AS last_update
FROM tier1_updates GROUP BY batch_id
