-- uses: import_outcomes
WITH numbered AS (
    SELECT batch_id, b.station, run_at, status, lead(run_at) OVER in_order AS next_run_at,
        row_number() OVER in_order
            - row_number() OVER (PARTITION BY b.station, status = 'imported' ORDER BY run_at, batch_id) AS streak
    FROM import_batches b
    JOIN import_outcomes USING (batch_id)
    WHERE status <> 'no_data'
    WINDOW in_order AS (PARTITION BY b.station ORDER BY run_at, batch_id)
)
SELECT first(batch_id ORDER BY run_at, batch_id) AS first_batch_id, station, min(run_at) AS started_at,
    count(*) AS batch_count, count(*) FILTER (status = 'failed') AS failed_count,
    last(next_run_at ORDER BY run_at, batch_id) AS recovered_at,
    (epoch_us(recovered_at) - epoch_us(started_at)) // 1000000 AS outage_seconds
FROM numbered
WHERE status <> 'imported'
GROUP BY station, streak
