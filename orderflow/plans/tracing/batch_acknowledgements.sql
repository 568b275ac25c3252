-- uses: sent_orders, log_acknowledgements, processed_ledger
WITH batches AS (
    SELECT batch_id, station, lead(run_at) OVER (PARTITION BY station ORDER BY run_at, batch_id) AS next_run_at
    FROM import_batches
), orders AS (
    SELECT batch_id, po_no,
        row_number() OVER (PARTITION BY po_no ORDER BY run_at, batch_id) > 1 AS is_resent,
        EXISTS (
            SELECT 1 FROM log_acknowledgements a
            WHERE a.po_no = s.po_no AND a.station = s.station
                AND logged_at >= run_at AND (next_run_at IS NULL OR logged_at < next_run_at)
        ) AS is_acknowledged,
        po_no NOT IN (SELECT po_no FROM processed_ledger) AS is_open
    FROM sent_orders s
    JOIN batches USING (batch_id)
)
SELECT batch_id, station, count(po_no) AS order_count, count(*) FILTER (is_resent) AS resent_count,
    count(*) FILTER (is_acknowledged) AS acknowledged_count, count(*) FILTER (is_open) AS open_count
FROM batches
LEFT JOIN orders USING (batch_id)
GROUP BY ALL
