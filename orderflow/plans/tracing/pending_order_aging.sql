-- uses: sent_orders, processed_ledger, import_outcomes
SELECT po_no, count(*) AS attempts, min(run_at) AS first_sent_at, max(run_at) AS last_sent_at,
    last(batch_id ORDER BY run_at, batch_id) AS last_batch_id, last(status ORDER BY run_at, batch_id) AS last_status,
    (DATE '2025-03-31' - min(run_at)::DATE)::INT AS age_days
FROM sent_orders
JOIN import_outcomes USING (batch_id)
ANTI JOIN processed_ledger USING (po_no)
GROUP BY po_no
