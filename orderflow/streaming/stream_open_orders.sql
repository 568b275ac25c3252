-- uses: sent_orders, log_acknowledgements
SELECT po_no, first_sent_at, first_logged_at, coalesce(attempts, 0) AS attempts,
    CASE
        WHEN first_sent_at IS NULL THEN 'unexpected'
        WHEN first_logged_at IS NULL THEN 'open'
        ELSE 'acknowledged'
    END AS state
FROM (SELECT po_no, min(run_at) AS first_sent_at, count(*) AS attempts FROM sent_orders GROUP BY po_no)
FULL JOIN (SELECT po_no, min(logged_at) AS first_logged_at FROM log_acknowledgements GROUP BY po_no) USING (po_no)
