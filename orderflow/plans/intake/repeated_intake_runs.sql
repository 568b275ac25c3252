-- uses: accepted_order_lines, log_acknowledgements
SELECT run_date, po_no, count(*) AS line_count, sum(amount) AS amount
FROM accepted_order_lines l
JOIN list_submissions USING (row_id)
JOIN (SELECT DISTINCT last_day(fetched_at) AS run_date FROM list_submissions) ON fetched_at::DATE <= run_date
WHERE NOT EXISTS (SELECT 1 FROM log_acknowledgements a WHERE a.po_no = l.po_no AND logged_at::DATE <= run_date)
GROUP BY ALL
