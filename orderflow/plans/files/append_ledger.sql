-- uses: log_acknowledgements
SELECT po_no, date_trunc('month', min(logged_at))::DATE AS load_month FROM log_acknowledgements GROUP BY po_no
