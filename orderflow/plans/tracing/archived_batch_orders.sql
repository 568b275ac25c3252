SELECT batch_id, po_no, station, '31032025' AS archive_day, count(*) AS line_count
FROM (SELECT *, unnest(po_nos) AS po_no FROM import_batches WHERE run_at::DATE = DATE '2025-03-31')
WHERE po_no <> ''
GROUP BY ALL
