SELECT DISTINCT * FROM (SELECT batch_id, station, run_at, unnest(po_nos) AS po_no FROM import_batches) WHERE po_no <> ''
