-- uses: file_texts
SELECT batch_id, b.station, run_at::DATE AS run_date,
    CASE
        WHEN NOT file_present THEN 'imported'
        WHEN row_count = 0 THEN 'no_data'
        WHEN file_path IS NOT NULL THEN 'failed'
        ELSE 'pending'
    END AS status,
    CASE WHEN status = 'failed' THEN text END AS error_text,
    CASE WHEN status = 'imported' THEN strftime(run_at, '%d%m0%Y_%H_%M') END AS log_stamp
FROM import_batches b
LEFT JOIN file_texts f
    ON f.station = b.station AND folder = 'errors' AND file_name = strftime(run_at, 'ErrorLogCS%d%m%Y.txt')
QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY file_path) = 1
