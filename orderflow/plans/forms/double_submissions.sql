WITH originals AS (
    SELECT * FROM list_submissions
    QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY fetched_at, row_id) = 1
)
SELECT submission_id, lag(submission_id) OVER alike AS previous_submission_id, outlet,
    (epoch_us(submitted_at) - epoch_us(lag(submitted_at) OVER alike)) // 1000000 AS gap_seconds
FROM originals
WHERE submitted_at IS NOT NULL AND outlet IS NOT NULL AND products <> ''
WINDOW alike AS (PARTITION BY outlet, delivery_date, products ORDER BY submitted_at, submission_id)
QUALIFY submitted_at <= lag(submitted_at) OVER alike + INTERVAL 600 SECONDS
