SELECT *, min(fetched_at) OVER (PARTITION BY submission_id) AS first_fetched_at
FROM list_submissions
QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY fetched_at DESC, row_id DESC) = 1
