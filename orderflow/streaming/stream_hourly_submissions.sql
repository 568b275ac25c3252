SELECT workbook, date_trunc('hour', coalesce(submitted_at, fetched_at)) AS hour_start, count(*) AS row_count,
    count(*) FILTER (fetched_at > submitted_at + INTERVAL 3600 SECONDS) AS late_count,
    max(fetched_at) AS last_fetched_at
FROM list_submissions
GROUP BY ALL
