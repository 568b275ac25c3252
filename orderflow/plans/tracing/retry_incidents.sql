-- uses: sent_orders
WITH RECURSIVE links AS (
    SELECT DISTINCT a.batch_id AS near, b.batch_id AS far
    FROM sent_orders a
    JOIN sent_orders b ON a.po_no = b.po_no AND a.batch_id <> b.batch_id
), reach(batch_id, reached) AS (
    SELECT near, near FROM links
    UNION
    SELECT batch_id, far FROM reach JOIN links ON near = reached
)
SELECT batch_id, incident_id, count(*) OVER incident AS batch_count,
    min(run_at) OVER incident AS started_at, max(run_at) OVER incident AS ended_at
FROM (SELECT batch_id, min(reached) AS incident_id FROM reach GROUP BY batch_id)
JOIN import_batches USING (batch_id)
WINDOW incident AS (PARTITION BY incident_id)
