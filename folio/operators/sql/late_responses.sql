-- Responses made before an earlier-arrived response of the same job.
WITH polls AS (
    SELECT DISTINCT poll_id, job_id, http_status, polled_at,
           CASE WHEN http_status = 404 THEN '404error'
                WHEN NOT json_valid(body) THEN 'inprogress'
                WHEN json_type(body) <> 'OBJECT' THEN 'inprogress'
                WHEN lower(json_extract_string(body, '$.state')) = 'error' THEN 'error'
                WHEN lower(json_extract_string(body, '$.state')) = 'completed' THEN 'completed'
                ELSE 'inprogress' END AS state
    FROM status_polls
), scanned AS (
    SELECT *, max(polled_at) OVER (PARTITION BY job_id ORDER BY poll_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS behind
    FROM polls
), moved AS (
    SELECT job_id,
           arg_min(poll_id, (polled_at, poll_id)) FILTER (WHERE state IN ('completed', 'error'))
             <> min(poll_id) FILTER (WHERE state IN ('completed', 'error')) AS first_terminal_moved
    FROM polls GROUP BY job_id
)
SELECT s.poll_id, s.job_id, s.polled_at, s.behind, coalesce(m.first_terminal_moved, false) AS first_terminal_moved
FROM scanned s LEFT JOIN moved m USING (job_id) WHERE s.behind > s.polled_at
