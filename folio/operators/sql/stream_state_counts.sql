-- Jobs per first terminal state by arrival.
WITH polls AS (
    SELECT DISTINCT poll_id, job_id, http_status, polled_at,
           CASE WHEN http_status = 404 THEN '404error'
                WHEN NOT json_valid(body) THEN 'inprogress'
                WHEN json_type(body) <> 'OBJECT' THEN 'inprogress'
                WHEN lower(json_extract_string(body, '$.state')) = 'error' THEN 'error'
                WHEN lower(json_extract_string(body, '$.state')) = 'completed' THEN 'completed'
                ELSE 'inprogress' END AS state
    FROM status_polls
), firsts AS (
    SELECT job_id, arg_min(state, poll_id) AS state FROM polls WHERE state IN ('completed', 'error') GROUP BY job_id
)
SELECT state, count(*) AS jobs FROM firsts GROUP BY state
