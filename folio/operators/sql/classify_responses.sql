-- State of each distinct status response.
WITH polls AS (
    SELECT DISTINCT poll_id, job_id, http_status, polled_at,
           CASE WHEN http_status = 404 THEN '404error'
                WHEN NOT json_valid(body) THEN 'inprogress'
                WHEN json_type(body) <> 'OBJECT' THEN 'inprogress'
                WHEN lower(json_extract_string(body, '$.state')) = 'error' THEN 'error'
                WHEN lower(json_extract_string(body, '$.state')) = 'completed' THEN 'completed'
                ELSE 'inprogress' END AS state
    FROM status_polls
)
SELECT poll_id, job_id, http_status, polled_at, state FROM polls
