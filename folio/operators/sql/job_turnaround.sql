-- Seconds from accepted reply to first terminal response.
WITH replies AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS ok,
           CASE WHEN NOT json_valid(body) THEN NULL WHEN json_type(body) <> 'OBJECT' THEN NULL
                ELSE json_extract_string(body, '$.id') END AS id_text
    FROM submission_replies
), polls AS (
    SELECT DISTINCT poll_id, job_id, http_status, polled_at,
           CASE WHEN http_status = 404 THEN '404error'
                WHEN NOT json_valid(body) THEN 'inprogress'
                WHEN json_type(body) <> 'OBJECT' THEN 'inprogress'
                WHEN lower(json_extract_string(body, '$.state')) = 'error' THEN 'error'
                WHEN lower(json_extract_string(body, '$.state')) = 'completed' THEN 'completed'
                ELSE 'inprogress' END AS state
    FROM status_polls
), firsts AS (
    SELECT job_id, arg_min(state, (polled_at, poll_id)) AS state, min(polled_at) AS finished_at
    FROM polls WHERE state IN ('completed', 'error') GROUP BY job_id
)
SELECT r.reply_id, r.id_text AS job_id, r.path, f.state, r.replied_at, f.finished_at,
       (epoch_us(f.finished_at) - epoch_us(r.replied_at)) / 1e6 AS seconds
FROM replies r JOIN firsts f ON f.job_id = r.id_text WHERE r.http_status = 200 AND r.id_text IS NOT NULL
