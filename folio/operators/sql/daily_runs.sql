-- Every accepted job with the days of its submission and of its end, and the records of its result.
WITH accepted AS (
    SELECT json_extract_string(body, '$.id') AS job_id, arg_min(path, (replied_at, reply_id)) AS path, min(replied_at) AS replied_at
    FROM submission_replies
    WHERE http_status = 200 AND json_valid(body) AND json_extract_string(body, '$.id') IS NOT NULL
    GROUP BY 1
), terminal AS (
    SELECT job_id, polled_at, poll_id, body, lower(json_extract_string(body, '$.state')) AS state
    FROM status_polls
    WHERE http_status <> 404 AND json_valid(body) AND lower(json_extract_string(body, '$.state')) IN ('completed', 'error')
), firsts AS (
    SELECT job_id, arg_min(state, (polled_at, poll_id)) AS state, min(polled_at) AS polled_at, arg_min(body, (polled_at, poll_id)) AS body
    FROM terminal GROUP BY job_id
)
SELECT job_id, path, CAST(replied_at AS DATE) AS submitted_on, state,
       CASE WHEN state IS NOT NULL THEN greatest(CAST(replied_at AS DATE), CAST(polled_at AS DATE)) END AS finished_on,
       CASE WHEN json_type(body, '$.response') = 'OBJECT' THEN coalesce(json_array_length(body, '$.response.result.RESULT'), 0) END::BIGINT AS records
FROM accepted LEFT JOIN firsts USING (job_id)
