-- Replies with status 200 and a non-null id.
WITH replies AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS ok,
           CASE WHEN NOT json_valid(body) THEN NULL WHEN json_type(body) <> 'OBJECT' THEN NULL
                ELSE json_extract_string(body, '$.id') END AS id_text
    FROM submission_replies
)
SELECT reply_id, id_text AS job_id, path FROM replies WHERE http_status = 200 AND id_text IS NOT NULL
