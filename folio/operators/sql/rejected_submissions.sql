-- Replies not accepted, with the reason.
WITH replies AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS ok,
           CASE WHEN NOT json_valid(body) THEN NULL WHEN json_type(body) <> 'OBJECT' THEN NULL
                ELSE json_extract_string(body, '$.id') END AS id_text
    FROM submission_replies
)
SELECT reply_id, path, http_status, id_text AS job_id,
       CASE WHEN NOT ok THEN 'invalid_json' WHEN id_text IS NULL THEN 'no_id' ELSE 'status' END AS reason
FROM replies WHERE NOT (http_status = 200 AND id_text IS NOT NULL)
