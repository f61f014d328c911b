-- Replies and paths per status and acceptance.
WITH replies AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS ok,
           CASE WHEN NOT json_valid(body) THEN NULL WHEN json_type(body) <> 'OBJECT' THEN NULL
                ELSE json_extract_string(body, '$.id') END AS id_text
    FROM submission_replies
)
SELECT http_status, (http_status = 200 AND id_text IS NOT NULL) AS accepted, count(*) AS replies, count(DISTINCT path) AS paths
FROM replies GROUP BY 1, 2
