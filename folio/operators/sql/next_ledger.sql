-- Enqueued jobs without a terminal response, with their last state.
WITH ledger AS (
    SELECT ledger_file, line_no,
           substr(value, 1, instr(value, ' ') - 1) AS job_id,
           regexp_replace(substr(value, instr(value, ' ') + 1), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS path
    FROM ledger_lines
    WHERE NOT regexp_matches(value, '^\s*$') AND instr(value, ' ') > 0
), replies AS (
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
), both_sides AS (
    SELECT job_id, path, 0 AS src, ledger_file, line_no, NULL::BIGINT AS reply_id FROM ledger
    UNION ALL
    SELECT id_text, path, 1, NULL, NULL, reply_id FROM replies WHERE http_status = 200 AND id_text IS NOT NULL
), enq AS (
    SELECT job_id, arg_min(path, (src, ledger_file, line_no, reply_id)) AS path FROM both_sides GROUP BY job_id
), per_job AS (
    SELECT job_id, bool_or(state IN ('completed', 'error')) AS done, arg_max(state, (polled_at, poll_id)) AS last_state
    FROM polls GROUP BY job_id
)
SELECT e.job_id, e.path, p.last_state AS state FROM enq e LEFT JOIN per_job p USING (job_id) WHERE NOT coalesce(p.done, false)
