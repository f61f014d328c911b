-- Ledger plus accepted replies, one row per job id.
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
), both_sides AS (
    SELECT job_id, path, 0 AS src, ledger_file, line_no, NULL::BIGINT AS reply_id FROM ledger
    UNION ALL
    SELECT id_text, path, 1, NULL, NULL, reply_id FROM replies WHERE http_status = 200 AND id_text IS NOT NULL
)
SELECT job_id, arg_min(path, (src, ledger_file, line_no, reply_id)) AS path FROM both_sides GROUP BY job_id
