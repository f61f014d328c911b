-- Ledger pairs finished and pending after each daily pass.
WITH ledger AS (
    SELECT ledger_file, line_no,
           substr(value, 1, instr(value, ' ') - 1) AS job_id,
           regexp_replace(substr(value, instr(value, ' ') + 1), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS path
    FROM ledger_lines
    WHERE NOT regexp_matches(value, '^\s*$') AND instr(value, ' ') > 0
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
    SELECT job_id, min(polled_at) FILTER (WHERE state IN ('completed', 'error')) AS fin FROM polls GROUP BY job_id
), pairs AS (
    SELECT DISTINCT l.job_id, l.path, f.fin FROM ledger l LEFT JOIN firsts f USING (job_id)
), days AS (
    SELECT CAST(unnest(generate_series(min(CAST(timezone('UTC', polled_at) AS DATE)),
                                       max(CAST(timezone('UTC', polled_at) AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day
    FROM status_polls
)
SELECT d.day,
       count(p.job_id) FILTER (WHERE p.fin < CAST(d.day + 1 AS TIMESTAMPTZ)) AS finished,
       count(p.job_id) FILTER (WHERE p.fin IS NULL OR p.fin >= CAST(d.day + 1 AS TIMESTAMPTZ)) AS pending
FROM days d CROSS JOIN pairs p GROUP BY d.day
