-- Paths with two or more distinct ledger jobs.
WITH ledger AS (
    SELECT ledger_file, line_no,
           substr(value, 1, instr(value, ' ') - 1) AS job_id,
           regexp_replace(substr(value, instr(value, ' ') + 1), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS path
    FROM ledger_lines
    WHERE NOT regexp_matches(value, '^\s*$') AND instr(value, ' ') > 0
)
SELECT path, count(DISTINCT job_id) AS jobs, list_sort(list(DISTINCT job_id)) AS job_ids
FROM ledger GROUP BY path HAVING count(DISTINCT job_id) >= 2
