-- Ledger lines split at the first space, path trimmed.
WITH ledger AS (
    SELECT ledger_file, line_no,
           substr(value, 1, instr(value, ' ') - 1) AS job_id,
           regexp_replace(substr(value, instr(value, ' ') + 1), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS path
    FROM ledger_lines
    WHERE NOT regexp_matches(value, '^\s*$') AND instr(value, ' ') > 0
)
SELECT ledger_file, line_no, job_id, path FROM ledger
