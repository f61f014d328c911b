-- Documents whose path has no ledger job.
WITH files AS (
    SELECT path, length, content,
           regexp_extract(path, '^(.*)/[^/]*$', 1) AS dir,
           regexp_extract(path, '[^/]*$') AS name
    FROM scan_files
), docs AS (
    SELECT path, dir, name,
           regexp_extract(name, '^(.*)\.[^.]*$', 1) AS stem,
           regexp_extract(name, '[^.]*$') AS ext,
           length AS size_bytes, content
    FROM files
    WHERE length > 0
      AND NOT regexp_matches(path, '(^|/)[_.]')
      AND contains(name, '.')
      AND regexp_extract(name, '[^.]*$') IN ('pdf', 'png', 'jpg')
), ledger AS (
    SELECT ledger_file, line_no,
           substr(value, 1, instr(value, ' ') - 1) AS job_id,
           regexp_replace(substr(value, instr(value, ' ') + 1), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS path
    FROM ledger_lines
    WHERE NOT regexp_matches(value, '^\s*$') AND instr(value, ' ') > 0
)
SELECT path, dir, stem, ext FROM docs d WHERE NOT EXISTS (SELECT 1 FROM ledger l WHERE l.path = d.path)
