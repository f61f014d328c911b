-- Status and counts of every document.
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
), idx AS (
    SELECT result_path,
           regexp_extract(result_path, '^(.*)/[^/]*$', 1) AS dir,
           CASE WHEN regexp_matches(name, '^(.*)_([^_]+)\.([A-Za-z0-9_]+)\.json$')
                THEN regexp_extract(name, '^(.*)_([^_]+)\.([A-Za-z0-9_]+)\.json$', 1) END AS stem,
           CASE WHEN regexp_matches(name, '^(.*)_([^_]+)\.([A-Za-z0-9_]+)\.json$')
                THEN regexp_extract(name, '^(.*)_([^_]+)\.([A-Za-z0-9_]+)\.json$', 2) END AS job_id,
           CASE WHEN regexp_matches(name, '^(.*)_([^_]+)\.([A-Za-z0-9_]+)\.json$')
                THEN regexp_extract(name, '^(.*)_([^_]+)\.([A-Za-z0-9_]+)\.json$', 3) END AS state,
           modified_at
    FROM (SELECT *, regexp_extract(result_path, '[^/]*$') AS name FROM result_files)
    WHERE ends_with(name, '.json')
), ledger AS (
    SELECT ledger_file, line_no,
           substr(value, 1, instr(value, ' ') - 1) AS job_id,
           regexp_replace(substr(value, instr(value, ' ') + 1), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS path
    FROM ledger_lines
    WHERE NOT regexp_matches(value, '^\s*$') AND instr(value, ' ') > 0
), status AS (
    SELECT d.path, d.dir,
           (SELECT count(*) FROM idx i WHERE i.dir = d.dir AND i.stem = d.stem AND i.state = 'completed') AS completed_results,
           (SELECT count(*) FROM idx i WHERE i.dir = d.dir AND i.stem = d.stem AND i.state = 'error') AS error_results,
           (SELECT count(DISTINCT job_id) FROM ledger l WHERE l.path = d.path) AS ledger_jobs
    FROM docs d
), labelled AS (
    SELECT *, CASE WHEN completed_results > 0 THEN 'completed' WHEN ledger_jobs > 0 THEN 'pending'
                   WHEN error_results > 0 THEN 'failed' ELSE 'new' END AS status
    FROM status
)
SELECT path, status, completed_results, error_results, ledger_jobs FROM labelled
