-- Events of each document in order of time.
WITH docs AS (
    SELECT path, modification_time, regexp_extract(path, '^(.*)/[^/]*$', 1) AS dir,
           regexp_extract(regexp_extract(path, '[^/]*$'), '^(.*)\.[^.]*$', 1) AS stem
    FROM scan_files
    WHERE length > 0 AND NOT regexp_matches(path, '(^|/)[_.]') AND regexp_matches(path, '\.(pdf|png|jpg)$')
), ledger AS (
    SELECT ledger_file, line_no, substr(value, 1, instr(value, ' ') - 1) AS job_id,
           regexp_replace(substr(value, instr(value, ' ') + 1), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS path
    FROM ledger_lines
    WHERE NOT regexp_matches(value, '^\s*$') AND instr(value, ' ') > 0
), replies AS (
    SELECT reply_id, path, replied_at,
           CASE WHEN http_status <> 200 OR NOT json_valid(body) THEN NULL WHEN json_type(body) <> 'OBJECT' THEN NULL
                ELSE json_extract_string(body, '$.id') END AS job_id
    FROM submission_replies
), queue AS (
    SELECT job_id, arg_min(path, (src, ledger_file, line_no, reply_id)) AS path
    FROM (SELECT job_id, path, 0 AS src, ledger_file, line_no, NULL::BIGINT AS reply_id FROM ledger
          UNION ALL SELECT job_id, path, 1, NULL, NULL, reply_id FROM replies WHERE job_id IS NOT NULL)
    GROUP BY job_id
), polls AS (
    SELECT DISTINCT poll_id, job_id, polled_at,
           CASE WHEN http_status = 404 THEN '404error'
                WHEN NOT json_valid(body) THEN 'inprogress'
                WHEN json_type(body) <> 'OBJECT' THEN 'inprogress'
                WHEN lower(json_extract_string(body, '$.state')) = 'error' THEN 'error'
                WHEN lower(json_extract_string(body, '$.state')) = 'completed' THEN 'completed'
                ELSE 'inprogress' END AS state
    FROM status_polls
), changes AS (
    SELECT * FROM polls
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY job_id ORDER BY polled_at, poll_id)
), results AS (
    SELECT result_path, modified_at, regexp_extract(result_path, '^(.*)/[^/]*$', 1) AS dir,
           regexp_extract(regexp_extract(result_path, '[^/]*$'), '^(.*)_([^_]+)\.([A-Za-z0-9_]+)\.json$', ['stem', 'job_id', 'state']) AS part
    FROM result_files
    WHERE regexp_matches(regexp_extract(result_path, '[^/]*$'), '^(.*)_([^_]+)\.([A-Za-z0-9_]+)\.json$')
), events AS (
    SELECT path, modification_time AS "at", 'found' AS event, NULL AS detail, NULL AS job_id, 0 AS kind, 0 AS number, '' AS name FROM docs
    UNION ALL SELECT path, issued_at, 'location', CASE WHEN url IS NULL THEN 'failed' END, NULL, 1, location_id, '' FROM upload_locations
    UNION ALL SELECT path, replied_at, 'reply', CASE WHEN job_id IS NULL THEN 'rejected' ELSE 'accepted' END, job_id, 2, reply_id, '' FROM replies
    UNION ALL SELECT q.path, c.polled_at, 'state', c.state, c.job_id, 3, c.poll_id, '' FROM changes c JOIN queue q USING (job_id)
    UNION ALL SELECT d.path, r.modified_at, 'result', r.part.state, r.part.job_id, 4, 0, r.result_path FROM results r JOIN docs d ON d.dir = r.dir AND d.stem = r.part.stem
)
SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY "at", kind, number, name) - 1 AS INTEGER) AS position, "at", event, detail, job_id
FROM events SEMI JOIN docs USING (path)
