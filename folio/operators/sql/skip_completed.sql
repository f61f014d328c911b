-- Documents without a completed result of the same folder and stem.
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
)
SELECT path, dir, stem, ext FROM docs d
WHERE NOT EXISTS (SELECT 1 FROM idx i WHERE i.state = 'completed' AND i.dir = d.dir AND i.stem = d.stem)
