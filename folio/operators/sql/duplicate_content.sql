-- Digests shared by two or more documents.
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
)
SELECT md5(content) AS md5, count(*) AS copies, min(size_bytes) AS size_bytes, list_sort(list(path)) AS paths
FROM docs GROUP BY 1 HAVING count(*) >= 2
