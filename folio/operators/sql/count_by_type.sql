-- Documents per default type, zeros included.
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
SELECT t.type, count(d.path) AS files
FROM (VALUES ('pdf'), ('png'), ('jpg')) t(type) LEFT JOIN docs d ON d.ext = t.type
GROUP BY t.type
