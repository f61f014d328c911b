-- Documents without a completed result in the folder or below whose name starts with the stem.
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
), res AS (
    SELECT regexp_extract(result_path, '^(.*)/[^/]*$', 1) AS rdir, regexp_extract(result_path, '[^/]*$') AS rname
    FROM result_files
)
SELECT path, dir, stem, ext FROM docs d
WHERE NOT EXISTS (
    SELECT 1 FROM res r
    WHERE ends_with(r.rname, '.completed.json')
      AND (r.rdir = d.dir OR starts_with(r.rdir, d.dir || '/'))
      AND starts_with(r.rname, d.stem))
