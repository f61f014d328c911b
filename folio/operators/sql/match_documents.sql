-- Each result file with its PDF path and whether the file exists.
WITH matches AS (
    SELECT result_path, body,
           CASE WHEN contains(base, '_') THEN rdir || '/' || regexp_extract(base, '^(.*)_[^_]*$', 1) || '.pdf' END AS pdf_path
    FROM (SELECT result_path, body,
                 regexp_extract(result_path, '^(.*)/[^/]*$', 1) AS rdir,
                 regexp_extract(regexp_extract(result_path, '[^/]*$'), '^(.*)\.json$', 1) AS base
          FROM result_files
          WHERE ends_with(regexp_extract(result_path, '[^/]*$'), '.json'))
)
SELECT result_path, pdf_path, EXISTS (SELECT 1 FROM scan_files f WHERE f.path = m.pdf_path) AS matched FROM matches m
