-- Each PDF with its bytes and the body of its chosen result.
WITH matches AS (
    SELECT result_path, body,
           CASE WHEN contains(base, '_') THEN rdir || '/' || regexp_extract(base, '^(.*)_[^_]*$', 1) || '.pdf' END AS pdf_path
    FROM (SELECT result_path, body,
                 regexp_extract(result_path, '^(.*)/[^/]*$', 1) AS rdir,
                 regexp_extract(regexp_extract(result_path, '[^/]*$'), '^(.*)\.json$', 1) AS base
          FROM result_files
          WHERE ends_with(regexp_extract(result_path, '[^/]*$'), '.json'))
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
), ranked AS (
    SELECT m.pdf_path, m.result_path, m.body,
           row_number() OVER (PARTITION BY m.pdf_path
                              ORDER BY (i.state = 'completed') DESC NULLS LAST, length(i.job_id) DESC NULLS LAST,
                                       i.job_id DESC NULLS LAST, m.result_path DESC) AS rn
    FROM matches m JOIN idx i USING (result_path) WHERE m.pdf_path IS NOT NULL
)
SELECT f.path, r.result_path, f.content, r.body AS result_json FROM ranked r JOIN scan_files f ON f.path = r.pdf_path WHERE r.rn = 1
