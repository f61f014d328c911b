-- The chosen result and result count of each folder and stem.
WITH idx AS (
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
    SELECT *, count(*) OVER (PARTITION BY dir, stem) AS results,
           row_number() OVER (PARTITION BY dir, stem
                              ORDER BY (state = 'completed') DESC, length(job_id) DESC, job_id DESC, result_path DESC) AS rn
    FROM idx WHERE stem IS NOT NULL
)
SELECT dir, stem, results, result_path, job_id, state FROM ranked WHERE rn = 1
