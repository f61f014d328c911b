-- Result names split into folder, stem, job id and state.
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
)
SELECT result_path, dir, stem, job_id, state FROM idx
