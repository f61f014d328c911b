-- Result files under the intake root, read recursively, with their text.
SELECT result_path, regexp_extract(result_path, '^(.*)/[^/]*$', 1) AS dir, body
FROM result_files
WHERE (ends_with(regexp_extract(result_path, '[^/]*$'), '.json')
       AND (regexp_extract(result_path, '^(.*)/[^/]*$', 1) = '/data/intake'
            OR starts_with(regexp_extract(result_path, '^(.*)/[^/]*$', 1), '/data/intake/')))
   OR result_path = '/data/intake'
