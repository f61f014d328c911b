-- Latest location with a key per file.
SELECT path, data_key, location_id, issued_at FROM (
    SELECT path, fields['key'] AS data_key, location_id, issued_at,
           row_number() OVER (PARTITION BY path ORDER BY issued_at DESC, location_id DESC) AS rn
    FROM upload_locations WHERE fields['key'] IS NOT NULL)
WHERE rn = 1
