-- Status responses with long keys cut to 15 characters and short keys hidden.
SELECT DISTINCT poll_id, job_id, http_status,
       CASE WHEN contains(body, '"apiKey"') AND json_valid(body)
            THEN regexp_replace(
                   regexp_replace(body, '("apiKey"[ \t\r\n]*:[ \t\r\n]*)"((?:[^"\\]|\\.){0,15})"', '\1"hidden"', 'g'),
                   '("apiKey"[ \t\r\n]*:[ \t\r\n]*)"((?:[^"\\]|\\.){15})(?:[^"\\]|\\.)+"', '\1"\2..."', 'g')
            ELSE body END AS body, polled_at
FROM status_polls
