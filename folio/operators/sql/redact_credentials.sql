-- Status responses with every API key hidden.
SELECT DISTINCT poll_id, job_id, http_status,
       CASE WHEN contains(body, '"apiKey"') AND json_valid(body)
                THEN regexp_replace(body, '("apiKey"[ \t\r\n]*:[ \t\r\n]*)"(?:[^"\\]|\\.)*"', '\1"hidden"', 'g')
                ELSE body END AS body, polled_at
FROM status_polls
