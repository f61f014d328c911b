-- Distinct polls and jobs per UTC day and status.
SELECT CAST(timezone('UTC', polled_at) AS DATE) AS day, http_status,
       count(DISTINCT poll_id) AS polls, count(DISTINCT job_id) AS jobs
FROM status_polls GROUP BY 1, 2
