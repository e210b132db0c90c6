-- Output folders shared by several accepted jobs.
SELECT base_path, CAST(count(*) AS BIGINT) AS jobs, min(submitted_at) AS first_submitted, max(submitted_at) AS last_submitted,
       arg_max(job_id, (submitted_at, request_id)) AS last_job_id
FROM job_submissions WHERE http_status = 201
GROUP BY base_path HAVING count(*) > 1
