-- Each report part file with the latest accepted job submitted to its folder at or before the write time.
WITH files AS (
  SELECT regexp_extract(path, '^(.*)/[^/]*/[^/]*$', 1) AS base_path,
         regexp_extract(path, '([^/]*)/[^/]*$', 1) AS report,
         regexp_extract(path, '([^/]*)$', 1) AS file_name, generation, updated_at
  FROM report_files),
parts AS (SELECT * FROM files WHERE report IN ('problem1', 'problem2') AND starts_with(file_name, 'part-')),
jobs AS (SELECT base_path, job_id, submitted_at, request_id FROM job_submissions WHERE http_status = 201 AND job_id IS NOT NULL),
latest AS (SELECT base_path, arg_max(job_id, (submitted_at, request_id)) AS latest_job_id FROM jobs GROUP BY 1),
owned AS (
  SELECT p.base_path, p.report, p.generation, p.updated_at,
    (SELECT arg_max(j.job_id, (j.submitted_at, j.request_id)) FROM jobs j
      WHERE j.base_path = p.base_path AND j.submitted_at <= p.updated_at) AS owner_job_id,
    (SELECT max(j.submitted_at) FROM jobs j WHERE j.base_path = p.base_path AND j.submitted_at <= p.updated_at) AS owner_submitted_at
  FROM parts p)
SELECT o.base_path, o.report, o.generation, o.updated_at, o.owner_job_id, o.owner_submitted_at, l.latest_job_id,
       coalesce(o.owner_job_id <> l.latest_job_id, true) AS stale
FROM owned o LEFT JOIN latest l USING (base_path)
