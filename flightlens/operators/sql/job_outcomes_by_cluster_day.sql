-- Requests and outcomes per effective cluster and UTC day.
WITH e AS (SELECT DISTINCT job_id, state, state_start_time, recorded_at FROM job_status_events),
f AS (
  SELECT job_id, state AS final_state FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY state_start_time DESC, recorded_at DESC, state DESC) AS r
    FROM e WHERE state IN ('DONE', 'ERROR', 'CANCELLED'))
  WHERE r = 1),
s AS (
  SELECT coalesce(cluster_name, 'cluster-dataproc') AS cluster, CAST(timezone('UTC', submitted_at) AS DATE) AS day,
         http_status, http_status = 201 AND s.job_id IS NOT NULL AS accepted, f.final_state
  FROM job_submissions s LEFT JOIN f ON f.job_id = s.job_id)
SELECT cluster, day, CAST(count(*) AS BIGINT) AS requests,
  CAST(count(*) FILTER (WHERE http_status = 400) AS BIGINT) AS rejected,
  CAST(count(*) FILTER (WHERE http_status = 500) AS BIGINT) AS failed_submit,
  CAST(count(*) FILTER (WHERE accepted AND final_state = 'DONE') AS BIGINT) AS done,
  CAST(count(*) FILTER (WHERE accepted AND final_state = 'ERROR') AS BIGINT) AS error,
  CAST(count(*) FILTER (WHERE accepted AND final_state = 'CANCELLED') AS BIGINT) AS cancelled,
  CAST(count(*) FILTER (WHERE accepted AND final_state IS NULL) AS BIGINT) AS unfinished
FROM s GROUP BY 1, 2
