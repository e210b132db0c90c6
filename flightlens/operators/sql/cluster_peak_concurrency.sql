-- Jobs in progress at each start and midnight of a day; the largest number and its earliest moment.
WITH e AS (SELECT DISTINCT job_id, state, state_start_time, recorded_at FROM job_status_events),
ends AS (
  SELECT job_id, coalesce(max(state_start_time) FILTER (state IN ('DONE', 'ERROR', 'CANCELLED')), max(recorded_at)) AS ended
  FROM e GROUP BY 1),
spans AS (
  SELECT s.cluster_name AS cluster, s.submitted_at AS started, ended
  FROM job_submissions s JOIN ends USING (job_id)
  WHERE s.http_status = 201 AND s.submitted_at < ended),
moments AS (
  SELECT DISTINCT cluster, started AS moment FROM spans
  UNION
  SELECT cluster, unnest(generate_series(date_trunc('day', started) + INTERVAL 1 DAY, ended, INTERVAL 1 DAY)) FROM spans),
counts AS (
  SELECT m.cluster, m.moment, count(*) AS jobs
  FROM moments m JOIN spans s ON s.cluster IS NOT DISTINCT FROM m.cluster AND s.started <= m.moment AND m.moment < s.ended
  GROUP BY 1, 2)
SELECT cluster, CAST(moment AS DATE) AS day, CAST(max(jobs) AS BIGINT) AS peak_jobs, arg_min(moment, (-jobs, moment)) AS peak_at
FROM counts GROUP BY 1, 2
