-- State of every job as known on 2022-06-30 00:00 UTC.
WITH e AS (
  SELECT *, CASE WHEN state IN ('DONE', 'ERROR', 'CANCELLED') THEN 3 WHEN state = 'RUNNING' THEN 2
                 WHEN state = 'SETUP_DONE' THEN 1 WHEN state = 'PENDING' THEN 0 ELSE -1 END AS rk
  FROM job_status_events WHERE recorded_at <= TIMESTAMPTZ '2022-06-30 00:00:00+00')
SELECT job_id, state, state_start_time, recorded_at AS known_since FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY state_start_time DESC, recorded_at DESC, rk DESC, state DESC) AS r FROM e)
WHERE r = 1
