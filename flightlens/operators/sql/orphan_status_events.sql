-- Observations of job ids no submission produced.
WITH e AS (SELECT DISTINCT job_id, state, state_start_time, recorded_at, details FROM job_status_events)
SELECT job_id, CAST(count(*) AS BIGINT) AS observations, list_sort(list(DISTINCT state)) AS states, min(recorded_at) AS first_recorded
FROM e WHERE job_id NOT IN (SELECT job_id FROM job_submissions WHERE job_id IS NOT NULL)
GROUP BY job_id
