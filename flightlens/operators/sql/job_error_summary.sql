-- Error messages of failed jobs, cut at the first ']'.
WITH e AS (SELECT DISTINCT job_id, state, state_start_time, recorded_at, details FROM job_status_events
           WHERE state = 'ERROR' AND details IS NOT NULL)
SELECT regexp_replace(split_part(details, ']', 1), '^\s+|\s+$', '', 'g') AS message,
       CAST(count(DISTINCT job_id) AS BIGINT) AS jobs, min(state_start_time) AS first_seen, max(state_start_time) AS last_seen
FROM e GROUP BY 1
