-- Submission requests checked against the rules.
WITH s AS (
  SELECT *, coalesce(regexp_replace(main_python_file, '^\s+|\s+$', '', 'g') <> '', false) AS valid FROM job_submissions)
SELECT request_id, valid,
  CASE WHEN NOT valid THEN 'missing_main_python_file' END AS reason,
  coalesce(cluster_name, 'cluster-dataproc') AS effective_cluster,
  CASE WHEN valid THEN 201 ELSE 400 END AS expected_status,
  coalesce(http_status <> CASE WHEN valid THEN 201 ELSE 400 END, true) AND NOT (valid AND coalesce(http_status = 500, false)) AS mismatch,
  CAST(coalesce(len(args), 0) AS INTEGER) AS arg_count
FROM s
