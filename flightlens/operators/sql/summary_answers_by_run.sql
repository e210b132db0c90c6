-- Typed answers parsed back from the sentences of each ok summary report.
WITH files AS (
  SELECT generation, path, content, updated_at,
         regexp_extract(path, '^(.*)/[^/]*/[^/]*$', 1) AS base_path,
         regexp_extract(path, '([^/]*)/[^/]*$', 1) AS folder,
         regexp_extract(path, '([^/]*)$', 1) AS file_name,
         try(CAST(content AS JSON)) AS j
  FROM report_files),
runs AS (SELECT DISTINCT base_path FROM job_submissions WHERE http_status = 201),
expected AS (SELECT base_path, report FROM runs CROSS JOIN (VALUES ('problem1'), ('problem2')) AS t(report)),
latest AS (
  SELECT base_path, folder AS report, arg_max(content, (updated_at, generation)) AS content
  FROM files WHERE folder IN ('problem1', 'problem2') AND starts_with(file_name, 'part-')
  GROUP BY 1, 2),
parsed AS (SELECT e.base_path, e.report, l.content, try(CAST(l.content AS JSON)) AS j FROM expected e LEFT JOIN latest l USING (base_path, report)),
states AS (
  SELECT base_path, report, content, j,
    CASE WHEN content IS NULL OR content = '' THEN 'missing'
         WHEN coalesce(CASE report WHEN 'problem1' THEN (json_type(j) = 'OBJECT'
   AND len(json_keys(j)) <= 10
   AND list_sort(json_keys(j)) = list_sort([CAST(i AS VARCHAR) FOR i IN range(1, len(json_keys(j)) + 1)])
   AND coalesce(list_bool_and([
         json_type(j, '$."' || k || '"') = 'OBJECT'
         AND json_type(j, '$."' || k || '".flight_1') = 'VARCHAR'
         AND json_type(j, '$."' || k || '".flight_2') = 'VARCHAR'
         AND json_type(j, '$."' || k || '".common_origin') IN ('BIGINT', 'UBIGINT')
         FOR k IN json_keys(j)]), true)) WHEN 'problem2' THEN (json_type(j) = 'ARRAY' AND json_array_length(j) = 5
   AND list_bool_and([
         json_type(j, '$[' || i || ']') = 'OBJECT'
         AND json_keys(j, '$[' || i || ']') = ['q' || (i + 1)]
         AND json_type(j, '$[' || i || '].q' || (i + 1)) = 'VARCHAR'
         FOR i IN range(0, 5)])) ELSE false END, false) THEN 'ok' ELSE 'invalid' END AS state
  FROM parsed),
audit AS (SELECT base_path, report, state, bool_and(state = 'ok') OVER (PARTITION BY base_path) AS run_ok, j FROM states),
pairs AS (
  SELECT base_path, report, k AS key,
         json_extract_string(j, '$."' || k || '".flight_1') AS flight_1,
         json_extract_string(j, '$."' || k || '".flight_2') AS flight_2,
         CAST(json_extract(j, '$."' || k || '".common_origin') AS BIGINT) AS common_origin,
         CAST(NULL AS VARCHAR) AS answer
  FROM (SELECT base_path, report, j, unnest(json_keys(j)) AS k FROM audit WHERE state = 'ok' AND report = 'problem1')),
answers AS (
  SELECT base_path, report, 'q' || (i + 1) AS key, CAST(NULL AS VARCHAR) AS flight_1, CAST(NULL AS VARCHAR) AS flight_2,
         CAST(NULL AS BIGINT) AS common_origin, json_extract_string(j, '$[' || i || '].q' || (i + 1)) AS answer
  FROM (SELECT base_path, report, j, unnest(range(0, 5)) AS i FROM audit WHERE state = 'ok' AND report = 'problem2')),
wide AS (
  SELECT base_path,
    max(answer) FILTER (WHERE key = 'q1') AS s1, max(answer) FILTER (WHERE key = 'q2') AS s2,
    max(answer) FILTER (WHERE key = 'q3') AS s3, max(answer) FILTER (WHERE key = 'q4') AS s4,
    max(answer) FILTER (WHERE key = 'q5') AS s5
  FROM answers GROUP BY 1),
p AS (SELECT base_path, CASE WHEN suffix(s1, ' had the most canceled flights in January 2021.') THEN left(s1, length(s1) - 47) END AS p1, CASE WHEN suffix(s2, ' flights were diverted between the period of 1st-30th November 2021.') THEN left(s2, length(s2) - 68) END AS p2, CASE WHEN suffix(s3, ' is the average airtime for flights that were flying from Los Angeles to New York.') THEN left(s3, length(s3) - 82) END AS p3, CASE WHEN suffix(s4, ' unique dates where departure time (DepTime) was not recorded.') THEN left(s4, length(s4) - 62) END AS p4, CASE WHEN suffix(s5, ' had the most canceled flights in November 2021.') THEN left(s5, length(s5) - 48) END AS p5 FROM wide),
t AS (
  SELECT base_path, p1 AS q1_airline,
    CASE WHEN regexp_full_match(p2, '-?[0-9]+') THEN TRY_CAST(p2 AS BIGINT) END AS q2_diverted,
    CASE WHEN regexp_full_match(p3, '-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?|nan|inf|-inf') THEN TRY_CAST(p3 AS DOUBLE) END AS q3_avg_airtime,
    CASE WHEN regexp_full_match(p4, '-?[0-9]+') THEN TRY_CAST(p4 AS BIGINT) END AS q4_missing_dates,
    p5 AS q5_airline
  FROM p)
SELECT *, coalesce(q1_airline IS NOT NULL AND q2_diverted IS NOT NULL AND q3_avg_airtime IS NOT NULL
                   AND q4_missing_dates IS NOT NULL AND q5_airline IS NOT NULL, false) AS wording_ok
FROM t
