-- Verdict for every object under the run folders.
WITH files AS (
  SELECT generation, path, content, updated_at,
         regexp_extract(path, '^(.*)/[^/]*/[^/]*$', 1) AS base_path,
         regexp_extract(path, '([^/]*)/[^/]*$', 1) AS folder,
         regexp_extract(path, '([^/]*)$', 1) AS file_name,
         try(CAST(content AS JSON)) AS j
  FROM report_files),
f AS (SELECT *, CASE WHEN folder IN ('problem1', 'problem2') THEN folder ELSE 'other' END AS report FROM files)
SELECT generation, path, report,
  CASE WHEN NOT starts_with(file_name, 'part-') THEN 'marker'
       WHEN content = '' THEN 'empty'
       WHEN j IS NULL THEN 'unparsable'
       WHEN NOT coalesce(CASE report WHEN 'problem1' THEN (json_type(j) = 'OBJECT'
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
         FOR i IN range(0, 5)])) ELSE false END, false) THEN 'wrong_shape'
       ELSE 'valid' END AS verdict,
  CASE WHEN starts_with(file_name, 'part-') THEN
    CAST(CASE json_type(j) WHEN 'OBJECT' THEN len(json_keys(j)) WHEN 'ARRAY' THEN json_array_length(j) END AS INTEGER) END AS entries
FROM f
