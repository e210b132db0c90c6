-- Differences between each valid report and the one before it in its folder.
WITH judged AS (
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
  FROM f),
reports AS (
  SELECT r.generation, regexp_extract(r.path, '^(.*)/[^/]*/[^/]*$', 1) AS base_path, v.report, CAST(r.content AS JSON) AS j,
    lag(r.generation) OVER (PARTITION BY regexp_extract(r.path, '^(.*)/[^/]*/[^/]*$', 1), v.report ORDER BY r.updated_at, r.generation) AS old_generation
  FROM report_files r JOIN judged v USING (generation) WHERE v.verdict = 'valid'),
pairs AS (
  SELECT DISTINCT generation, json_extract_string(j, '$."' || k || '".flight_1') AS flight_1, json_extract_string(j, '$."' || k || '".flight_2') AS flight_2
  FROM (SELECT generation, j, unnest(json_keys(j)) AS k FROM reports WHERE report = 'problem1')),
answers AS (
  SELECT generation, 'q' || (i + 1) AS question, json_extract_string(j, '$[' || i || '].q' || (i + 1)) AS answer
  FROM (SELECT generation, j, unnest(range(0, 5)) AS i FROM reports WHERE report = 'problem2')),
steps AS (SELECT base_path, report, old_generation, generation AS new_generation FROM reports WHERE old_generation IS NOT NULL)
SELECT s.*, 'entered' AS change, flight_1, flight_2, NULL AS question, NULL AS old_answer, NULL AS new_answer
FROM steps s JOIN pairs p ON p.generation = s.new_generation
WHERE (s.old_generation, flight_1, flight_2) NOT IN (SELECT generation, flight_1, flight_2 FROM pairs)
UNION ALL
SELECT s.*, 'left', flight_1, flight_2, NULL, NULL, NULL
FROM steps s JOIN pairs p ON p.generation = s.old_generation
WHERE (s.new_generation, flight_1, flight_2) NOT IN (SELECT generation, flight_1, flight_2 FROM pairs)
UNION ALL
SELECT s.*, 'changed', NULL, NULL, o.question, o.answer, n.answer
FROM steps s JOIN answers o ON o.generation = s.old_generation JOIN answers n ON n.generation = s.new_generation AND n.question = o.question
WHERE o.answer <> n.answer
