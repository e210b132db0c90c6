-- Each raw flag text per column, how it reads, and its frequency.
WITH v AS (
  SELECT 'Cancelled' AS column_name, Cancelled AS raw_value FROM flight_records
  UNION ALL SELECT 'Diverted', Diverted FROM flight_records),
g AS (SELECT column_name, raw_value, CAST(count(*) AS BIGINT) AS rows FROM v GROUP BY 1, 2),
t AS (SELECT *, regexp_replace(raw_value, '^\s+|\s+$', '', 'g') AS x FROM g)
SELECT column_name, raw_value,
  CASE WHEN coalesce(lower(x) = 'true' OR TRY_CAST(x AS DOUBLE) = 1, false) THEN 'true'
       WHEN coalesce(lower(x) = 'false' OR TRY_CAST(x AS DOUBLE) = 0, false) THEN 'false'
       WHEN x IS NULL OR x = '' THEN 'null'
       ELSE 'invalid' END AS reading,
  rows
FROM t
