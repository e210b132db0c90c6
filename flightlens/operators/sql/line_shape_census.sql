-- Text lines per field count with defect counts.
WITH s AS (SELECT value AS v, string_split(value, ',') AS p FROM flight_lines)
SELECT CAST(len(p) AS INTEGER) AS fields, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(*) FILTER (WHERE v = '') AS BIGINT) AS blank_lines,
  CAST(count(*) FILTER (WHERE suffix(v, chr(13))) AS BIGINT) AS cr_lines,
  CAST(count(*) FILTER (WHERE len(p) >= 3 AND p[2] = '') AS BIGINT) AS empty_airline,
  CAST(count(*) FILTER (WHERE len(p) >= 2 AND regexp_full_match(p[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')) AS BIGINT) AS iso_dates
FROM s GROUP BY 1
