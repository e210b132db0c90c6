-- Flight text lines split into fields; short lines quarantined.
WITH s AS (SELECT value, string_split(value, ',') AS p FROM flight_lines)
SELECT value AS line,
  CASE WHEN len(p) >= 3 THEN p[1] END AS flight_date,
  CASE WHEN len(p) >= 3 THEN p[2] END AS airline,
  CASE WHEN len(p) >= 3 THEN p[3] END AS origin,
  len(p) < 3 AS quarantined,
  CASE WHEN len(p) < 3 THEN 'short_line' END AS reason
FROM s
