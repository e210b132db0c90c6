-- Cancelled, diverted and unreadable flags per origin and year.
WITH f AS (
  SELECT Origin, CAST(year(FlightDate) AS INTEGER) AS year,
    regexp_replace(Cancelled, '^\s+|\s+$', '', 'g') AS c, regexp_replace(Diverted, '^\s+|\s+$', '', 'g') AS d
  FROM flight_records WHERE FlightDate IS NOT NULL),
g AS (
  SELECT Origin, year, CAST(count(*) AS BIGINT) AS flights,
    CAST(count(*) FILTER (WHERE coalesce(lower(c) = 'true' OR TRY_CAST(c AS DOUBLE) = 1, false)) AS BIGINT) AS cancelled,
    CAST(count(*) FILTER (WHERE coalesce(lower(d) = 'true' OR TRY_CAST(d AS DOUBLE) = 1, false)) AS BIGINT) AS diverted,
    CAST(count(*) FILTER (WHERE NOT (coalesce(lower(c) IN ('true', 'false') OR TRY_CAST(c AS DOUBLE) IN (0, 1), false)
                               AND coalesce(lower(d) IN ('true', 'false') OR TRY_CAST(d AS DOUBLE) IN (0, 1), false))) AS BIGINT) AS unknown
  FROM f GROUP BY 1, 2)
SELECT *, cancelled / flights AS cancel_rate, diverted / flights AS divert_rate FROM g
