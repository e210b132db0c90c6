-- Airline with the most cancelled rows in one month; ('', 0) when none.
WITH c AS (
  SELECT Airline AS airline, count(*) AS n FROM flight_records
  WHERE FlightDate >= DATE '2021-01-01' AND FlightDate < DATE '2021-02-01'
    AND coalesce(lower(regexp_replace(Cancelled, '^\s+|\s+$', '', 'g')) = 'true'
         OR TRY_CAST(regexp_replace(Cancelled, '^\s+|\s+$', '', 'g') AS DOUBLE) = 1, false)
  GROUP BY 1),
w AS (SELECT airline, n FROM c ORDER BY n DESC, airline ASC NULLS LAST LIMIT 1)
SELECT CASE WHEN (SELECT count(*) FROM w) = 0 THEN '' ELSE (SELECT airline FROM w) END AS airline,
       CAST(coalesce((SELECT n FROM w), 0) AS BIGINT) AS cancelled_count
