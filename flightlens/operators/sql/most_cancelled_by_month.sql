-- Per month, the airline with the most cancellations (ties to the lowest name, NULL last).
WITH c AS (
  SELECT CAST(date_trunc('month', FlightDate) AS DATE) AS month, Airline AS airline, CAST(count(*) AS BIGINT) AS cancelled_count
  FROM flight_records
  WHERE FlightDate IS NOT NULL
    AND coalesce(lower(regexp_replace(Cancelled, '^\s+|\s+$', '', 'g')) = 'true'
         OR TRY_CAST(regexp_replace(Cancelled, '^\s+|\s+$', '', 'g') AS DOUBLE) = 1, false)
  GROUP BY 1, 2)
SELECT month, airline, cancelled_count FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY cancelled_count DESC, airline ASC NULLS LAST) AS r FROM c)
WHERE r = 1
