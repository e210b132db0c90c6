-- Cancelled rows per month and airline.
SELECT CAST(date_trunc('month', FlightDate) AS DATE) AS month, Airline AS airline, CAST(count(*) AS BIGINT) AS cancelled_count
FROM flight_records
WHERE FlightDate IS NOT NULL
  AND coalesce(lower(regexp_replace(Cancelled, '^\s+|\s+$', '', 'g')) = 'true'
       OR TRY_CAST(regexp_replace(Cancelled, '^\s+|\s+$', '', 'g') AS DOUBLE) = 1, false)
GROUP BY 1, 2
