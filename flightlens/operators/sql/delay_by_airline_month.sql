-- Delay averages per airline and month over flights not cancelled.
SELECT Airline AS airline, CAST(date_trunc('month', FlightDate) AS DATE) AS month, CAST(count(*) AS BIGINT) AS flights,
       avg(DepDelay) AS avg_dep_delay, avg(ArrDelay) AS avg_arr_delay,
       CAST(count(*) FILTER (WHERE ArrDelay >= 15) AS BIGINT) AS late_15
FROM flight_records
WHERE FlightDate IS NOT NULL
  AND NOT coalesce(lower(regexp_replace(Cancelled, '^\s+|\s+$', '', 'g')) = 'true'
       OR TRY_CAST(regexp_replace(Cancelled, '^\s+|\s+$', '', 'g') AS DOUBLE) = 1, false)
GROUP BY 1, 2
