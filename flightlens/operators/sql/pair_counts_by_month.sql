-- Pair counts per calendar month.
WITH d AS (SELECT DISTINCT FlightDate, Origin, Airline FROM flight_records WHERE Airline IS NOT NULL AND FlightDate IS NOT NULL)
SELECT CAST(date_trunc('month', a.FlightDate) AS DATE) AS month, a.Airline AS flight_1, b.Airline AS flight_2,
       CAST(count(*) AS BIGINT) AS common_origin
FROM d a JOIN d b
  ON a.FlightDate = b.FlightDate
 AND a.Origin IS NOT DISTINCT FROM b.Origin
 AND a.Airline < b.Airline
GROUP BY 1, 2, 3
