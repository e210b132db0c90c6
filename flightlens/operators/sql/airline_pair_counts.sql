-- Pairs of different airlines and the number of (date, origin) groups holding both.
WITH d AS (SELECT DISTINCT FlightDate, Origin, Airline FROM flight_records WHERE Airline IS NOT NULL)
SELECT a.Airline AS flight_1, b.Airline AS flight_2, CAST(count(*) AS BIGINT) AS common_origin
FROM d a JOIN d b
  ON a.FlightDate IS NOT DISTINCT FROM b.FlightDate
 AND a.Origin IS NOT DISTINCT FROM b.Origin
 AND a.Airline < b.Airline
GROUP BY 1, 2
