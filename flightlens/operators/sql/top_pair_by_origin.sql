-- Per origin, the airline pair sharing the most departure dates there.
WITH d AS (SELECT DISTINCT FlightDate, Origin, Airline FROM flight_records WHERE Airline IS NOT NULL),
p AS (
  SELECT a.Origin, a.Airline AS flight_1, b.Airline AS flight_2, CAST(count(*) AS BIGINT) AS common_origin
  FROM d a JOIN d b
    ON a.FlightDate IS NOT DISTINCT FROM b.FlightDate
   AND a.Origin IS NOT DISTINCT FROM b.Origin
   AND a.Airline < b.Airline
  GROUP BY 1, 2, 3)
SELECT Origin, flight_1, flight_2, common_origin FROM (
  SELECT *, row_number() OVER (PARTITION BY Origin ORDER BY common_origin DESC, flight_1, flight_2) AS r FROM p)
WHERE r = 1
