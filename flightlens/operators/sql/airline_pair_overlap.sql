-- Jaccard overlap of airline pairs by shared (date, origin) groups.
WITH d AS (SELECT DISTINCT FlightDate, Origin, Airline FROM flight_records WHERE Airline IS NOT NULL),
pres AS (SELECT Airline, CAST(count(*) AS BIGINT) AS presence FROM d GROUP BY 1),
p AS (
  SELECT a.Airline AS flight_1, b.Airline AS flight_2, CAST(count(*) AS BIGINT) AS common_origin
  FROM d a JOIN d b
    ON a.FlightDate IS NOT DISTINCT FROM b.FlightDate
   AND a.Origin IS NOT DISTINCT FROM b.Origin
   AND a.Airline < b.Airline
  GROUP BY 1, 2)
SELECT p.flight_1, p.flight_2, p.common_origin, p1.presence AS presence_1, p2.presence AS presence_2,
       p.common_origin / (p1.presence + p2.presence - p.common_origin) AS jaccard
FROM p JOIN pres p1 ON p1.Airline = p.flight_1 JOIN pres p2 ON p2.Airline = p.flight_2
