-- Every pair of different airlines within each (date, origin).
WITH d AS (SELECT DISTINCT FlightDate, Origin, Airline FROM flight_records WHERE Airline IS NOT NULL)
SELECT a.FlightDate, a.Origin, a.Airline AS flight_1, b.Airline AS flight_2
FROM d a JOIN d b
  ON a.FlightDate IS NOT DISTINCT FROM b.FlightDate
 AND a.Origin IS NOT DISTINCT FROM b.Origin
 AND a.Airline < b.Airline
