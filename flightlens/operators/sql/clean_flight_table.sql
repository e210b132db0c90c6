-- One current row per leg, under the most frequent spelling of its airline and of its cities.
WITH f AS (
  SELECT *, regexp_replace(Airline, '^\s+|\s+$', '', 'g') AS named, regexp_replace(Cancelled, '^\s+|\s+$', '', 'g') AS c, regexp_replace(Diverted, '^\s+|\s+$', '', 'g') AS d FROM flight_records),
names AS (
  SELECT plain, Airline AS settled FROM (
    SELECT lower(nfc_normalize(named)) AS plain, Airline,
           row_number() OVER (PARTITION BY lower(nfc_normalize(named)) ORDER BY count(*) DESC, Airline) AS r
    FROM f WHERE named <> '' GROUP BY named, Airline)
  WHERE r = 1),
roles AS (
  SELECT Origin AS code, OriginCityName AS city FROM f UNION ALL SELECT Dest, DestCityName FROM f),
cities AS (
  SELECT code, city FROM (
    SELECT code, city, row_number() OVER (PARTITION BY code ORDER BY count(*) DESC, city) AS r
    FROM roles WHERE city IS NOT NULL GROUP BY 1, 2)
  WHERE r = 1),
legs AS (
  SELECT FlightDate, settled AS Airline, Flight_Number, Origin, Dest, CRSDepTime,
    CASE WHEN lower(c) = 'true' OR TRY_CAST(c AS DOUBLE) = 1 THEN true WHEN lower(c) = 'false' OR TRY_CAST(c AS DOUBLE) = 0 THEN false END AS Cancelled,
    CASE WHEN lower(d) = 'true' OR TRY_CAST(d AS DOUBLE) = 1 THEN true WHEN lower(d) = 'false' OR TRY_CAST(d AS DOUBLE) = 0 THEN false END AS Diverted,
    CASE WHEN NOT isnan(DepTime) THEN DepTime END AS DepTime,
    CASE WHEN NOT isnan(AirTime) THEN AirTime END AS AirTime,
    rank() OVER (PARTITION BY FlightDate, settled, Flight_Number, Origin, Dest, CRSDepTime ORDER BY ingested_at DESC) AS r
  FROM f JOIN names ON plain = lower(nfc_normalize(named))
  WHERE FlightDate IS NOT NULL),
latest AS (
  SELECT FlightDate, Airline, Flight_Number, Origin, Dest, CRSDepTime,
         max(Cancelled) AS Cancelled, max(Diverted) AS Diverted, max(DepTime) AS DepTime, max(AirTime) AS AirTime
  FROM legs WHERE r = 1 GROUP BY ALL)
SELECT FlightDate, Airline, Flight_Number, Origin, Dest, CRSDepTime, o.city AS OriginCityName, t.city AS DestCityName,
       Cancelled, Diverted, DepTime, AirTime
FROM latest LEFT JOIN cities o ON o.code = Origin LEFT JOIN cities t ON t.code = Dest
