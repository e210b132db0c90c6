-- Missing, blank, NaN and distinct values per column of the flight table.
SELECT 'FlightDate' AS column_name, CAST(count(*) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE FlightDate IS NULL) AS BIGINT) AS nulls,
  CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans, CAST(count(DISTINCT FlightDate) AS BIGINT) AS distinct_values
FROM flight_records
UNION ALL
SELECT 'Airline' AS column_name, CAST(count(*) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE Airline IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE regexp_replace(Airline, '^\s+|\s+$', '', 'g') = '') AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans, CAST(count(DISTINCT Airline) AS BIGINT) AS distinct_values
FROM flight_records
UNION ALL
SELECT 'Origin' AS column_name, CAST(count(*) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE Origin IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE regexp_replace(Origin, '^\s+|\s+$', '', 'g') = '') AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans, CAST(count(DISTINCT Origin) AS BIGINT) AS distinct_values
FROM flight_records
UNION ALL
SELECT 'Dest' AS column_name, CAST(count(*) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE Dest IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE regexp_replace(Dest, '^\s+|\s+$', '', 'g') = '') AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans, CAST(count(DISTINCT Dest) AS BIGINT) AS distinct_values
FROM flight_records
UNION ALL
SELECT 'OriginCityName' AS column_name, CAST(count(*) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE OriginCityName IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE regexp_replace(OriginCityName, '^\s+|\s+$', '', 'g') = '') AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans, CAST(count(DISTINCT OriginCityName) AS BIGINT) AS distinct_values
FROM flight_records
UNION ALL
SELECT 'DestCityName' AS column_name, CAST(count(*) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE DestCityName IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE regexp_replace(DestCityName, '^\s+|\s+$', '', 'g') = '') AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans, CAST(count(DISTINCT DestCityName) AS BIGINT) AS distinct_values
FROM flight_records
UNION ALL
SELECT 'Cancelled' AS column_name, CAST(count(*) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE Cancelled IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE regexp_replace(Cancelled, '^\s+|\s+$', '', 'g') = '') AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans, CAST(count(DISTINCT Cancelled) AS BIGINT) AS distinct_values
FROM flight_records
UNION ALL
SELECT 'Diverted' AS column_name, CAST(count(*) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE Diverted IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE regexp_replace(Diverted, '^\s+|\s+$', '', 'g') = '') AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans, CAST(count(DISTINCT Diverted) AS BIGINT) AS distinct_values
FROM flight_records
UNION ALL
SELECT 'CRSDepTime' AS column_name, CAST(count(*) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE CRSDepTime IS NULL) AS BIGINT) AS nulls,
  CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans, CAST(count(DISTINCT CRSDepTime) AS BIGINT) AS distinct_values
FROM flight_records
UNION ALL
SELECT 'DepTime' AS column_name, CAST(count(*) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE DepTime IS NULL) AS BIGINT) AS nulls,
  CAST(0 AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE isnan(DepTime)) AS BIGINT) AS nans, CAST(count(DISTINCT DepTime) AS BIGINT) AS distinct_values
FROM flight_records
UNION ALL
SELECT 'DepDelay' AS column_name, CAST(count(*) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE DepDelay IS NULL) AS BIGINT) AS nulls,
  CAST(0 AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE isnan(DepDelay)) AS BIGINT) AS nans, CAST(count(DISTINCT DepDelay) AS BIGINT) AS distinct_values
FROM flight_records
UNION ALL
SELECT 'ArrTime' AS column_name, CAST(count(*) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE ArrTime IS NULL) AS BIGINT) AS nulls,
  CAST(0 AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE isnan(ArrTime)) AS BIGINT) AS nans, CAST(count(DISTINCT ArrTime) AS BIGINT) AS distinct_values
FROM flight_records
UNION ALL
SELECT 'ArrDelay' AS column_name, CAST(count(*) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE ArrDelay IS NULL) AS BIGINT) AS nulls,
  CAST(0 AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE isnan(ArrDelay)) AS BIGINT) AS nans, CAST(count(DISTINCT ArrDelay) AS BIGINT) AS distinct_values
FROM flight_records
UNION ALL
SELECT 'AirTime' AS column_name, CAST(count(*) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE AirTime IS NULL) AS BIGINT) AS nulls,
  CAST(0 AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE isnan(AirTime)) AS BIGINT) AS nans, CAST(count(DISTINCT AirTime) AS BIGINT) AS distinct_values
FROM flight_records
UNION ALL
SELECT 'Distance' AS column_name, CAST(count(*) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE Distance IS NULL) AS BIGINT) AS nulls,
  CAST(0 AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE isnan(Distance)) AS BIGINT) AS nans, CAST(count(DISTINCT Distance) AS BIGINT) AS distinct_values
FROM flight_records
UNION ALL
SELECT 'Flight_Number' AS column_name, CAST(count(*) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE Flight_Number IS NULL) AS BIGINT) AS nulls,
  CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans, CAST(count(DISTINCT Flight_Number) AS BIGINT) AS distinct_values
FROM flight_records
UNION ALL
SELECT 'Tail_Number' AS column_name, CAST(count(*) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE Tail_Number IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE regexp_replace(Tail_Number, '^\s+|\s+$', '', 'g') = '') AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans, CAST(count(DISTINCT Tail_Number) AS BIGINT) AS distinct_values
FROM flight_records
UNION ALL
SELECT 'ingested_at' AS column_name, CAST(count(*) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE ingested_at IS NULL) AS BIGINT) AS nulls,
  CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans, CAST(count(DISTINCT ingested_at) AS BIGINT) AS distinct_values
FROM flight_records
