-- The five summary answers as typed values.
WITH f AS (
  SELECT *,
    coalesce(lower(regexp_replace(Cancelled, '^\s+|\s+$', '', 'g')) = 'true'
      OR TRY_CAST(regexp_replace(Cancelled, '^\s+|\s+$', '', 'g') AS DOUBLE) = 1, false) AS c_true,
    coalesce(lower(regexp_replace(Diverted, '^\s+|\s+$', '', 'g')) = 'true'
      OR TRY_CAST(regexp_replace(Diverted, '^\s+|\s+$', '', 'g') AS DOUBLE) = 1, false) AS d_true
  FROM flight_records),
jan AS (SELECT Airline AS a, count(*) AS n FROM f WHERE c_true AND FlightDate BETWEEN DATE '2021-01-01' AND DATE '2021-01-31'
        GROUP BY 1 ORDER BY n DESC, a ASC NULLS LAST LIMIT 1),
nov AS (SELECT Airline AS a, count(*) AS n FROM f WHERE c_true AND FlightDate BETWEEN DATE '2021-11-01' AND DATE '2021-11-30'
        GROUP BY 1 ORDER BY n DESC, a ASC NULLS LAST LIMIT 1)
SELECT
  CASE WHEN (SELECT count(*) FROM jan) = 0 THEN '' ELSE (SELECT a FROM jan) END AS jan_airline,
  CAST(coalesce((SELECT n FROM jan), 0) AS BIGINT) AS jan_cancelled,
  (SELECT CAST(count(*) AS BIGINT) FROM f WHERE d_true AND FlightDate BETWEEN DATE '2021-11-01' AND DATE '2021-11-30') AS diverted_count,
  (SELECT coalesce(avg(AirTime), 0.0) FROM f WHERE OriginCityName = 'Los Angeles, CA' AND DestCityName = 'New York, NY' AND AirTime IS NOT NULL) AS avg_airtime,
  (SELECT CAST(count(*) AS BIGINT) FROM f WHERE OriginCityName = 'Los Angeles, CA' AND DestCityName = 'New York, NY' AND AirTime IS NOT NULL) AS airtime_flights,
  (SELECT CAST(count(DISTINCT FlightDate) AS BIGINT) FROM f WHERE DepTime IS NULL) AS missing_dates,
  CASE WHEN (SELECT count(*) FROM nov) = 0 THEN '' ELSE (SELECT a FROM nov) END AS nov_airline,
  CAST(coalesce((SELECT n FROM nov), 0) AS BIGINT) AS nov_cancelled
