-- The summary questions per month, from rows loaded before the month closed and from all rows.
WITH f AS (
  SELECT *, CAST(date_trunc('month', FlightDate) AS DATE) AS month,
    ingested_at AT TIME ZONE 'UTC' < date_trunc('month', FlightDate) + INTERVAL 1 MONTH + INTERVAL 7 DAY AS early,
    coalesce(lower(regexp_replace(Cancelled, '^\s+|\s+$', '', 'g')) = 'true' OR TRY_CAST(regexp_replace(Cancelled, '^\s+|\s+$', '', 'g') AS DOUBLE) = 1, false) AS c,
    coalesce(lower(regexp_replace(Diverted, '^\s+|\s+$', '', 'g')) = 'true' OR TRY_CAST(regexp_replace(Diverted, '^\s+|\s+$', '', 'g') AS DOUBLE) = 1, false) AS d,
    coalesce(OriginCityName = 'Los Angeles, CA' AND DestCityName = 'New York, NY', false) AS route
  FROM flight_records WHERE FlightDate IS NOT NULL),
first_won AS (
  SELECT month, Airline, n FROM (
    SELECT month, Airline, count(*) AS n, row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, Airline ASC NULLS LAST) AS r
    FROM f WHERE c AND early GROUP BY 1, 2) WHERE r = 1),
final_won AS (
  SELECT month, Airline, n FROM (
    SELECT month, Airline, count(*) AS n, row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, Airline ASC NULLS LAST) AS r
    FROM f WHERE c GROUP BY 1, 2) WHERE r = 1),
rest AS (
  SELECT month,
    count(*) FILTER (d AND early) AS d1, count(*) FILTER (d) AS d2,
    coalesce(avg(AirTime) FILTER (route AND early), 0.0) AS a1, coalesce(avg(AirTime) FILTER (route), 0.0) AS a2,
    count(DISTINCT FlightDate) FILTER (DepTime IS NULL AND early) AS m1, count(DISTINCT FlightDate) FILTER (DepTime IS NULL) AS m2,
    count(*) FILTER (NOT early) AS late
  FROM f GROUP BY 1)
SELECT month,
  CASE WHEN w1.n IS NULL THEN '' ELSE w1.Airline END AS first_airline, CASE WHEN w2.n IS NULL THEN '' ELSE w2.Airline END AS final_airline,
  coalesce(w1.n, 0) AS first_cancelled, coalesce(w2.n, 0) AS final_cancelled, d1 AS first_diverted, d2 AS final_diverted,
  a1 AS first_avg_airtime, a2 AS final_avg_airtime, m1 AS first_missing_dates, m2 AS final_missing_dates, late AS late_rows
FROM rest LEFT JOIN first_won w1 USING (month) LEFT JOIN final_won w2 USING (month)
