-- Cancellations per airport and date against the rate of the 28 calendar days before.
WITH days AS (
  SELECT Origin, FlightDate, CAST(count(*) AS BIGINT) AS flights,
    CAST(count(*) FILTER (lower(regexp_replace(Cancelled, '^\s+|\s+$', '', 'g')) = 'true' OR TRY_CAST(regexp_replace(Cancelled, '^\s+|\s+$', '', 'g') AS DOUBLE) = 1) AS BIGINT) AS cancelled
  FROM flight_records WHERE FlightDate IS NOT NULL GROUP BY 1, 2),
based AS (
  SELECT d.Origin, d.FlightDate, d.flights, d.cancelled,
         CAST(coalesce(sum(b.flights), 0) AS BIGINT) AS base_flights, CAST(coalesce(sum(b.cancelled), 0) AS BIGINT) AS base_cancelled
  FROM days d LEFT JOIN days b ON b.Origin = d.Origin AND b.FlightDate >= d.FlightDate - 28 AND b.FlightDate < d.FlightDate
  GROUP BY 1, 2, 3, 4)
SELECT *, CASE WHEN base_flights > 0 THEN round(cancelled - flights * base_cancelled / base_flights, 6) END AS excess FROM based
