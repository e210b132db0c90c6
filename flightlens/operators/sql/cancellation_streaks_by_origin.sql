-- Per origin and year: days with a cancellation and the longest run of consecutive such days.
WITH d AS (
  SELECT DISTINCT Origin, CAST(year(FlightDate) AS INTEGER) AS year, FlightDate FROM flight_records
  WHERE FlightDate IS NOT NULL
    AND coalesce(lower(regexp_replace(Cancelled, '^\s+|\s+$', '', 'g')) = 'true'
         OR TRY_CAST(regexp_replace(Cancelled, '^\s+|\s+$', '', 'g') AS DOUBLE) = 1, false)),
i AS (SELECT *, FlightDate - CAST(row_number() OVER (PARTITION BY Origin, year ORDER BY FlightDate) AS INTEGER) AS island FROM d),
r AS (SELECT Origin, year, island, count(*) AS length, min(FlightDate) AS s, max(FlightDate) AS e FROM i GROUP BY 1, 2, 3)
SELECT Origin, year, CAST(sum(length) AS BIGINT) AS cancel_days, CAST(max(length) AS BIGINT) AS longest_streak_days,
       arg_min(s, (-length, s)) AS streak_start, arg_min(e, (-length, s)) AS streak_end
FROM r GROUP BY 1, 2
