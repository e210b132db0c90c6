-- Diverted rows from 1 to 30 November 2021, written with calendar parts.
SELECT CAST(count(*) AS BIGINT) AS diverted_count FROM flight_records
WHERE year(FlightDate) = 2021 AND month(FlightDate) = 11 AND day(FlightDate) BETWEEN 1 AND 30
  AND coalesce(lower(regexp_replace(Diverted, '^\s+|\s+$', '', 'g')) = 'true'
       OR TRY_CAST(regexp_replace(Diverted, '^\s+|\s+$', '', 'g') AS DOUBLE) = 1, false)
