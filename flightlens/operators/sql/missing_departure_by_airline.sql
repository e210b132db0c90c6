-- Rows and dates with a NULL departure time per airline and cancelled flag.
SELECT Airline AS airline,
       coalesce(lower(regexp_replace(Cancelled, '^\s+|\s+$', '', 'g')) = 'true'
         OR TRY_CAST(regexp_replace(Cancelled, '^\s+|\s+$', '', 'g') AS DOUBLE) = 1, false) AS cancelled,
       CAST(count(*) AS BIGINT) AS missing_rows, CAST(count(DISTINCT FlightDate) AS BIGINT) AS missing_dates
FROM flight_records WHERE DepTime IS NULL GROUP BY 1, 2
