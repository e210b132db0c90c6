-- Distinct dates with a NULL departure time.
SELECT CAST(count(DISTINCT FlightDate) AS BIGINT) AS missing_dates FROM flight_records WHERE DepTime IS NULL
