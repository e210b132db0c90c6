-- Rows per UTC load day, rows loaded more than seven days after the flight, and the largest lag.
WITH f AS (
  SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS load_date, FlightDate FROM flight_records WHERE FlightDate IS NOT NULL)
SELECT load_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE load_date - FlightDate > 7) AS BIGINT) AS late_rows,
       CAST(max(load_date - FlightDate) AS INTEGER) AS max_lag_days
FROM f GROUP BY 1
