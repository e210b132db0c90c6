-- Sorted distinct airlines per (date, origin).
SELECT FlightDate, Origin,
       coalesce(list_sort(list(DISTINCT Airline) FILTER (WHERE Airline IS NOT NULL)), []::VARCHAR[]) AS airlines,
       CAST(count(DISTINCT Airline) AS INTEGER) AS airline_count
FROM flight_records GROUP BY FlightDate, Origin
